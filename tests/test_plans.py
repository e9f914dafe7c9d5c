"""Physical plans: pruned scans, pushed filters, no nested loops, no cartesian products, no Python."""

import pytest

from martwright.jobs import lending, retail

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "isNullAwareAntiJoin=true")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [retail.customer_mart_job, retail.order_mart_job, retail.customer_payment_totals_job,
        retail.retail_tests_job, lending.prospect_keys_job, lending.exclude_not_in_job,
        lending.deviation_self_join_job, lending.proposal_holds_inner_job, lending.hold_reason_lookup_job,
        lending.deviation_reason_lookup_job, lending.refresh_key_set_job, lending.deviation_serial_numbers_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_forbidden_operators(spark, sf01, job):
    text = plan(job(spark, sf01))
    for op in FORBIDDEN:
        assert op not in text, op


def test_customer_mart_reads_only_needed_columns(spark, sf01):
    from martwright.plans import retail as models
    from martwright.sources.tables import read_tables
    c, o, p = read_tables(spark, sf01, "raw_customers", "raw_orders", "raw_payments")
    text = plan(models.customer_mart(models.stage_customers(c), models.stage_orders(o), models.stage_payments(p)))
    assert "ReadSchema: struct<order_id:bigint,amount:bigint>" in text
    assert "ReadSchema: struct<id:bigint,user_id:bigint,order_date:date>" in text


def test_month_filter_reaches_the_scan(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan(lending.current_month_enquiries_job(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(enquiry_completed_date), GreaterThanOrEqual(enquiry_completed_date" in text
    assert "LessThan(enquiry_completed_date" in text


def test_newest_version_keeps_one_row_per_key_before_the_shuffle(spark, sf01):
    text = plan(lending.latest_town_version_job(spark, sf01))
    assert "WindowGroupLimit" in text and ", Partial" in text
    partial = text.index(", Partial")
    assert text.index("Exchange hashpartitioning") < partial
