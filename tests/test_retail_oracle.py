"""Retail jobs against their plain-SQL statements, at scale 0.01, and on the odd-rows copy."""

import pytest

from martwright.jobs import retail as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stage_customers_job, jobs.STAGE_CUSTOMERS_SQL),
    (jobs.stage_orders_job, jobs.STAGE_ORDERS_SQL),
    (jobs.stage_payments_job, jobs.STAGE_PAYMENTS_SQL),
    (jobs.customer_mart_job, jobs.CUSTOMER_MART_SQL),
    (jobs.order_mart_job, jobs.ORDER_MART_SQL),
    (jobs.order_payment_amounts_job, jobs.ORDER_PAYMENT_AMOUNTS_SQL),
    (jobs.customer_order_activity_job, jobs.CUSTOMER_ORDER_ACTIVITY_SQL),
    (jobs.customer_payment_totals_job, jobs.CUSTOMER_PAYMENT_TOTALS_SQL),
    (jobs.retail_build_job, jobs.RETAIL_BUILD_SQL),
    (jobs.retail_tests_job, jobs.RETAIL_TESTS_SQL),
    (jobs.check_unique_job, jobs.CHECK_UNIQUE_SQL),
    (jobs.check_not_null_job, jobs.CHECK_NOT_NULL_SQL),
    (jobs.check_accepted_values_job, jobs.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.check_relationship_job, jobs.CHECK_RELATIONSHIP_SQL),
    (jobs.payment_reconciliation_job, jobs.PAYMENT_RECONCILIATION_SQL),
    (jobs.customer_cohort_revenue_job, jobs.CUSTOMER_COHORT_REVENUE_SQL),
    (jobs.retail_quarantine_job, jobs.RETAIL_QUARANTINE_SQL),
    (jobs.orphan_shares_job, jobs.ORPHAN_SHARES_SQL),
    (jobs.monthly_key_counts_job, jobs.MONTHLY_KEY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same_rows(job(spark, sf01), sql, sf01) >= 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same_rows(job(spark, odd), sql, odd) >= 0
