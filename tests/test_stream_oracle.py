"""Streaming jobs drained to completion equal their batch statements, at scale 0.01, and on the odd-rows copy."""

import pytest

from martwright.jobs import streams as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.order_payments_stream_job, jobs.ORDER_PAYMENTS_STREAM_SQL),
    (jobs.customer_activity_stream_job, jobs.CUSTOMER_ACTIVITY_STREAM_SQL),
    (jobs.order_mart_stream_job, jobs.ORDER_MART_STREAM_SQL),
    (jobs.customer_mart_stream_job, jobs.CUSTOMER_MART_STREAM_SQL),
    (jobs.payments_quality_stream_job, jobs.PAYMENTS_QUALITY_STREAM_SQL),
    (jobs.prospect_keys_stream_job, jobs.PROSPECT_KEYS_STREAM_SQL),
    (jobs.customer_orders_current_stream_job, jobs.CUSTOMER_ORDERS_CURRENT_STREAM_SQL),
    (jobs.enquiries_without_documents_stream_job, jobs.ENQUIRIES_WITHOUT_DOCUMENTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert assert_same_rows(job(spark, sf01), sql, sf01) >= 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same_rows(job(spark, odd), sql, odd) >= 0
