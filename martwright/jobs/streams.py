"""Streaming jobs: read extracts as streams, drain what has arrived, return the maintained result.

Each job takes ``(spark, data_dir)``, keeps its checkpoints and state in a
fresh folder under the session's shared folder, runs its queries with an
``availableNow`` trigger and returns the maintained relation. The results
equal the batch jobs named in each docstring; the ``*_SQL`` constants say so.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.lending import PROSPECT_KEYS_SQL, REPORT_AS_OF
from martwright.jobs.retail import (CUSTOMER_MART_SQL, CUSTOMER_ORDER_ACTIVITY_SQL, ORDER_MART_SQL,
                                    ORDER_PAYMENT_AMOUNTS_SQL)
from martwright.session import fresh_dir
from martwright.sources.tables import read_table
from martwright.streaming import lending as lending_streams
from martwright.streaming import retail as streams
from martwright.streaming.sources import stream_table

ORDER_PAYMENTS_STREAM_SQL = ORDER_PAYMENT_AMOUNTS_SQL


def order_payments_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order payment amounts maintained from the payment stream (as ``order_payment_amounts``)."""
    state = fresh_dir(spark, "order-payments-stream")
    streams.await_all(streams.maintain_order_payments(stream_table(spark, data_dir, "raw_payments"), state))
    return streams.current_order_payments(spark, state)


CUSTOMER_ACTIVITY_STREAM_SQL = CUSTOMER_ORDER_ACTIVITY_SQL


def customer_activity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer order activity maintained from the order stream (as ``customer_order_activity``)."""
    state = fresh_dir(spark, "customer-activity-stream")
    streams.await_all(streams.maintain_customer_activity(stream_table(spark, data_dir, "raw_orders"), state))
    return streams.current_customer_activity(spark, state)


ORDER_MART_STREAM_SQL = ORDER_MART_SQL


def order_mart_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order mart maintained from order and payment streams (as ``order_mart``)."""
    state = fresh_dir(spark, "order-mart-stream")
    streams.await_all(streams.maintain_order_mart(stream_table(spark, data_dir, "raw_orders"),
                                                  stream_table(spark, data_dir, "raw_payments"), state))
    return streams.current_order_mart(spark, state)


CUSTOMER_MART_STREAM_SQL = CUSTOMER_MART_SQL


def customer_mart_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer mart maintained from order and payment streams (as ``customer_mart``)."""
    state = fresh_dir(spark, "customer-mart-stream")
    streams.await_all(streams.maintain_customer_mart(stream_table(spark, data_dir, "raw_orders"),
                                                     stream_table(spark, data_dir, "raw_payments"), state))
    return streams.current_customer_mart(spark, read_table(spark, data_dir, "raw_customers"), state)


PAYMENTS_QUALITY_STREAM_SQL = """
SELECT 'payment_id_not_null' AS "check", count(*) AS violations FROM raw_payments WHERE id IS NULL
UNION ALL
SELECT 'payment_id_unique', count(*) FROM (
  SELECT id FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'payment_method_accepted', count(DISTINCT payment_method) FROM raw_payments
WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
UNION ALL
SELECT 'order_id_relationship', count(*) FROM raw_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
"""


def payments_quality_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of the payment data-test violations from the payment stream."""
    state = fresh_dir(spark, "payment-checks-stream")
    streams.await_all(streams.maintain_payment_checks(stream_table(spark, data_dir, "raw_payments"),
                                                      read_table(spark, data_dir, "raw_orders"), state))
    return streams.current_payment_checks(spark, state)


PROSPECT_KEYS_STREAM_SQL = PROSPECT_KEYS_SQL


def prospect_keys_stream_job(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """This month's prospect numbers from the enquiry stream (as ``prospect_keys``)."""
    state = fresh_dir(spark, "prospect-keys-stream")
    q = lending_streams.maintain_prospect_keys(stream_table(spark, data_dir, "on_tbl_trn_qde_sourcing_det"),
                                               read_table(spark, data_dir, "tbl_trn_customer_details"), as_of, state)
    q.awaitTermination()
    return lending_streams.current_prospect_keys(spark, state)


CUSTOMER_ORDERS_CURRENT_STREAM_SQL = """
WITH v AS (SELECT *, coalesce(list_position(['placed', 'shipped', 'completed', 'return_pending', 'returned'], status), 0) AS stage FROM raw_orders),
o AS (FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY stage DESC, order_date DESC NULLS LAST, user_id DESC NULLS LAST,
                                        status DESC NULLS LAST) = 1)
SELECT user_id, count(*) AS number_of_orders, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       count(*) FILTER (stage IN (1, 2)) AS open_orders, count(*) FILTER (stage = 3) AS completed_orders,
       count(*) FILTER (stage IN (4, 5)) AS returned_orders, count(*) FILTER (stage = 0) AS other_orders
FROM o GROUP BY user_id
"""


def customer_orders_current_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's order figures while orders arrive again with another status, date or customer."""
    state = fresh_dir(spark, "current-orders-stream")
    streams.await_all(streams.maintain_current_orders(stream_table(spark, data_dir, "raw_orders"), state))
    return streams.current_customer_orders(spark, state)


DOCUMENTS_AS_OF = datetime(2024, 7, 31)

ENQUIRIES_WITHOUT_DOCUMENTS_STREAM_SQL = f"""
SELECT DISTINCT enquiry_no, enquiry_completed_date, enquiry_completed_date + INTERVAL 30 DAY AS due_at
FROM on_tbl_trn_qde_sourcing_det e
WHERE enquiry_completed_date + INTERVAL 30 DAY <= TIMESTAMP '{DOCUMENTS_AS_OF}' AND NOT EXISTS (
  SELECT 1 FROM t_document_scaning s WHERE s.sz_application_no = e.enquiry_no
  AND s.dt_doc_date BETWEEN e.enquiry_completed_date AND e.enquiry_completed_date + INTERVAL 30 DAY)
"""


def enquiries_without_documents_stream_job(spark: SparkSession, data_dir: str, as_of: datetime = DOCUMENTS_AS_OF) -> DataFrame:
    """Stalled enquiries: no document dated within 30 days of completion, from both streams."""
    state = fresh_dir(spark, "enquiry-documents-stream")
    streams.await_all(lending_streams.maintain_enquiry_documents(
        stream_table(spark, data_dir, "on_tbl_trn_qde_sourcing_det"), stream_table(spark, data_dir, "t_document_scaning"), state))
    return lending_streams.enquiries_without_documents(spark, state, as_of)
