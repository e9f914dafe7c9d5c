"""Retail jobs: each takes ``(spark, data_dir)``, reads the raw extracts and returns a DataFrame.

``*_SQL`` constants state, in plain SQL over the raw tables, what the job
beside them returns; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.quality import (approx_distinct_profile, check_accepted_values, check_not_null,
                                          check_relationship, check_unique)
from martwright.operators.sketches import KeyHistory, orphan_shares
from martwright.plans import quarantine, retail, revenue
from martwright.session import fresh_dir
from martwright.sources.catalog import ensure_database, materialize_table, materialize_view
from martwright.sources.tables import read_table, read_tables

MART_DATABASE = "retail_mart"


def _raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_customers", "raw_orders", "raw_payments")


def _staged(spark: SparkSession, data_dir: str):
    c, o, p = _raw(spark, data_dir)
    return retail.stage_customers(c), retail.stage_orders(o), retail.stage_payments(p)


STAGE_CUSTOMERS_SQL = "SELECT id AS customer_id, first_name, last_name FROM raw_customers"


def stage_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw customers and publish them as the view ``stg_customers``."""
    return materialize_view(retail.stage_customers(read_table(spark, data_dir, "raw_customers")), "stg_customers")


STAGE_ORDERS_SQL = "SELECT id AS order_id, user_id AS customer_id, order_date, status FROM raw_orders"


def stage_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw orders and publish them as the view ``stg_orders``."""
    return materialize_view(retail.stage_orders(read_table(spark, data_dir, "raw_orders")), "stg_orders")


STAGE_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method,
       CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount
FROM raw_payments
"""


def stage_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw payments (cents to units) and publish them as the view ``stg_payments``."""
    return materialize_view(retail.stage_payments(read_table(spark, data_dir, "raw_payments")), "stg_payments")


CUSTOMER_MART_SQL = """
WITH p AS (
  SELECT order_id, CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount FROM raw_payments),
activity AS (
  SELECT user_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
         count(*) AS number_of_orders
  FROM raw_orders GROUP BY user_id),
value AS (
  SELECT o.user_id, sum(p.amount) AS total
  FROM p JOIN raw_orders o ON p.order_id = o.id GROUP BY o.user_id)
SELECT c.id AS customer_id, c.first_name, c.last_name, a.first_order, a.most_recent_order,
       CAST(a.number_of_orders AS BIGINT) AS number_of_orders,
       CAST(v.total AS DECIMAL(28,2)) AS customer_lifetime_value
FROM raw_customers c
LEFT JOIN activity a ON a.user_id = c.id
LEFT JOIN value v ON v.user_id = c.id
"""


def customer_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer mart and store it as the table ``customers``."""
    root = fresh_dir(spark, "retail-mart")
    ensure_database(spark, MART_DATABASE, root)
    return materialize_table(retail.customer_mart(*_staged(spark, data_dir)), f"{MART_DATABASE}.customers", root)


ORDER_MART_SQL = """
WITH p AS (
  SELECT order_id, payment_method,
         CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount FROM raw_payments),
per_order AS (
  SELECT order_id,
    sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS credit_card_amount,
    sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS coupon_amount,
    sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS bank_transfer_amount,
    sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS gift_card_amount,
    sum(amount) AS amount
  FROM p GROUP BY order_id)
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status,
  CAST(credit_card_amount AS DECIMAL(28,2)) AS credit_card_amount,
  CAST(coupon_amount AS DECIMAL(28,2)) AS coupon_amount,
  CAST(bank_transfer_amount AS DECIMAL(28,2)) AS bank_transfer_amount,
  CAST(gift_card_amount AS DECIMAL(28,2)) AS gift_card_amount,
  CAST(per_order.amount AS DECIMAL(28,2)) AS amount
FROM raw_orders o LEFT JOIN per_order ON per_order.order_id = o.id
"""


def order_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order mart and store it as the table ``orders``."""
    _, orders, payments = _staged(spark, data_dir)
    root = fresh_dir(spark, "retail-mart")
    ensure_database(spark, MART_DATABASE, root)
    return materialize_table(retail.order_mart(orders, payments), f"{MART_DATABASE}.orders", root)


ORDER_PAYMENT_AMOUNTS_SQL = """
WITH p AS (
  SELECT order_id, payment_method,
         CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS amount FROM raw_payments)
SELECT order_id,
  CAST(sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS credit_card_amount,
  CAST(sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS coupon_amount,
  CAST(sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS bank_transfer_amount,
  CAST(sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS gift_card_amount,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM p GROUP BY order_id
"""


def order_payment_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id in payments: amount per listed method and in total."""
    return retail.order_payment_amounts(retail.stage_payments(read_table(spark, data_dir, "raw_payments")))


CUSTOMER_ORDER_ACTIVITY_SQL = """
SELECT user_id AS customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       CAST(count(*) AS BIGINT) AS number_of_orders
FROM raw_orders GROUP BY user_id
"""


def customer_order_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id in orders: first and latest order date, number of order rows."""
    return retail.customer_order_activity(retail.stage_orders(read_table(spark, data_dir, "raw_orders")))


CUSTOMER_PAYMENT_TOTALS_SQL = """
SELECT o.user_id AS customer_id,
       CAST(sum(CAST(CAST(p.amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount
FROM raw_payments p LEFT JOIN raw_orders o ON p.order_id = o.id
GROUP BY o.user_id
"""


def customer_payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payment value per customer, through each payment's order."""
    _, orders, payments = _staged(spark, data_dir)
    return retail.customer_payment_totals(payments, orders)


RETAIL_BUILD_SQL = """
SELECT 'stg_customers' AS relation, 'view' AS materialization, count(*) AS rows FROM raw_customers
UNION ALL SELECT 'stg_orders', 'view', count(*) FROM raw_orders
UNION ALL SELECT 'stg_payments', 'view', count(*) FROM raw_payments
UNION ALL SELECT 'customers', 'table', count(*) FROM raw_customers
UNION ALL SELECT 'orders', 'table', count(*) FROM raw_orders
"""


def retail_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw tables as views, rebuild both mart tables, report what was published."""
    root = fresh_dir(spark, "retail-build")
    ensure_database(spark, MART_DATABASE, root)
    return retail.retail_build(*_raw(spark, data_dir), database=MART_DATABASE, location_root=root)


RETAIL_TESTS_SQL = f"""
WITH mart AS ({ORDER_MART_SQL}),
dup AS (
  SELECT 'stg_customers' AS relation, 'customer_id' AS column_name, count(*) AS violations
  FROM (SELECT id FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'customers', 'customer_id', count(*)
  FROM (SELECT id FROM raw_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'stg_orders', 'order_id', count(*)
  FROM (SELECT id FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'orders', 'order_id', count(*)
  FROM (SELECT order_id FROM mart WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
  UNION ALL SELECT 'stg_payments', 'payment_id', count(*)
  FROM (SELECT id FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
nn AS (
  SELECT 'stg_customers' AS relation, 'customer_id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM raw_customers
  UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE id IS NULL) FROM raw_customers
  UNION ALL SELECT 'stg_orders', 'order_id', count(*) FILTER (WHERE id IS NULL) FROM raw_orders
  UNION ALL SELECT 'stg_payments', 'payment_id', count(*) FILTER (WHERE id IS NULL) FROM raw_payments
  UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM mart
  UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM mart
  UNION ALL SELECT 'orders', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM mart
  UNION ALL SELECT 'orders', 'credit_card_amount', count(*) FILTER (WHERE credit_card_amount IS NULL) FROM mart
  UNION ALL SELECT 'orders', 'coupon_amount', count(*) FILTER (WHERE coupon_amount IS NULL) FROM mart
  UNION ALL SELECT 'orders', 'bank_transfer_amount', count(*) FILTER (WHERE bank_transfer_amount IS NULL) FROM mart
  UNION ALL SELECT 'orders', 'gift_card_amount', count(*) FILTER (WHERE gift_card_amount IS NULL) FROM mart),
acc AS (
  SELECT 'stg_orders' AS relation, 'status' AS column_name, count(DISTINCT status) AS violations FROM raw_orders
  WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
  UNION ALL SELECT 'orders', 'status', count(DISTINCT status) FROM mart
  WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
  UNION ALL SELECT 'stg_payments', 'payment_method', count(DISTINCT payment_method) FROM raw_payments
  WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')),
rel AS (
  SELECT 'orders' AS relation, 'customer_id' AS column_name, count(*) AS violations FROM mart m
  WHERE m.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = m.customer_id)),
tests AS (
  SELECT relation, column_name, 'unique' AS test, violations FROM dup
  UNION ALL SELECT relation, column_name, 'not_null', violations FROM nn
  UNION ALL SELECT relation, column_name, 'accepted_values', violations FROM acc
  UNION ALL SELECT relation, column_name, 'relationships', violations FROM rel)
SELECT relation, column_name, test, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM tests
"""


def retail_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty declared data tests on the staged views and marts."""
    return retail.retail_tests(retail.retail_models(*_raw(spark, data_dir)))


CHECK_UNIQUE_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS n FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids that occur more than once, with their row counts."""
    return check_unique(read_table(spark, data_dir, "raw_payments").select("id"), "id")


CHECK_NOT_NULL_SQL = "SELECT id, user_id, order_date, status FROM raw_orders WHERE user_id IS NULL"


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows without a customer number."""
    return check_not_null(read_table(spark, data_dir, "raw_orders"), "user_id")


CHECK_ACCEPTED_VALUES_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS n FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY status
"""


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status values outside the documented list, with row counts."""
    return check_accepted_values(read_table(spark, data_dir, "raw_orders").select("status"), "status",
                                 retail.ORDER_STATUSES)


CHECK_RELATIONSHIP_SQL = """
SELECT p.* FROM raw_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
"""


def check_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order number matches no order."""
    payments, orders = read_tables(spark, data_dir, "raw_payments", "raw_orders")
    return check_relationship(payments, "order_id", orders, "id")


def approx_duplicate_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and estimated distinct key values of the retail extracts."""
    c, o, p = _raw(spark, data_dir)
    return approx_distinct_profile([("raw_customers", c, ["id"]), ("raw_orders", o, ["id", "user_id"]),
                                    ("raw_payments", p, ["id", "order_id"])])


PAYMENT_RECONCILIATION_SQL = """
WITH reach AS (
  SELECT o.id, count(c.id) AS reach FROM raw_orders o LEFT JOIN raw_customers c ON c.id = o.user_id GROUP BY o.id),
p AS (
  SELECT CAST(p.amount AS DECIMAL(28,0)) AS cents, coalesce(r.reach, 0) AS reach,
         CASE WHEN p.order_id IS NULL THEN 'no_order_number' WHEN r.id IS NULL THEN 'unknown_order'
              WHEN r.reach = 0 THEN 'unknown_customer' WHEN r.reach = 1 THEN 'once' ELSE 'repeated' END AS outcome
  FROM raw_payments p LEFT JOIN reach r ON r.id = p.order_id)
SELECT o.outcome, count(p.outcome) AS payments,
       CAST(CAST(coalesce(sum(p.cents), 0) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS amount,
       CAST(CAST(coalesce(sum(CAST(p.cents AS HUGEINT) * p.reach), 0) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS mart_amount
FROM (VALUES ('no_order_number'), ('unknown_order'), ('unknown_customer'), ('once'), ('repeated')) o(outcome)
LEFT JOIN p ON p.outcome = o.outcome GROUP BY o.outcome
"""


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reaches a customer once, several times or never of the money in raw payments, and why."""
    return revenue.payment_reconciliation(*_raw(spark, data_dir))


CUSTOMER_COHORT_REVENUE_SQL = """
WITH o AS (
  SELECT DISTINCT id, user_id, order_date FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
p AS (SELECT order_id, sum(amount) AS cents FROM raw_payments GROUP BY order_id),
c AS (SELECT user_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM o GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.order_date) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT o.user_id) AS active_customers, count(*) AS number_of_orders,
       CAST(CAST(coalesce(sum(p.cents), 0) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS revenue
FROM o JOIN c USING (user_id) JOIN sizes s ON s.cohort_month = c.cohort_month LEFT JOIN p ON p.order_id = o.id
GROUP BY 1, 2
"""


def customer_cohort_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue of customers by the month of their first order."""
    return revenue.customer_cohort_revenue(*read_tables(spark, data_dir, "raw_orders", "raw_payments"))


RETAIL_QUARANTINE_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM raw_customers GROUP BY ALL), c2 AS (SELECT *, count(id) OVER (PARTITION BY id) AS n FROM c),
known AS (SELECT id FROM c2 WHERE n = 1),
o AS (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL), o2 AS (SELECT *, count(id) OVER (PARTITION BY id) AS n FROM o),
p AS (SELECT *, count(*) AS copies FROM raw_payments GROUP BY ALL), p2 AS (SELECT *, count(id) OVER (PARTITION BY id) AS n FROM p),
every AS (
  SELECT 'raw_customers' AS source, id, copies, n FROM c2 UNION ALL SELECT 'raw_orders', id, copies, n FROM o2
  UNION ALL SELECT 'raw_payments', id, copies, n FROM p2)
SELECT source, id, 'id' AS column_name, 'copy' AS test FROM every, range(1, copies)
UNION ALL SELECT source, id, 'id', 'not_null' FROM every WHERE id IS NULL
UNION ALL SELECT source, id, 'id', 'unique' FROM every WHERE n > 1
UNION ALL SELECT 'raw_orders', id, 'user_id', 'not_null' FROM o WHERE user_id IS NULL
UNION ALL SELECT 'raw_orders', id, 'user_id', 'relationships' FROM o WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.id = o.user_id)
UNION ALL SELECT 'raw_orders', id, 'status', 'accepted_values' FROM o WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
UNION ALL SELECT 'raw_payments', id, 'payment_method', 'accepted_values' FROM p WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
"""


def retail_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from rows that pass the declared tests; one row per row set aside and test it failed."""
    root = fresh_dir(spark, "retail-quarantine")
    ensure_database(spark, "retail_accepted", root)
    return quarantine.quarantine_build(*_raw(spark, data_dir), database="retail_accepted", root=root)


ORPHAN_SHARES_SQL = """
WITH r AS (
  SELECT 'raw_payments' AS table_name, 'order_id' AS column_name, 'raw_orders' AS parent_table, 'id' AS parent_column,
         count(DISTINCT order_id) AS keys, count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT id FROM raw_orders WHERE id IS NOT NULL)) AS orphan_keys
  FROM raw_payments
  UNION ALL SELECT 'raw_orders', 'user_id', 'raw_customers', 'id', count(DISTINCT user_id),
         count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM raw_customers WHERE id IS NOT NULL)) FROM raw_orders
  UNION ALL SELECT 'raw_orders', 'id', 'raw_payments', 'order_id', count(DISTINCT id),
         count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT order_id FROM raw_payments WHERE order_id IS NOT NULL)) FROM raw_orders
  UNION ALL SELECT 'raw_customers', 'id', 'raw_orders', 'user_id', count(DISTINCT id),
         count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT user_id FROM raw_orders WHERE user_id IS NOT NULL)) FROM raw_customers)
SELECT *, CAST(orphan_keys AS DOUBLE) / nullif(keys, 0) AS orphan_share FROM r
"""


def orphan_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without order, orders without customer or payment, and customers without order, estimated in one scan per table."""
    customers, orders, payments = _raw(spark, data_dir)
    return orphan_shares({"raw_customers": customers, "raw_orders": orders, "raw_payments": payments}, [
        ("raw_payments", "order_id", "raw_orders", "id"), ("raw_orders", "user_id", "raw_customers", "id"),
        ("raw_orders", "id", "raw_payments", "order_id"), ("raw_customers", "id", "raw_orders", "user_id")])


MONTHLY_KEY_COUNTS_SQL = """
WITH o AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, id, user_id FROM raw_orders),
m AS (SELECT month, count(*) AS rows, count(DISTINCT id) AS id_count, count(DISTINCT user_id) AS user_id_count FROM o GROUP BY month)
SELECT month, rows, id_count,
  (SELECT count(DISTINCT id) FROM o WHERE o.month IS NULL OR o.month <= m.month) AS id_to_date, user_id_count,
  (SELECT count(DISTINCT user_id) FROM o WHERE o.month IS NULL OR o.month <= m.month) AS user_id_to_date
FROM m
"""


def monthly_key_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and ordering customers per month and to date, from stored daily sketches."""
    orders = read_table(spark, data_dir, "raw_orders").select("id", "user_id", "order_date")
    history = KeyHistory(spark, fresh_dir(spark, "order-keys"), ["id", "user_id"])
    history.add("orders", orders, "order_date")
    return history.months()
