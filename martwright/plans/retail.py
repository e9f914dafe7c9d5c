"""Retail models: staging, the customer and order marts, and their data tests.

Staging renames columns and converts cents to currency units; it stores
nothing. The marts aggregate before they join, which keeps joins one-to-one
and lets map-side partial aggregation absorb hot keys (one order may hold a
tenth of all payments; a few customers hold many orders).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import MONEY_SUM, cents_to_units
from martwright.operators.quality import DataTest, run_tests
from martwright.operators.relational import (activity_summary, pivot_sum, restrict_to_keys, sum_via_parent)
from martwright.sources.catalog import materialize_table, materialize_view

# Payment methods that get a column of their own in the order mart.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
# Documented order statuses.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")

CUSTOMER_MART_COLUMNS = ("customer_id", "first_name", "last_name", "first_order",
                         "most_recent_order", "number_of_orders", "customer_lifetime_value")
ORDER_MART_COLUMNS = ("order_id", "customer_id", "order_date", "status",
                      *[f"{m}_amount" for m in PAYMENT_METHODS], "amount")


def stage_customers(raw: DataFrame) -> DataFrame:
    """``id`` becomes ``customer_id``; names pass through untouched."""
    return raw.select(F.col("id").alias("customer_id"), "first_name", "last_name")


def stage_orders(raw: DataFrame) -> DataFrame:
    """``id`` becomes ``order_id`` and ``user_id`` becomes ``customer_id``."""
    return raw.select(F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"),
                      "order_date", "status")


def stage_payments(raw: DataFrame) -> DataFrame:
    """``id`` becomes ``payment_id``; ``amount`` goes from cents to exact currency units."""
    return raw.select(F.col("id").alias("payment_id"), "order_id", "payment_method",
                      cents_to_units("amount").alias("amount"))


def order_payment_amounts(payments: DataFrame) -> DataFrame:
    """Per ``order_id`` of staged payments (NULL as one group): amount per listed method and in total."""
    return pivot_sum(payments, "order_id", "payment_method", PAYMENT_METHODS, "amount")


def customer_order_activity(orders: DataFrame) -> DataFrame:
    """Per ``customer_id`` of staged orders: first and latest order date and number of order rows."""
    return activity_summary(orders, "customer_id", "order_date")


def customer_payment_totals(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Total payment value per customer, found through each payment's order row(s)."""
    return sum_via_parent(payments, orders, "order_id", "order_id", "customer_id", "amount", "total_amount")


def customer_mart(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per staged customer row with order activity and lifetime value.

    Payments are summed per order, attached to every order row with that id,
    and everything per customer is computed in one aggregation over order
    rows. A customer without orders gets NULL in all four figures.
    """
    per_order = payments.groupBy("order_id").agg(F.sum("amount").alias("_order_value"))
    order_rows = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    per_customer = (order_rows.join(per_order, "order_id", "left").groupBy("customer_id")
                    .agg(F.min("order_date").alias("first_order"),
                         F.max("order_date").alias("most_recent_order"),
                         F.count(F.lit(1)).alias("number_of_orders"),
                         F.sum("_order_value").cast(MONEY_SUM).alias("customer_lifetime_value")))
    return customers.join(per_customer, "customer_id", "left").select(*CUSTOMER_MART_COLUMNS)


def order_mart(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per staged order row with the amount per listed method and the total."""
    amounts = order_payment_amounts(payments.where(F.col("order_id").isNotNull()))
    return (orders.join(amounts, "order_id", "left")
            .withColumnRenamed("total_amount", "amount").select(*ORDER_MART_COLUMNS))


def retail_models(raw_customers: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame) -> dict[str, DataFrame]:
    """The five retail relations by published name."""
    customers, orders, payments = (stage_customers(raw_customers), stage_orders(raw_orders),
                                   stage_payments(raw_payments))
    return {"stg_customers": customers, "stg_orders": orders, "stg_payments": payments,
            "customers": customer_mart(customers, orders, payments),
            "orders": order_mart(orders, payments)}


def retail_build(raw_customers: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame,
                 database: str | None = None, location_root: str | None = None) -> DataFrame:
    """Publish the staged views and rebuild the two mart tables.

    Returns one row per published relation: ``relation, materialization, rows``.
    The marts read the staged views by name, as a downstream user would.
    """
    spark = raw_customers.sparkSession
    staged = {"stg_customers": stage_customers(raw_customers), "stg_orders": stage_orders(raw_orders),
              "stg_payments": stage_payments(raw_payments)}
    for name, df in staged.items():
        materialize_view(df, name)
    customers, orders, payments = (spark.table(n) for n in staged)
    prefix = f"{database}." if database else ""
    materialize_table(customer_mart(customers, orders, payments), f"{prefix}customers", location_root)
    materialize_table(order_mart(orders, payments), f"{prefix}orders", location_root)
    published = [(n, "view", n) for n in staged] + [
        ("customers", "table", f"{prefix}customers"), ("orders", "table", f"{prefix}orders")]
    parts = [spark.table(ref).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(rel).alias("relation"), F.lit(kind).alias("materialization"), "rows")
             for rel, kind, ref in published]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The project's declared data tests on the staged views and marts.
RETAIL_TESTS = (
    DataTest("stg_customers", "customer_id", "unique"),
    DataTest("stg_customers", "customer_id", "not_null"),
    DataTest("stg_orders", "order_id", "unique"),
    DataTest("stg_orders", "order_id", "not_null"),
    DataTest("stg_orders", "status", "accepted_values", ORDER_STATUSES),
    DataTest("stg_payments", "payment_id", "unique"),
    DataTest("stg_payments", "payment_id", "not_null"),
    DataTest("stg_payments", "payment_method", "accepted_values", PAYMENT_METHODS),
    DataTest("customers", "customer_id", "unique"),
    DataTest("customers", "customer_id", "not_null"),
    DataTest("orders", "order_id", "unique"),
    DataTest("orders", "order_id", "not_null"),
    DataTest("orders", "customer_id", "not_null"),
    DataTest("orders", "customer_id", "relationships", parent="customers", parent_field="customer_id"),
    DataTest("orders", "status", "accepted_values", ORDER_STATUSES),
    DataTest("orders", "amount", "not_null"),
    DataTest("orders", "credit_card_amount", "not_null"),
    DataTest("orders", "coupon_amount", "not_null"),
    DataTest("orders", "bank_transfer_amount", "not_null"),
    DataTest("orders", "gift_card_amount", "not_null"),
)


def retail_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """Run the twenty declared tests: ``relation, column_name, test, violations, passed``."""
    return run_tests(RETAIL_TESTS, relations)


def changed_since(orders: DataFrame, key: str, since: date) -> DataFrame:
    """Keys of staged orders dated on or after ``since``, or undated: what a refresh recomputes."""
    d = F.col("order_date")
    return orders.where(d.isNull() | (d >= F.lit(since))).select(F.col(key).alias("_changed")).distinct()


def refresh_customer_mart(prior: DataFrame, customers: DataFrame, orders: DataFrame,
                          payments: DataFrame, changed: DataFrame) -> DataFrame:
    """Recompute only changed customers and carry every other prior row forward.

    Only the changed customers' rows, orders and those orders' payments enter
    the recomputation; the result is deduplicated, so ``customer_id``
    identifies a row.
    """
    keys = changed.where(F.col(changed.columns[0]).isNotNull())
    c = restrict_to_keys(customers, keys, "customer_id")
    o = restrict_to_keys(orders, keys, "customer_id")
    p = restrict_to_keys(payments, o.select("order_id"), "order_id")
    fresh = customer_mart(c, o, p)
    carried = prior.join(keys.select(F.col(keys.columns[0]).alias("_k")),
                         F.col("customer_id") == F.col("_k"), "left_anti")
    return fresh.unionByName(carried.select(*CUSTOMER_MART_COLUMNS)).distinct()


def refresh_order_mart(prior: DataFrame, orders: DataFrame, payments: DataFrame,
                       changed: DataFrame) -> DataFrame:
    """Recompute only changed orders and carry every other prior order row forward."""
    keys = changed.where(F.col(changed.columns[0]).isNotNull())
    o = restrict_to_keys(orders, keys, "order_id")
    p = restrict_to_keys(payments, keys, "order_id")
    fresh = order_mart(o, p)
    carried = prior.join(keys.select(F.col(keys.columns[0]).alias("_k")),
                         F.col("order_id") == F.col("_k"), "left_anti")
    return fresh.unionByName(carried.select(*ORDER_MART_COLUMNS)).distinct()
