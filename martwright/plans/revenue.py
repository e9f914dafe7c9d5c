"""Where payment money goes, and what each customer cohort brings in over time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOMES = ("no_order_number", "unknown_order", "unknown_customer", "once", "repeated")


def _cents(payments: DataFrame) -> DataFrame:
    """Rows and cents per order number, so that an order with many payments is one row from here on."""
    return payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"),
                                            F.sum(F.col("amount").cast("decimal(20,0)")).alias("cents"))


def _units(cents: Column) -> Column:
    return (F.coalesce(cents, F.lit(0)).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast("decimal(28,2)")


def payment_reconciliation(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How often the customer mart counts each payment, summed up per outcome.

    A payment counts once for every pair of an order row with its order number
    and a customer row with that order's customer. ``mart_amount`` adds up to the
    mart's lifetime values; all of ``OUTCOMES`` have a row.
    """
    people = customers.groupBy(F.col("id").alias("user_id")).agg(F.count(F.lit(1)).alias("people"))
    reach = (orders.groupBy(F.col("id").alias("number"), "user_id").agg(F.count(F.lit(1)).alias("rows"))
             .join(people, "user_id", "left").groupBy("number")
             .agg(F.sum(F.col("rows") * F.coalesce("people", F.lit(0))).alias("reach")))
    outcome = (F.when(F.col("order_id").isNull(), "no_order_number").when(F.col("reach").isNull(), "unknown_order")
               .when(F.col("reach") == 0, "unknown_customer").when(F.col("reach") == 1, "once").otherwise("repeated"))
    found = (_cents(payments).join(reach, F.col("order_id") == F.col("number"), "left").groupBy(outcome.alias("outcome"))
             .agg(F.sum("payments").alias("payments"), F.sum("cents").alias("cents"),
                  F.sum(F.col("cents") * F.coalesce("reach", F.lit(0))).alias("mart_cents")))
    every = customers.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(found, "outcome", "left").select(
        "outcome", F.coalesce("payments", F.lit(0)).alias("payments"), _units(F.col("cents")).alias("amount"),
        _units(F.col("mart_cents")).alias("mart_amount"))


def customer_cohort_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order and followed month by month.

    An order extracted again with another status is still one order. Orders are
    summed per customer and month before customers meet their cohort.
    """
    placed = orders.where("user_id IS NOT NULL AND order_date IS NOT NULL").select("id", "user_id", "order_date").distinct()
    months = (placed.join(_cents(payments), F.col("id") == F.col("order_id"), "left")
              .groupBy("user_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("cents").alias("cents"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id"))))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("number_of_orders"), F.sum("cents").alias("cents"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "number_of_orders",
                          _units(F.col("cents")).alias("revenue"))
