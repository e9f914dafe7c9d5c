"""Retail marts from rows that pass the declared data tests, with all other rows kept aside and explained."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import per_key
from martwright.plans.retail import (ORDER_STATUSES, PAYMENT_METHODS, customer_mart, order_mart, retail_tests,
                                     stage_customers, stage_orders, stage_payments)
from martwright.sources.catalog import materialize_table


def judge_rows(rows: DataFrame, tests: dict[tuple[str, str], Column]) -> DataFrame:
    """Each distinct row once, with its number of ``_copies`` and the tests that it ``_failed``.

    ``tests`` maps ``(column, test)`` to the condition under which a row fails. Besides, ``id`` must be
    filled, and all rows that share one fail. Repeated ids are few, and only they are joined back.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = per_key(distinct.where("id IS NOT NULL"), ["id"], F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = distinct.join(repeated, "id", "left")
    failing = {("id", "not_null"): F.col("id").isNull(), ("id", "unique"): F.col("_n").isNotNull(), **tests}
    failed = F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test")))
        for (column, test), condition in failing.items()]))
    return marked.select(*rows.columns, "_copies", failed.alias("_failed"))


def outside(column: str, values: tuple[str, ...]) -> Column:
    """Whether a filled value is none of ``values``."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*values)


def set_aside(judged: DataFrame, source: str) -> DataFrame:
    """One row per row set aside and test it failed; each copy beyond the first fails the test ``copy``."""
    copy = F.array_repeat(F.struct(F.lit("id").alias("column_name"), F.lit("copy").alias("test")), (F.col("_copies") - 1).cast("int"))
    reasons = F.explode(F.concat("_failed", copy)).alias("_reason")
    rows = [c for c in judged.columns if not c.startswith("_")]
    return judged.select(F.lit(source).alias("source"), *rows, reasons).select("source", *rows, "_reason.*")


def quarantine_build(raw_customers: DataFrame, raw_orders: DataFrame, raw_payments: DataFrame, database: str, root: str) -> DataFrame:
    """Build the ``customers`` and ``orders`` tables of ``database`` from accepted rows only.

    An order also needs an accepted customer. Under ``root``, ``quarantine/<table>`` holds the rows set
    aside, in full and with the tests they failed, and ``tests`` the verdicts of the twenty
    declared tests on the accepted rows and marts; the build fails if one does not pass. An order without
    payments has amounts of 0. Returns ``source, id, column_name, test`` of all rows set aside.
    """
    spark = raw_customers.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    aside = []

    def accept(rows: DataFrame, source: str, tests: dict[tuple[str, str], Column]) -> DataFrame:
        judged = stored(judge_rows(rows, tests), f"judged/{source}")
        aside.append(stored(set_aside(judged, source), f"quarantine/{source}"))
        return judged.where(F.size("_failed") == 0).select(*[c for c in rows.columns if c != "_known"])

    customers = accept(raw_customers, "raw_customers", {})
    known = customers.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    orders = accept(raw_orders.join(known, "user_id", "left").select(*raw_orders.columns, "_known"), "raw_orders", {
        ("user_id", "not_null"): F.col("user_id").isNull(),
        ("user_id", "relationships"): F.col("user_id").isNotNull() & F.col("_known").isNull(),
        ("status", "accepted_values"): outside("status", ORDER_STATUSES)})
    payments = accept(raw_payments, "raw_payments", {("payment_method", "accepted_values"): outside("payment_method", PAYMENT_METHODS)})

    staged = {"stg_customers": stage_customers(customers), "stg_orders": stage_orders(orders), "stg_payments": stage_payments(payments)}
    marts = {"customers": customer_mart(*staged.values()),
             "orders": order_mart(staged["stg_orders"], staged["stg_payments"]).fillna(0, [*[f"{m}_amount" for m in PAYMENT_METHODS], "amount"])}
    tables = {name: materialize_table(df, f"{database}.{name}", root) for name, df in marts.items()}
    verdicts = stored(retail_tests(staged | tables), "tests")
    broken = verdicts.where("NOT passed").collect()
    if broken:
        raise RuntimeError(f"accepted rows fail declared tests: {broken}")
    return reduce(DataFrame.unionByName, [rows.select("source", "id", "column_name", "test") for rows in aside])
