"""Key checks from mergeable sketches, for tables whose keys are too many to shuffle.

A theta sketch holds the smallest hashes of a column's values, 2 to the power of
``SIZE`` at most. Up to that many distinct values its counts are exact; beyond, the
standard error is 0.55 %. Sketches merge and subtract, so a stored sketch per day
answers questions about any period, and two of them show which keys lack a partner.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SIZE = 15
_SLOTS = 256


def table_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with a sketch of each column, under the column's name; NULLs are left out.

    Tasks' sketches are merged in slots first, so that no task receives those of a whole large scan.
    """
    slots = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(_SLOTS)).alias("_slot")).agg(
        *[F.theta_sketch_agg(c, SIZE).alias(c) for c in columns])
    return slots.agg(*[F.theta_union_agg(c, SIZE).alias(c) for c in columns])


def orphan_shares(tables: dict[str, DataFrame], relations: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """How many keys of one table have no partner in another, for each ``(table, column, parent table, parent column)``.

    ``keys`` and ``orphan_keys`` count distinct non-NULL values, and ``orphan_share`` is their ratio, ``NULL``
    without keys. For large tables its error is at most about 1 percentage point. Each table is read once.
    """
    used = {name: sorted({c for t, c, p, f in relations for table, c in ((t, c), (p, f)) if table == name}) for name in tables}
    every = None
    for name, columns in used.items():
        if columns:
            one = table_sketches(tables[name], columns).select(*[F.col(c).alias(f"{name}.{c}") for c in columns])
            every = one if every is None else every.join(one)  # one row each
    sketch = lambda table, column: F.col(f"`{table}.{column}`")
    rows = F.explode(F.array(*[F.struct(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(p).alias("parent_table"), F.lit(f).alias("parent_column"),
        F.theta_sketch_estimate(sketch(t, c)).alias("keys"),
        F.theta_sketch_estimate(F.theta_difference(sketch(t, c), sketch(p, f))).alias("orphan_keys")) for t, c, p, f in relations]))
    return (every.select(rows.alias("r")).select("r.*")
            .withColumn("orphan_share", F.try_divide(F.col("orphan_keys").cast("double"), F.col("keys").cast("double"))))


class KeyHistory:
    """Row counts and key sketches of a growing table per day, under ``path``, a folder that executors share.

    Each load is read once, when it is added; later questions read a few rows per day.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark, self.path, self.columns = spark, path, list(columns)

    def add(self, load: str, rows: DataFrame, day: str) -> None:
        """Add the rows of a load, dated by the column ``day``. Loads may hold earlier days again.

        ``load`` names the delivery. One that is added again, as after a failed run, counts once.
        """
        sketches = rows.groupBy(F.col(day).cast("date").alias("day")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.theta_sketch_agg(c, SIZE).alias(f"keys_{c}") for c in self.columns])
        sketches.select(F.lit(load).alias("load"), "*").write.mode("append").parquet(self.path)

    def days(self) -> DataFrame:
        """``load, day, rows`` and a sketch ``keys_<column>`` for each column; no rows before the first load."""
        schema = "load string, day date, rows bigint" + "".join(f", `keys_{c}` binary" for c in self.columns)
        try:
            stored = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return stored.dropDuplicates(["load", "day"])

    def months(self) -> DataFrame:
        """Per month: ``rows``, and for each column its distinct values in that month and up to its end.

        ``month, rows, <column>_count, <column>_to_date``; rows without a day form a month ``NULL``, which comes
        first. The running window goes over one row per month.
        """
        merged = self.days().groupBy(F.trunc("day", "month").alias("month")).agg(
            F.sum("rows").alias("rows"), *[F.theta_union_agg(f"keys_{c}", SIZE).alias(f"keys_{c}") for c in self.columns])
        so_far = Window.orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = [x for c in self.columns for x in (
            F.theta_sketch_estimate(f"keys_{c}").alias(f"{c}_count"),
            F.theta_sketch_estimate(F.theta_union_agg(f"keys_{c}", SIZE).over(so_far)).alias(f"{c}_to_date"))]
        return merged.select("month", "rows", *counts)
