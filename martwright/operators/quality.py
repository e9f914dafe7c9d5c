"""Data tests: uniqueness, not-null, accepted values and referential integrity.

Each check returns its violations as a DataFrame and passes when that frame
is empty. :func:`run_tests` evaluates a whole suite into one DataFrame of
violation counts, grouping checks that read the same relation so that each
relation is scanned as few times as possible.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their row counts ``n``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL, repeats included."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact text), with row counts ``n``."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``."""
    p = parent.select(F.col(field).alias("_parent_key"))
    c = child.where(F.col(col).isNotNull())
    return c.join(p, c[col] == p["_parent_key"], "left_anti")


@dataclass(frozen=True)
class DataTest:
    """One declared test: ``kind`` is unique, not_null, accepted_values or relationships."""
    relation: str
    column: str
    kind: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None


def _violations(t: DataTest, relations: dict[str, DataFrame]) -> DataFrame:
    df = relations[t.relation]
    if t.kind == "unique":
        v = check_unique(df, t.column).agg(F.count(F.lit(1)).alias("violations"))
    elif t.kind == "accepted_values":
        v = check_accepted_values(df, t.column, t.values).agg(F.count(F.lit(1)).alias("violations"))
    elif t.kind == "relationships":
        v = check_relationship(df, t.column, relations[t.parent], t.parent_field) \
            .agg(F.count(F.lit(1)).alias("violations"))
    else:
        raise ValueError(f"unknown test kind {t.kind}")
    return v.select(F.lit(t.relation).alias("relation"), F.lit(t.column).alias("column_name"),
                    F.lit(t.kind).alias("test"), F.col("violations"))


def _not_null_counts(relation: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All not-null tests of one relation in a single scan, one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("violations"))
                               for i, c in enumerate(columns)]))
    return (counts.select(rows.alias("r"))
            .select(F.lit(relation).alias("relation"), "r.column_name",
                    F.lit("not_null").alias("test"), "r.violations"))


def run_tests(tests: Sequence[DataTest], relations: dict[str, DataFrame]) -> DataFrame:
    """Violation count and verdict per test: ``relation, column_name, test, violations, passed``."""
    parts = []
    not_null: dict[str, list[str]] = {}
    for t in tests:
        if t.kind == "not_null":
            not_null.setdefault(t.relation, []).append(t.column)
        else:
            parts.append(_violations(t, relations))
    for relation, columns in not_null.items():
        parts.append(_not_null_counts(relation, relations[relation], columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("relation", "column_name", "test", F.col("violations").cast("bigint"),
                      (F.col("violations") == 0).alias("passed"))


def approx_distinct_profile(tables: Sequence[tuple[str, DataFrame, Sequence[str]]],
                            rsd: float = 0.005) -> DataFrame:
    """Row count and estimated distinct non-NULL values per ``(table, column)``.

    One aggregation per table computes the exact row count and a
    HyperLogLog++ sketch per column (relative standard deviation ``rsd``), so
    duplicate keys show without an exact distinct count's shuffle.
    """
    parts = []
    for name, df, columns in tables:
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(columns)])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                            F.col(f"_d{i}").cast("double").alias("approx_distinct"))
                                   for i, c in enumerate(columns)]))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), rows.alias("r"))
                     .select("table_name", "r.column_name", F.col("rows").cast("bigint"), "r.approx_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
