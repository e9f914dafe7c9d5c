"""Relational building blocks: projections, keyed joins, NOT IN, pivots, unions.

Every function returns a lazy DataFrame. Joins against lookup masters use
:func:`broadcast_if_small`, which proves the master's size before asking for a
broadcast; every other join is left to adaptive execution, which switches to a
broadcast only from measured shuffle sizes and splits skewed partitions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from martwright.functions import run_timestamp, varchar

# Row bound under which a lookup master is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
# Bits that stand for the keys of a list when rows are sifted before a join.
KEY_BITS = 1 << 27


def _cols(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    A larger side is returned unhinted, so the join shuffles both sides instead.
    """
    return broadcast_all_if_small({"df": df}, max_rows)["df"]


def small_frames(frames: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, bool]:
    """Which frames have at most ``max_rows`` rows, checked by a single job.

    Rows are counted by a grouped count over the union of the frames, so
    every task sends one partial count per frame to the final aggregation.
    (A ``limit(max_rows + 1)`` would instead gather up to ``max_rows + 1``
    rows from every partition into a single task.)
    """
    tagged = None
    for name, df in frames.items():
        one = df.select(F.lit(name).alias("_frame"))
        tagged = one if tagged is None else tagged.unionByName(one)
    counts = {r["_frame"]: r["_n"] for r in tagged.groupBy("_frame").agg(F.count(F.lit(1)).alias("_n")).collect()}
    return {name: counts.get(name, 0) <= max_rows for name in frames}


def broadcast_all_if_small(frames: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """:func:`broadcast_if_small` for several lookups at once, checked by a single job."""
    small = small_frames(frames, max_rows)
    return {name: F.broadcast(df) if small[name] else df for name, df in frames.items()}


# -- projections -------------------------------------------------------------

def project_rename(df: DataFrame, mapping: dict[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, rename and order columns: ``{source: target}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def conform_types(df: DataFrame, contract: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Cast to declared column types: ``(target, source, type)`` in output order.

    ``varchar(n)`` keeps the first ``n`` characters; any other type is a cast.
    """
    out = []
    for target, source, dtype in contract:
        dtype = dtype.strip().lower()
        if dtype.startswith("varchar("):
            width = int(dtype[len("varchar("):-1])
            out.append(varchar(source, width).alias(target))
        else:
            out.append(F.col(source).cast(dtype).alias(target))
    return df.select(*out)


def month_bounds(as_of: datetime | date) -> tuple[datetime, datetime]:
    """``[first instant of as_of's month, first instant of the next month)``."""
    start = datetime(as_of.year, as_of.month, 1)
    nxt = (start + timedelta(days=32)).replace(day=1)
    return start, nxt


def filter_current_month(df: DataFrame, ts_col: str, as_of: datetime) -> DataFrame:
    """Rows whose timestamp falls on a day of ``as_of``'s calendar month.

    Equivalent to ``to_date(ts) BETWEEN month_start AND last_day``, written as
    a half-open range on the raw column so that Parquet row groups are skipped.
    NULL timestamps never qualify.
    """
    start, nxt = month_bounds(as_of)
    ts = F.col(ts_col)
    return df.where((ts >= run_timestamp(start)) & (ts < run_timestamp(nxt)))


# -- joins -------------------------------------------------------------------


def _key_frame(keys: DataFrame, name: str) -> DataFrame:
    """A one-column key frame with a private column name."""
    return keys.select(F.col(keys.columns[0]).alias(name))


def drop_most_unlisted(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop most rows whose ``on`` is not listed, and none that is, before a join that shuffles the rest.

    The first column of ``keys`` sets bits at its hashes, in bitmaps of 16 MB at most that every task
    gets, however long the list is. Keys of other types than ``on`` can be equal with different hashes; then all rows stay.
    """
    kind = keys.schema[0].dataType
    if kind != df.schema[on].dataType or not (isinstance(kind, IntegralType) or kind == StringType()):
        return df
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    bits = (keys.select(place(keys.columns[0]).alias("_bit")).groupBy(F.expr("_bit DIV 32768").alias("_bitmap"))
            .agg(F.expr("bitmap_construct_agg(_bit % 32768)").alias("_set")))
    columns = df.columns
    marked = df.withColumn("_place", place(on))
    found = F.expr("_bitmap = _place DIV 32768 AND (shiftright(CAST(conv(hex(substring(_set, "
                   "CAST(_place % 32768 DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(_place % 8 AS INT)) & 1) = 1")
    return marked.join(F.broadcast(bits), found, "left_semi").select(*columns)


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` equals some value of ``keys`` (a semi-join).

    Each row appears once however often its key is listed; NULL never matches.
    """
    k = _key_frame(keys, "_restrict_key")
    df = drop_most_unlisted(df, keys, on)
    return df.join(k, df[on] == k["_restrict_key"], "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose ``on`` equals no value of ``keys``; rows with a NULL key are kept."""
    k = _key_frame(keys, "_anti_key")
    return df.join(k, df[on] == k["_anti_key"], "left_anti")


def exclude_not_in(df: DataFrame, col: str, excluded: DataFrame) -> DataFrame:
    """``col NOT IN (SELECT ... excluded)`` with SQL's NULL rules, at any list size.

    One NULL in the list rejects every row; an empty list keeps every row, NULL
    keys included; otherwise a row is kept when its key is not NULL and absent
    from the list. The list is counted by one scalar subquery (run once, no
    join) and matched by an ordinary anti-join that may shuffle, rather than
    the null-aware anti-join that always broadcasts the whole list.
    """
    k = _key_frame(excluded, "_not_in_key")
    stats = k.select(F.struct(F.count(F.lit(1)).alias("rows"),
                              F.count_if(F.col("_not_in_key").isNull()).alias("nulls"))).scalar()
    kept = df.join(k, df[col] == k["_not_in_key"], "left_anti")
    return kept.where((stats["rows"] == 0) | ((stats["nulls"] == 0) & F.col(col).isNotNull()))


def per_key(df: DataFrame, keys: Sequence[str], *figures: Column) -> DataFrame:
    """``df.groupBy(keys).agg(figures)``, ready for a join with rows that may have a hot key.

    Grouping by the keys as one struct hides from Spark that the result already lies by
    key. The join then shuffles both sides, and only such a join can adaptive
    execution split at a hot key.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_keys")).agg(*figures)
    return grouped.select("_keys.*", *grouped.columns[1:])


def count_matches(df: DataFrame, keys: DataFrame, on: Sequence[str], key_on: Sequence[str] | None = None,
                  times: str | None = None, name: str = "_times") -> DataFrame:
    """Rows of ``df`` whose key is listed, with the number of times it is; NULL parts never match.

    A row of ``keys`` counts once, or as often as its column ``times`` says. The
    list is first counted per key (map-side combined), so that the join is many-to-one.
    """
    key_on = list(key_on or on)
    listed = keys.select(*[F.col(c).alias(f"_mk{i}") for i, c in enumerate(key_on)],
                         (F.col(times) if times else F.lit(1)).cast("bigint").alias("_listed"))
    counted = per_key(listed, [f"_mk{i}" for i in range(len(key_on))], F.sum("_listed").alias(name))
    return df.join(counted, [df[c] == counted[f"_mk{i}"] for i, c in enumerate(on)], "inner").select(*df.columns, name)


def join_with_multiplicity(df: DataFrame, keys: DataFrame, on: Sequence[str],
                           key_on: Sequence[str] | None = None, times: str | None = None) -> DataFrame:
    """Inner join of ``df`` with a key list, keeping the list's multiplicity.

    Equal to ``df JOIN keys USING (on)`` projected on ``df``'s columns: a key
    listed k times yields k copies of each matching row. Copies are made row by row after
    :func:`count_matches`, so a hot key never meets a many-to-many join.
    """
    counted = count_matches(df, keys, on, key_on, times)
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*df.columns)


def self_join_composite(df: DataFrame, selected: DataFrame, keys: Sequence[str], times: str | None = None) -> DataFrame:
    """Join a selection of ``df``'s keys back to ``df`` on a composite key.

    ``selected`` holds one row per selected row (repeats kept), or one with the number ``times``
    of them. Each row of ``df`` appears once per selected row with an equal key; NULL parts never
    match. Implemented with :func:`join_with_multiplicity`.
    """
    return join_with_multiplicity(df, selected, keys, times=times)


def lookup_composite(df: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]],
                     value: str, alias: str, default: str | None = "") -> DataFrame:
    """Left lookup on several columns, adding ``dim[value]`` as ``alias``.

    A missing description becomes ``default``. ``pairs`` are
    ``(df_column, dim_column)``.
    """
    prefixed = dim.select(*[F.col(d).alias(f"_lk_{alias}_{d}") for _, d in pairs],
                          F.col(value).alias(f"_lk_{alias}_value"))
    cond = [df[a] == prefixed[f"_lk_{alias}_{d}"] for a, d in pairs]
    joined = df.join(prefixed, cond, "left")
    val = F.col(f"_lk_{alias}_value")
    if default is not None:
        val = F.coalesce(val, F.lit(default))
    return joined.select(*[F.col(c) for c in df.columns], val.alias(alias))


def lookup_typed_code(df: DataFrame, dim: DataFrame, on: tuple[str, str], type_col: str,
                      value_col: str, outputs: dict[str, str]) -> DataFrame:
    """Left join on a code, then route the description into one column per type.

    ``outputs`` maps an output column to the code type it takes. The type is
    tested after the join, so a code listed under two types gives two rows,
    each filling its own column.
    """
    left_col, dim_col = on
    d = dim.select(F.col(dim_col).alias("_tc_code"), F.col(type_col).alias("_tc_type"),
                   F.col(value_col).alias("_tc_value"))
    joined = df.join(d, df[left_col] == d["_tc_code"], "left")
    routed = {name: F.when(F.col("_tc_type") == F.lit(t), F.col("_tc_value"))
              for name, t in outputs.items()}
    return joined.withColumns(routed).drop("_tc_code", "_tc_type", "_tc_value")


def join_theta_left(df: DataFrame, dim: DataFrame, condition: Column,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = 64,
                    dim_is_small: bool | None = None) -> DataFrame:
    """Left join whose condition reads only ``df``'s columns.

    A row passing ``condition`` pairs with every row of ``dim``; any other row
    gets NULLs. Written as an equi-join on a constant marker so no nested loop
    is planned: a size-checked ``dim`` is broadcast; a larger one is copied
    into ``salt_buckets`` salts so passing rows spread over many tasks.
    ``dim_is_small`` skips the size check when the caller has done it.
    """
    if dim_is_small is None:
        dim_is_small = small_frames({"dim": dim}, max_broadcast_rows)["dim"]
    if dim_is_small:
        marked = df.withColumn("_theta", F.when(condition, F.lit(0)))
        d = F.broadcast(dim.withColumn("_theta_dim", F.lit(0)))
        joined = marked.join(d, marked["_theta"] == d["_theta_dim"], "left")
    else:
        # A random salt (not a hash of the row) also spreads a group of identical rows.
        marked = df.withColumn(
            "_theta", F.when(condition, (F.rand() * salt_buckets).cast("int")))
        d = dim.withColumn("_theta_dim", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        joined = marked.join(d, marked["_theta"] == d["_theta_dim"], "left")
    return joined.drop("_theta", "_theta_dim")


# -- aggregations ------------------------------------------------------------

def activity_summary(df: DataFrame, key: str, date_col: str, key_alias: str | None = None) -> DataFrame:
    """Per key: earliest and latest date (NULLs skipped) and the number of rows."""
    return (df.groupBy(F.col(key).alias(key_alias or key))
            .agg(F.min(date_col).alias("first_order"),
                 F.max(date_col).alias("most_recent_order"),
                 F.count(F.lit(1)).alias("number_of_orders")))


def sum_via_parent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                   group_col: str, value: str, alias: str) -> DataFrame:
    """Sum a child value by a column of its parent row(s).

    Equal to ``child LEFT JOIN parent ... GROUP BY parent.group_col``: each
    child row counts once per matching parent row, and children with no
    parent form one NULL group. The child is summed per key first, so the
    join sees one row per key however skewed the child is.
    """
    sums = child.groupBy(F.col(child_key).alias("_svp_key")).agg(F.sum(value).alias("_svp_sum"))
    p = parent.select(F.col(parent_key).alias("_svp_pkey"), F.col(group_col).alias("_svp_group"))
    joined = sums.join(p, sums["_svp_key"] == p["_svp_pkey"], "left")
    return (joined.groupBy(F.col("_svp_group").alias(group_col))
            .agg(F.sum("_svp_sum").cast(sums.schema["_svp_sum"].dataType).alias(alias)))


def pivot_sum(df: DataFrame, key: str, category: str, values: Sequence[str], amount: str,
              total_alias: str = "total_amount") -> DataFrame:
    """One ``<value>_amount`` column per listed category, plus a total.

    ``SUM(CASE WHEN category = v THEN amount ELSE 0 END)`` per value: other
    rows add 0, NULL amounts are skipped, and a column is NULL only when all
    of its contributions are NULL. Unlisted categories count in the total.
    One aggregation, with map-side partial sums.
    """
    aggs = [F.sum(F.when(F.col(category) == F.lit(v), F.col(amount)).otherwise(F.lit(0))).alias(f"{v}_amount") for v in values]
    return df.groupBy(key).agg(*aggs, F.sum(amount).alias(total_alias))
