"""Keyed incremental refresh: prospect keys, replace-by-key and layered passes.

A report is refreshed by key: the rows of every listed key are rebuilt from
source and all other rows of the previous snapshot are carried forward. The
anti-join uses the key *list*, not the keys of the fresh rows, so a listed key
without fresh rows is deleted, and prior rows with a NULL key always survive.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import anti_join, exclude_not_in, filter_current_month

DIGITAL_CHANNEL = "DIYA"


def prospect_keys(enquiries: DataFrame, customers: DataFrame, as_of: datetime,
                  channel: str = DIGITAL_CHANNEL, ignore_null_keys: bool = False) -> DataFrame:
    """Application numbers whose enquiry completed in ``as_of``'s month, not from ``channel``.

    One row per qualifying enquiry row (repeats kept), as ``propno``. The
    exclusion follows SQL ``NOT IN``: a NULL ``propno`` among the channel's
    customers empties the result, unless ``ignore_null_keys`` is set, in
    which case NULLs exclude nothing.
    """
    month = filter_current_month(enquiries.select("enquiry_no", "enquiry_completed_date"),
                                 "enquiry_completed_date", as_of)
    excluded = customers.where(F.col("source_from") == F.lit(channel)).select("propno")
    if ignore_null_keys:
        kept = anti_join(month, excluded.where(F.col("propno").isNotNull()), "enquiry_no")
    else:
        kept = exclude_not_in(month, "enquiry_no", excluded)
    return kept.select(F.col("enquiry_no").alias("propno"))


def refresh_key_set(*key_lists: DataFrame) -> DataFrame:
    """SQL ``UNION`` of key lists: every distinct key once (a NULL once)."""
    out = None
    for k in key_lists:
        one = k.select(F.col(k.columns[0]).alias("propno"))
        out = one if out is None else out.unionByName(one)
    return out.distinct()


def replace_by_key(prior: DataFrame, fresh: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``distinct(fresh UNION (prior rows whose key is not listed))``.

    Idempotent: running again with the result as prior and the same fresh
    rows and keys gives the same rows.
    """
    carried = anti_join(prior, keys, on)
    return fresh.unionByName(carried.select(*fresh.columns)).distinct()


def layered_refresh(prior: DataFrame, passes: Sequence[tuple[DataFrame, DataFrame]], on: str) -> DataFrame:
    """Apply :func:`replace_by_key` for each ``(keys, fresh)`` pass in order.

    A later pass wins for keys in several passes. Computed in one plan with
    one final distinct instead of one per pass::

        distinct( F_n  U  (F_{n-1} minus K_n) ... U  (prior minus (K_1 U ... U K_n)) )
    """
    columns = passes[0][1].columns
    parts = []
    for i, (_, fresh) in enumerate(passes):
        later = [k for k, _ in passes[i + 1:]]
        rows = fresh.select(*columns)
        if later:
            rows = anti_join(rows, _union_keys(later), on)
        parts.append(rows)
    parts.append(anti_join(prior.select(*columns), _union_keys([k for k, _ in passes]), on))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _union_keys(key_lists: Sequence[DataFrame]) -> DataFrame:
    out = None
    for k in key_lists:
        one = k.select(F.col(k.columns[0]).alias("_refresh_key"))
        out = one if out is None else out.unionByName(one)
    return out


def changes_by_key(before: DataFrame, after: DataFrame, rebuilt: DataFrame, on: str) -> DataFrame:
    """What changed for each key between two versions of a report; rows without key are left out.

    ``rebuilt`` lists the keys whose rows the later version built anew. ``outcome`` is ``added`` or
    ``removed`` for keys in one version only, else ``rebuilt`` or ``carried``. ``rows_before``,
    ``rows_after``, ``rows_added`` and ``rows_deleted`` count distinct rows. Both versions are
    stacked and grouped, so that no join multiplies a hot key.
    """
    columns = after.columns
    mark = lambda df, old: df.select(*columns, F.lit(old).alias("_old"), F.lit(not old).alias("_new"))
    rows = mark(before, True).unionByName(mark(after, False)).where(F.col(on).isNotNull())
    distinct = rows.groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    facts = distinct.select(on, "_old", "_new", F.lit(False).alias("_listed")).unionByName(
        rebuilt.select(F.col(rebuilt.columns[0]).alias(on), F.lit(False).alias("_old"), F.lit(False).alias("_new"),
                       F.lit(True).alias("_listed")).where(F.col(on).isNotNull()))
    old, new = F.col("_old"), F.col("_new")
    counted = facts.groupBy(on).agg(
        F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"), F.count_if(new & ~old).alias("rows_added"),
        F.count_if(old & ~new).alias("rows_deleted"), F.max("_listed").alias("_listed"))
    outcome = (F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed")
               .when(F.col("_listed"), "rebuilt").otherwise("carried"))
    return counted.where("rows_before + rows_after > 0").select(
        on, outcome.alias("outcome"), "rows_before", "rows_after", "rows_added", "rows_deleted")
