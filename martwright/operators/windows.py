"""Window operators: newest version per key and gap-free global numbering."""

from __future__ import annotations

from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import ensure_checkpoint_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], ts_col: str,
                   tiebreak: Sequence[str] = (), nulls_first: bool = True) -> DataFrame:
    """Keep the newest row per key.

    A NULL time ranks newest by default (``nulls_first``), oldest otherwise.
    Ties on time go to the smallest ``tiebreak`` values (binary order, which
    is code-point order). Spark plans this as a partial top-1 before the
    shuffle, so only one row per key and map task crosses the network.
    """
    ts = F.col(ts_col)
    order = [ts.desc_nulls_first() if nulls_first else ts.desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_sequence(df: DataFrame, order_by: Sequence[Column | str], name: str = "slno",
                    num_partitions: int | None = None, cache_input: bool = False) -> DataFrame:
    """Number all rows 1..N without gaps in the given total order.

    Rows are range-partitioned on the order (sampled bounds, like a
    distributed sort), sorted within each partition and written to the
    checkpoint folder, which fixes every row's partition and position. The
    per-partition counts (one row per partition) then give each partition's
    offset, and ``offset + position`` is the number. Nothing runs on a
    single partition, and the result does not depend on the input's
    partitioning; rows equal in every ordering column get consecutive
    numbers in some order.

    Range partitioning reads its input twice (once to sample bounds, once to
    shuffle). ``cache_input`` keeps an expensive input (joins, lookups) on
    executors between the two reads; a plain scan is cheaper to read again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # A random last key splits rows equal in every ordering column over
    # several range partitions, so a large group of copies does not land on
    # one task; the order among such rows is arbitrary anyway.
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by] + [F.col("_tie")]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = df.withColumn("_tie", F.rand())
    # A cached block lost with its executor is recomputed from the plan.
    source = source.persist(StorageLevel.MEMORY_AND_DISK) if cache_input else source
    ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    if cache_input:
        source.unpersist()
    part = F.shiftright(F.col("_pos"), _INDEX_BITS)
    index = F.col("_pos").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select((F.col("_offset") + index + F.lit(1)).alias(name), *df.columns)
