"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected in the mix as often as the source's target
is larger than the source. These expectations are summed up over the source's
documents in a fixed shuffled order, starting at a random offset, and a document
is taken once for each whole number that its own part of the sum reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.session import ensure_checkpoint_dir

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
OFFSETS = 32
_CELLS = 4096


def word_count(text: str) -> Column:
    """Number of words parted by blanks, tabs and line ends; 0 for ``NULL``."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources in the order of their code points, ``NULL`` last, take the weights in
    turn and share the sum of all sizes. A target stops at ``most`` times the
    source's size and the excess goes to the others by weight. The windows run
    over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    sources = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    # Filled in the order in which sources reach their limits: what is left, over the weights that are left.
    order = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    share = left / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
    level = sources.withColumn("_share", share)
    free = F.col("_share") * F.col("_weight") < limit
    return (level.withColumn("_level", F.max(F.when(free, F.col("_share"))).over(every))
            .select("source", "source_size",
                    F.least(limit, F.coalesce(F.col("_level") * F.col("_weight"), limit)).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every document.

    ``copies`` says how often the mix holds the document, at most ``most`` times.
    Of ``OFFSETS`` random offsets each source takes the one that comes nearest to
    its target, which matters for sources of few documents. Runs with equal rows
    and ``seed`` agree. Documents without words are in the mix like others; if no
    document has words, the mix is empty.

    A source may hold most rows: its order goes by a hash of the id, and is
    counted in ``_CELLS`` parts before positions within each part are added.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most)
    place = F.xxhash64("doc_id", F.lit(seed))
    cells = sizes.withColumn("_place", place).withColumn("_cell", F.pmod("_place", F.lit(_CELLS)))
    before = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.groupBy("source", "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), F.col("_cell").alias("_in"), "_before", "source_size", "target"))
    within = Window.partitionBy("source", "_cell").orderBy("_place", "doc_id", "size")
    placed = (cells.withColumn("_nth", F.row_number().over(within))
              .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_cell") == F.col("_in")))
              .withColumn("_nth", F.col("_nth") + F.col("_before"))
              .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
              .select("doc_id", "source", "size", "source_size", "target", "_nth", "_rate"))

    def copies(offset: Column) -> Column:
        upto = lambda n: F.floor(F.col("_rate") * n + offset)
        return upto(F.col("_nth")) - upto(F.col("_nth") - 1)

    def offset(k: int) -> Column:
        return F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    errors = [F.struct(F.abs(F.sum(F.col("size") * copies(offset(k))) - F.first("target")).alias("error"), F.lit(k).alias("k"))
              for k in range(OFFSETS)]
    best = placed.groupBy("source").agg(F.least(*errors)["k"].alias("_k")).withColumnRenamed("source", "_source")
    chosen = F.pmod(F.xxhash64("source", F.lit(seed), F.col("_k")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (placed.join(best, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", copies(chosen).alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it.

    Rows that share a ``doc_id``, or have none, are each taken as often as the one of them that is taken most.
    """
    taken = mix_sources(docs, **settings).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*[docs[c] for c in docs.columns]))
