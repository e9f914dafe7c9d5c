"""Removing lines that earlier documents already hold, batch after batch.

Keys of all lines met so far lie in runs: tables that are bucketed and sorted by a
128-bit hash. A new batch is merge-joined with the runs, loses the lines found
there, and adds its own new keys as a further run. When a level holds ``fan_out``
runs they are merged into one run of the next level, so there are few runs to
join at any time, and each key is rewritten only once per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), _UPPER, _LOWER)


class LineRuns:
    """The keys of all lines met so far, in levels of sorted runs under ``path``, a folder that executors share."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, fan_out: int = 4):
        """With as many buckets as a shuffle has partitions, the default, each task writes one file of a run."""
        self.spark, self.path, self.fan_out = spark, path.rstrip("/"), fan_out
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, "h1").write.bucketBy(self.buckets, "h1").sortBy("h1", "h2")
         .option("path", f"{self.path}/level-{level}/{name}").saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def keys(self) -> DataFrame | None:
        """``h1, h2`` of all runs, or ``None`` before the first. No key is in two runs."""
        runs = [self.spark.table(name) for level in self.levels for name in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Merge-anti-join with one run after the other; a run's buckets are read in place, without a shuffle."""
        for level in self.levels:
            for name in level:
                keys = keys.join(self.spark.table(name).hint("merge"), ["h1", "h2"], "left_anti")
        return keys

    def add(self, keys: DataFrame) -> None:
        """Add new distinct keys as a run, then merge the levels that are full."""
        self._write(keys, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            full = self.levels[level]
            self._write(reduce(DataFrame.unionByName, map(self.spark.table, full)), level + 1)
            self.levels[level] = []
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")  # forgets the name of an external table; its files stay
            level += 1

    def close(self) -> None:
        """Forget the runs' table names. Their files stay."""
        for name in [name for level in self.levels for name in level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = []


def _remove(rows: DataFrame) -> DataFrame:
    """Take the lines numbered in ``dropped`` out of ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "").to_pylist()
            dropped = batch.column("dropped").to_pylist()
            lines = np.array([t.count("\n") + 1 for t in text], np.int64)
            for i, gone in enumerate(dropped):
                if gone:
                    gone = set(gone)
                    text[i] = "\n".join(x for k, x in enumerate(text[i].split("\n")) if k not in gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(text, pa.string()), pa.array(lines),
                 pa.array([len(x or ()) for x in dropped], pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return rows.mapInArrow(run, "doc_id bigint, text string, n_lines bigint, n_dropped bigint")


def drop_known_lines(batch: DataFrame, runs: LineRuns, work: str, min_chars: int = 10) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of a batch without the lines that earlier documents hold.

    Of a key met in this batch first, all lines stay in the document with the
    smallest ``doc_id`` and go from the others; keys in ``runs`` lose all their
    lines. Keys under ``min_chars`` characters always stay. ``NULL`` and empty
    texts are one empty line, and a text that loses all its lines is empty. The
    batch's new keys are added to ``runs``. ``work`` is a new folder that
    executors share.
    """
    spark = batch.sparkSession
    docs = batch.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    key = line_key(F.col("line"))
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
             .where(F.length(key) >= min_chars)
             .select("doc_id", "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))
    # One row per key from each map task, however often a line occurs.
    keys = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("other"))
    keys.write.parquet(f"{work}/keys")
    keys = spark.read.schema("h1 bigint, h2 bigint, owner bigint, other bigint").parquet(f"{work}/keys")
    new = runs.unseen(keys)
    new.write.parquet(f"{work}/new")
    new = spark.read.schema(keys.schema).parquet(f"{work}/new")
    known = [keys.join(new, ["h1", "h2"], "left_anti").withColumn("owner", F.lit(None).cast("bigint"))] if runs.levels else []
    repeated = reduce(DataFrame.unionByName, [new.where("owner < other"), *known]).select("h1", "h2", "owner")
    dropped = (lines.join(repeated, ["h1", "h2"]).where("owner IS NULL OR owner < doc_id")
               .groupBy("doc_id").agg(F.collect_list("at").alias("dropped")))
    kept = _remove(docs.join(dropped, "doc_id", "left").select("doc_id", "text", "dropped"))
    kept.write.parquet(f"{work}/kept")
    runs.add(new.select("h1", "h2"))
    return spark.read.schema(kept.schema).parquet(f"{work}/kept")


def dedup_lines(docs: DataFrame, work: str, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """:func:`drop_known_lines` for a whole table, in ``batches`` of ascending ``doc_id`` with about equal numbers of rows.

    Documents whose ``doc_id`` is ``NULL`` come last, in any order, each as a document of its own.
    """
    found = docs.select(F.percentile_approx("doc_id", F.array(*[F.lit(k / batches) for k in range(1, batches)]), 10000)
                        .alias("cuts"), F.count_if(F.col("doc_id").isNull()).alias("unnamed")).first()
    cuts = sorted(set(found.cuts or []))
    runs = LineRuns(docs.sparkSession, f"{work}/runs")
    done = []
    for k, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = docs.where(F.col("doc_id").isNotNull() if low is None else F.col("doc_id") > low)
        part = part if high is None else part.where(F.col("doc_id") <= high)
        done.append(drop_known_lines(part, runs, f"{work}/batch-{k}", min_chars))
    if found.unnamed:
        # Numbered for this batch only, and stored so that the numbers stay.
        rows = docs.where(F.col("doc_id").isNull()).select(F.monotonically_increasing_id().alias("doc_id"), "text")
        rows.write.parquet(f"{work}/unnamed")
        rows = docs.sparkSession.read.schema("doc_id bigint, text string").parquet(f"{work}/unnamed")
        kept = drop_known_lines(rows, runs, f"{work}/batch-unnamed", min_chars)
        done.append(kept.withColumn("doc_id", F.lit(None).cast("bigint")))
    runs.close()
    return reduce(DataFrame.unionByName, done)
