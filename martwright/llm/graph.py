"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task joins at once.
BLOCK = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every id to the smallest one that it reaches by the links ``a, b``, in place of these."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        for side in (x, y):
            np.minimum.at(root, root[side], low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        held.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
        if sum(len(a) for a, _ in held) > BLOCK:
            yield pa.RecordBatch.from_arrays([*map(pa.array, stars(*map(np.concatenate, zip(*held))))], ["a", "b"])
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([*map(pa.array, stars(*map(np.concatenate, zip(*held))))], ["a", "b"])


def connected_components(links: DataFrame, work: str, most_rounds: int = 50) -> DataFrame:
    """``id, component`` of every id that has a link: the smallest id that it reaches.

    ``links`` holds pairs ``a, b`` of whole numbers. In each round, tasks of up to
    ``BLOCK`` links join theirs to stars, which settles tables of no more links.
    In larger ones, all neighbours of an id are then pointed at the smallest one,
    first the larger and then the smaller ones, until every component is a star
    around its smallest id. Rounds are written to ``work``, a new folder that
    executors share.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{work}/{name}")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").cast("bigint").alias("a"),
                                                F.least("a", "b").cast("bigint").alias("b")), "links")
    before = None
    for k in range(most_rounds):
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        tasks = mark[0] // BLOCK + 1
        if mark != before:
            edges = stored(edges.coalesce(tasks).mapInArrow(_joined, "a bigint, b bigint"), f"stars-{k}")
        if mark == before or tasks == 1:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(larger.where("a <> b").distinct(), f"large-{k}")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), f"small-{k}")
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
