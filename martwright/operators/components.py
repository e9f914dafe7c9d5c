"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.relational import per_key


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``id, component`` of every id that has a link: the smallest id that it reaches.

    ``links`` holds pairs ``a, b`` of one type that can be ordered. Each round points all neighbours
    of an id at the smallest one, first the larger and then the smaller ones, until every
    component is a star around its smallest id; the rounds needed grow with the logarithm of
    the longest chain. Rounds are written to ``work``, a new folder that executors share.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").distinct()

    edges = stored(pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before, k = None, 0
    while (mark := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before, k = mark, k + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = per_key(both, ["a"], F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = stored(pairs(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), f"large-{k}")
        least = per_key(edges, ["a"], F.min("b").alias("m"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(pairs(smaller.unionByName(least.select("a", F.col("m").alias("b")))), f"small-{k}")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
