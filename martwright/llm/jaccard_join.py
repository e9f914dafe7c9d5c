"""Joining documents whose sets of word n-grams are nearly equal, with signature trees.

Equal sets are joined first, and one document stands for each. Sets are cut into
so many parts that two linked ones always have an equal part; documents that do
are brought together, and each such crowd is joined by a tree: a node holds the OR of its sets' bitmaps and the range of their
sizes. Going down from the root, a pair of nodes is left as soon as their common
bits and sizes allow no two sets to overlap enough. What remains is compared
exactly, unless both sets are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.graph import connected_components
from martwright.llm.text import NON_BLANK, blocks, mix, shingles, split_words
from martwright.operators.relational import anti_join, broadcast_if_small

WORDS = 4
PERCENT = 85
BITS = 2048
LEAF = 16
PAGE = 1000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words."""
    found, first = shingles(split_words(texts, NON_BLANK), words)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(found[a:b])


def set_parts(found: np.ndarray, percent: int = PERCENT) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A set cut into parts, once for each size class that sets linked with it can be in.

    Gives the class, in how many parts two linked sets can differ at most, and
    hashes and sizes of all parts. In a class, hashes are dealt into as many
    parts for every set. Linked sets differ in few hashes and so in at most as
    many parts. If all parts are put in one order, whatever it is, the first of
    both sets, one more than can differ, hold an equal one.
    """
    n = len(found)
    largest = 100 * n // percent
    values = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
    for bits in range(n.bit_length(), largest.bit_length() + 1) if n else ():
        top = (1 << bits) - 1
        differ = (100 - percent) * (n + min(largest, top)) // (100 + percent)
        if differ:
            parts = top * (100 - percent) // min(65, percent) + 2
            size = np.bincount(((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), minlength=parts)
            ends = np.cumsum(size)
            yield bits, differ, mix(values[ends] - values[ends - size]
                                    + mix(np.arange(parts, dtype=np.uint64) + np.uint64(bits << 40))), size


def signatures(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of parts of a set; any two different sets that are linked share at least one.

    Parts of many hashes come first, as unrelated sets hardly share those.
    """
    out = [np.zeros(0, np.uint64)]
    for _, differ, inside, size in set_parts(found, percent):
        rank = (255 - np.minimum(size, 255)).astype(np.uint64) << np.uint64(56) | inside >> np.uint64(8)
        out.append(np.partition(rank, differ)[:differ + 1])
    return np.concatenate(out)


def sketch(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles``, two checksums of the whole set, and its signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch):
                sets = list(shingle_sets(rows.column("text"), words))
                n = np.array([len(s) for s in sets], np.int64)
                parts = [signatures(s, percent) for s in sets]
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                        for f in (lambda s: s, lambda s: mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(n), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int64)))],
                    ["doc_id", "n_shingles", "k1", "k2", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, k1 bigint, k2 bigint, parts array<bigint>")


def all_parts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, class, differ, parts``: a row for each document and size class of :func:`set_parts`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch):
                found = [(i, *cut) for i, s in zip(rows.column("doc_id").to_pylist(), shingle_sets(rows.column("text"), words))
                         for cut in set_parts(s, percent)]
                if found:
                    ids, classes, differ, parts, _ = zip(*found)
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(classes, pa.int32()), pa.array(differ, pa.int64()),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int64)))],
                        ["doc_id", "class", "differ", "parts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, class int, differ bigint, parts array<bigint>")


def rarest_parts(parts: DataFrame) -> DataFrame:
    """``doc_id, part``: of each document and class the parts that fewest documents have, one more than can differ.

    Text that many otherwise unrelated documents share gives them common parts, which come last here.
    """
    # What a document has alone comes first and meets nobody: it only takes places, so it need not be sorted.
    posts = parts.select("doc_id", "class", (F.col("differ") + 1 - F.size("parts")).alias("spare"), F.explode("parts").alias("part"))
    common = posts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("doc_id", "class")
    return (posts.join(common, "part").withColumn("nth", F.row_number().over(own.orderBy("n", "part")))
            .withColumn("common", F.count(F.lit(1)).over(own)).where("nth <= spare + common").select("doc_id", "part"))


class _Groups:
    """Union-find over a crowd's sets."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i


def _up(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    return pick.reduceat(values, np.arange(0, len(values), LEAF), axis=0)


def tree_join(sets: list[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set the smallest position of those that it is linked with, directly or by others.

    Sets are linked if ``100 * intersection >= percent * union``. With two
    sides, only sets of different sides are compared.
    """
    groups = _Groups(len(sets))
    # Similar sets mostly have the same smallest hash, which puts them next to each other in the tree.
    order = sorted((i for i, s in enumerate(sets) if len(s)), key=lambda i: (int(side[i]), int(sets[i][0]), len(sets[i])))
    if len(order) < 2:
        return np.arange(len(sets))
    bits = np.zeros((len(order), BITS), np.uint8)
    for k, i in enumerate(order):
        bits[k, (sets[i] & np.uint64(BITS - 1)).astype(np.int64)] = 1
    size = np.array([len(sets[i]) for i in order])
    maps = np.packbits(bits, axis=1).view(np.uint64)
    # Tokens beyond the first on a bit could also be common ones.
    extra = size - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    sides = side[order]
    levels = [(maps, size, size, extra, sides, sides)]
    while len(levels[-1][0]) > 1:
        m, low, high, more, a, b = levels[-1]
        levels.append((_up(m, np.bitwise_or), _up(low, np.minimum), _up(high, np.maximum), _up(more, np.maximum),
                       _up(a, np.minimum), _up(b, np.maximum)))
    two = side.min() != side.max()
    left, right = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        m, low, high, more, a, b = levels[depth]
        kept = []
        for at in range(0, len(left), 20_000):
            x, y = left[at:at + 20_000], right[at:at + 20_000]
            need = percent * np.maximum(low[x] + low[y], np.maximum(low[x], low[y])) / (100 + percent)
            fits = (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
            if two:
                fits &= (a[x] != b[y]) | (a[y] != b[x])
            x, y, need = x[fits], y[fits], need[fits]
            most = np.bitwise_count(m[x] & m[y]).sum(axis=1, dtype=np.int64) + np.minimum(more[x], more[y])
            kept.append(np.stack([x, y])[:, most >= need])
        left, right = np.concatenate(kept, axis=1)
        if depth:  # to the children of both nodes; of a node with itself, each pair once
            n = len(levels[depth - 1][0])
            child = np.arange(LEAF)
            left, right = (left[:, None, None] * LEAF + child[:, None] + 0 * child, right[:, None, None] * LEAF + child + 0 * child[:, None])
            inside = (left < n) & (right < n) & (left <= right)
            left, right = left[inside], right[inside]
    for x, y in zip(left.tolist(), right.tolist()):
        i, j = order[x], order[y]
        if x == y or groups.root(i) == groups.root(j):
            continue
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((groups.root(i), groups.root(j)))
            groups.parent[b] = a
    return np.array([groups.root(i) for i in range(len(sets))])


def _crowds(members: DataFrame, percent: int) -> DataFrame:
    """``doc_id, crowd, side``: where each document meets others; ``members`` holds ``doc_id, cluster, n_shingles``.

    Small clusters share crowds. Larger ones are cut into pages by size and hash,
    and every two pages whose sizes can match meet: those of the same size class or
    of neighbouring ones.
    """
    step = float(-np.log(percent / 100))
    rows = members.withColumn("class", F.floor(F.log("n_shingles") / F.lit(step)).cast("int"))
    total = rows.count()
    clusters = rows.groupBy("cluster", "class").agg(F.count(F.lit(1)).alias("n"))
    all_sizes = clusters.groupBy("cluster").agg(F.sum("n").alias("all"))
    small = (rows.join(all_sizes.where(F.col("all") <= PAGE), "cluster")
             .select("doc_id", F.concat_ws(":", F.lit("s"), F.pmod(F.xxhash64("cluster"), F.lit(2 * total // PAGE + 1)))
                     .alias("crowd"), F.lit(0).alias("side")))
    pages = clusters.join(all_sizes.where(F.col("all") > PAGE), "cluster").select(
        "cluster", "class", F.ceil(F.col("n") / PAGE).cast("int").alias("pages"))
    upper = pages.select("cluster", (F.col("class") - 1).alias("class"), F.col("pages").alias("above"))
    lower = pages.select("cluster", (F.col("class") + 1).alias("class"), F.col("pages").alias("below"))
    large = (rows.join(pages, ["cluster", "class"]).join(upper, ["cluster", "class"], "left")
             .join(lower, ["cluster", "class"], "left")
             .withColumn("page", F.pmod(F.xxhash64("doc_id"), F.col("pages"))))
    meet = F.expr("""concat(
        transform(sequence(0, pages - 1), p -> named_struct('crowd', concat_ws(':', 'p', cluster, class, least(p, page),
            greatest(p, page)), 'side', int(page > p))),
        if(above IS NULL, array(), transform(sequence(0, above - 1), p -> named_struct('crowd',
            concat_ws(':', 'n', cluster, class, page, p), 'side', 0))),
        if(below IS NULL, array(), transform(sequence(0, below - 1), p -> named_struct('crowd',
            concat_ws(':', 'n', cluster, class - 1, p, page), 'side', 1))))""")
    large = large.select("doc_id", F.explode(meet).alias("m")).select("doc_id", "m.crowd", "m.side")
    return small.unionByName(large)


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in ``ids``, which visit the corpus; it is shuffled only if they are too many for that."""
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi"))


def jaccard_components(docs: DataFrame, work: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked if at least ``percent`` of all word n-grams that either
    has are in both; ``component_id`` is the smallest ``doc_id`` reachable by links.
    A text of fewer than ``words`` words is one n-gram; empty and ``NULL`` texts have
    none and link with nothing. ``work`` is a new folder that executors share.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    sketches = stored(sketch(docs, words, percent), "sketches")
    some = sketches.where("n_shingles > 0")
    first = stored(some.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n")), "sets")
    # Copies are mostly few: leaving them out spares the signatures of all others a shuffle.
    copies = some.select("doc_id", "k1", "k2").join(first.where("n > 1"), ["k1", "k2"]).where("doc_id <> rep").select("doc_id")
    copies = stored(anti_join(copies, first.select("rep"), "doc_id"), "copies")
    reps = anti_join(some.where("doc_id IS NOT NULL"), broadcast_if_small(copies), "doc_id")

    def clustered(posts: DataFrame, name: str) -> DataFrame:
        """``doc_id, cluster`` of the documents that share a part with another one, directly or by others."""
        hubs = stored(posts.groupBy("part").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                      .where("hub < last").select("part", "hub"), f"{name}-hubs")
        near = posts.join(broadcast_if_small(hubs), "part").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
        return connected_components(near, f"{work}/{name}").withColumnsRenamed({"id": "doc_id", "component": "cluster"})

    clusters = clustered(reps.select("doc_id", F.explode("parts").alias("part")), "clusters")
    texts = stored(texts_of(docs, clusters), "texts")
    large = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PAGE).select("cluster")
    # Common text can tie unrelated documents together: large clusters are formed anew, from their rarest parts.
    parts = stored(all_parts(texts.join(clusters.join(large, "cluster", "left_semi"), "doc_id", "left_semi"), words, percent), "parts")
    clusters = clusters.join(large, "cluster", "left_anti").unionByName(clustered(rarest_parts(parts), "rare-clusters"))
    members = stored(clusters.join(sketches.select("doc_id", "n_shingles"), "doc_id"), "members")
    crowds = stored(_crowds(members, percent), "crowds")

    def join(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [s for part in group.column("text").chunks for s in shingle_sets(part, words)]
        root = ids[tree_join(sets, group.column("side").to_numpy(), percent)]
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    links = texts.join(broadcast_if_small(crowds), "doc_id").groupBy("crowd").applyInArrow(join, "a bigint, b bigint")
    linked = connected_components(links, f"{work}/components").withColumnsRenamed({"id": "rep", "component": "_component"})
    of_set = stored(first.drop("n").join(linked, "rep", "left").select("k1", "k2", F.coalesce("_component", "rep").alias("component_id")), "classes")
    return (sketches.select("doc_id", "n_shingles", "k1", "k2").join(of_set, ["k1", "k2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
