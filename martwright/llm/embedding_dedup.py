"""Near-duplicate vectors, found by cross-polytope hashing and checked by their cosine.

A vector is turned by random signs and fast Hadamard transforms; its largest
coordinate and that one's sign are its hash. Two such hashes name a bucket. Each vector
lies in one bucket per table and also looks into the buckets of its second
largest coordinates. Vectors that meet are compared exactly, and a pair that meets
more than once counts only the first time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.graph import connected_components
from martwright.llm.text import mix

TABLES = 6
PAGE = 1000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """For each vector and table four buckets: the vector's own, then those it looks into."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    out = np.empty((len(vectors), TABLES, 4), np.int64)
    for table in range(TABLES):
        near = []
        for part in range(2):
            x = padded
            for turn in range(3):
                seed = np.uint64(((table * 2 + part) * 3 + turn) * width)
                x = _hadamard(x * np.where(mix(np.arange(1, width + 1, dtype=np.uint64) + seed) & np.uint64(1), 1.0, -1.0))
            top = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            size = np.take_along_axis(x, top, axis=1)
            swap = np.abs(size[:, 0]) < np.abs(size[:, 1])
            top[swap], size[swap] = top[swap][:, ::-1], size[swap][:, ::-1]
            near.append(2 * top + (size < 0))
        first, second = near
        for k in range(4):
            out[:, table, k] = first[:, k & 1] * 2 * width + second[:, k >> 1]
    return out


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table where two vectors meet, and the bucket that counts there; -1 if they don't."""
    huge = np.iinfo(np.int64).max
    in_b = (a[:, :, :1] == b).any(axis=2)
    in_a = (b[:, :, :1] == a).any(axis=2)
    bucket = np.minimum(np.where(in_b, a[:, :, 0], huge), np.where(in_a, b[:, :, 0], huge))
    table = (in_a | in_b).argmax(axis=1)
    found = bucket[np.arange(len(a)), table]
    return np.where(found == huge, -1, table), found


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1)


def _compare(group: pa.Table, limit: float) -> pa.Table:
    """All links of a crowd, summed up: ``id``, number of other vectors linked, and the smallest id of its group here."""
    ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
    place, page = group.column("place").to_numpy(), group.column("page").to_numpy()
    table, bucket = group.column("t").to_numpy(), group.column("bucket").to_numpy()
    near = _vectors(group.column("near")).reshape(len(ids), TABLES, 4)
    vectors = _vectors(group.column("vector")).astype(np.float64)
    vectors /= np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order], prepend=place[order][:1] - 1, append=place[order][-1:] + 1))
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        rows = order[low:high]
        if len(rows) < 2:
            continue
        i, j = np.nonzero(np.triu(vectors[rows] @ vectors[rows].T >= limit, 1))
        i, j = rows[i], rows[j]
        if page[rows].any():  # two pages of one large bucket: pairs within a page are counted elsewhere
            apart = page[i] != page[j]
            i, j = i[apart], j[apart]
        kept = []
        for at in range(0, len(i), 200_000):
            x, y = i[at:at + 200_000], j[at:at + 200_000]
            t, b = _first_meeting(near[x], near[y])
            kept.append(np.stack([x, y])[:, (t == table[x]) & (b == bucket[x])])
        x, y = np.concatenate([np.zeros((2, 0), np.int64), *kept], axis=1)
        links += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
        while (root[x] != root[y]).any():  # the smallest id spreads along the links
            least = np.minimum(root[x], root[y])
            np.minimum.at(root, x, least)
            np.minimum.at(root, y, least)
    some = links > 0
    return pa.table({"id": ids[some], "links": links[some], "root": root[some]})


def near_duplicate_vectors(vectors: DataFrame, work: str, limit: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding, label``.

    Vectors of one label and length are linked if their cosine is ``limit`` or
    more. Those without label, ``NULL``, empty or zero vectors and those with a
    ``NULL`` or non-finite part link with nothing. ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the rows with that id. At a cosine of
    0.98, hashing misses about one pair in a million. Equal vectors are compared
    once; a bucket of more than ``PAGE`` vectors is compared page by page.
    ``work`` is a new folder that executors share.
    """
    spark = vectors.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    part = F.col("embedding")
    odd = F.exists(part, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("label").isNotNull() & (F.size(part) > 0) & ~odd & F.exists(part, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", part.cast("array<double>").alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    same = [F.xxhash64("label", "vector").alias("k1"), F.xxhash64(F.lit(1), "label", "vector").alias("k2")]
    keys = stored(rows.select("vec_id", "usable", *same), "keys")
    first = stored(keys.where("usable").groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "first")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for n in np.unique(sizes):
                some = batch.filter(pa.array(sizes == n))
                near = pa.array(buckets(_vectors(some.column("vector"))).reshape(some.num_rows, -1).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*some.columns, near], [*some.schema.names, "near"])

    distinct = rows.join(first, F.col("vec_id") == F.col("id")).select("id", "copies", "label", "vector")
    kind = distinct.schema["label"].dataType.simpleString()
    near = stored(distinct.mapInArrow(hashed, f"id bigint, copies bigint, label {kind}, vector array<double>, near array<bigint>"), "near")
    spots = near.select("id", "label", F.size("vector").alias("length"), F.posexplode("near").alias("k", "bucket")) \
        .select("id", "bucket", F.floor(F.col("k") / 4).cast("bigint").alias("t"),
                F.xxhash64("label", "length", F.floor(F.col("k") / 4), "bucket").alias("place"))
    used = spots.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pages = F.ceil(F.col("n") / PAGE)
    busy = stored(used.select("place", pages.cast("int").alias("pages")), "places")
    total = near.count()
    meet = F.expr("""if(pages = 1, array(named_struct('other', -1, 'page', 0)),
        transform(sequence(0, pages - 1), p -> named_struct('other', p, 'page', int(if(p = own, 0, if(own < p, 1, 2))))))""")
    crowd = F.when(F.col("pages") == 1, F.pmod("place", F.lit(TABLES * 4 * total // PAGE + 1))) \
        .otherwise(F.xxhash64("place", F.least("own", "m.other"), F.greatest("own", "m.other")))
    spread = (spots.join(busy, "place").withColumn("own", F.pmod(F.xxhash64("id"), F.col("pages")).cast("int"))
              .withColumn("m", F.explode(meet)).select("id", "t", "bucket", "place", F.col("m.page").alias("page"), crowd.alias("crowd")))
    found = stored(spread.join(near.select("id", "copies", "vector", "near"), "id").groupBy("crowd")
                   .applyInArrow(lambda group: _compare(group, limit), "id bigint, links bigint, root bigint"), "found")
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{work}/components")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = stored(first.join(counts, "id", "left").join(linked, "id", "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "classes")
    own = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return (keys.join(classes, ["k1", "k2"], "left")
            .select("vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"), own.alias("component_id"),
                    (F.col("vec_id") == own).alias("kept")))
