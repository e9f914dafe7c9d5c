"""A trie of conversations that begin with the same turns.

Conversations are cut into shards of neighbouring ids. In a shard, an index gives for each
(position, turn) the set of conversations that have this turn there, as a bitmap. Going down
from all conversations, the intersection of a node's bitmap with those of the next turns
gives its children, and what no child takes ends at the node. Nodes are named by a hash of
their turns, so that Spark can add up what the shards found. No shard holds more than
``SHARD`` conversations, however many share a beginning.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = 2048
SHARD_TURNS = 1 << 18
ROOT = bytes(16)


def group_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, from rows of ``conv_id, turn, role, text``.

    A missing turn number comes first; equal numbers are ordered by role and text. ``NULL`` roles and
    texts become empty, repeated rows stay, and rows without ``conv_id`` belong to no conversation.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list(filled)).alias("turns"))
    # Sorting puts a struct with a missing number first, too.
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                          .alias("turns"))


@dataclass
class Shard:
    """Conversations in ascending order of their ids; conversation ``i`` has the turns ``first[i]`` up to ``first[i + 1]``."""

    ids: np.ndarray
    first: np.ndarray
    turns: list[bytes]

    def nodes(self) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
        """Each node's name, its parent's, its depth, and the bitmaps of its members and of those that end there."""
        postings, present = defaultdict(int), defaultdict(int)
        first = self.first.tolist()
        for i, (start, end) in enumerate(zip(first, first[1:])):
            for k in range(start, end):
                postings[k - start, self.turns[k]] |= 1 << i
                present[k - start] |= 1 << i
        open_ = [(ROOT, None, 0, (1 << len(self.ids)) - 1)]
        while open_:
            node, parent, depth, members = open_.pop()
            rest = members & present.get(depth, 0)
            yield node, parent, depth, members, members ^ rest
            while rest:
                turn = self.turns[first[lowest(rest)] + depth]
                child = rest & postings[depth, turn]
                rest ^= child
                name = hashlib.blake2b(node + turn, digest_size=16).digest()
                open_.append((name, node, depth + 1, child))


def lowest(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


def positions(bitmap: int) -> np.ndarray:
    """The places of a bitmap's ones."""
    raw = np.frombuffer(bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[Shard, pa.RecordBatch]]:
    """Cut a batch into shards. A new file begins where ids fall, and starts a shard, so that shards don't interleave."""
    ids = np.asarray(batch.column("conv_id"))
    sizes = np.asarray(batch.column("keys").value_lengths(), np.int64)
    before = np.cumsum(sizes) - sizes
    start = 0
    while start < len(ids):
        end = min(start + SHARD, len(ids))
        end = max(start + 1, start + int(np.searchsorted(before[start:end] - before[start], SHARD_TURNS)))
        falls = np.flatnonzero(np.diff(ids[start:end]) < 0)
        end = start + 1 + int(falls[0]) if len(falls) else end
        rows = batch.slice(start, end - start)
        yield Shard(ids[start:end], np.concatenate([[0], np.cumsum(sizes[start:end])]),
                    rows.column("keys").flatten().to_pylist()), rows
        start = end


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard knows of its nodes: members, the smallest of them, and those that end there."""
    for batch in batches:
        for shard, _ in _shards(batch):
            found = list(shard.nodes())
            ends = [shard.ids[positions(x[4])] if x[4] else shard.ids[:0] for x in found]
            sizes = np.cumsum([0, *map(len, ends)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found]), pa.array([x[1] for x in found], pa.binary()),
                 pa.array([x[2] for x in found]), pa.array(shard.ids[[lowest(x[3]) for x in found]]),
                 pa.array([x[3].bit_count() for x in found]), pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(ends)))],
                ["node", "parent", "depth", "conv_id", "n_convs", "ends"])


def _below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over everything below each node, from what each member adds.

    A conversation owns the nodes of which it is the smallest member: those from depth ``owned`` on. Each
    turn before that is one that it shares with a smaller one, and so saves its characters.
    """
    for batch in batches:
        for shard, rows in _shards(batch):
            chars = np.asarray(rows.column("chars").flatten(), np.int64)
            size = np.diff(shard.first)
            depth = np.arange(len(chars)) - np.repeat(shard.first[:-1], size) + 1
            saved = np.where(depth < np.repeat(np.asarray(rows.column("owned")), size), chars, 0)
            upto = np.concatenate([[0], np.cumsum(saved)])
            leaf = np.asarray(rows.column("leaf"), np.int64)
            names, leaves, total = [], [], []
            for node, _, depth, members, _ in shard.nodes():
                at = positions(members)
                names.append(node)
                leaves.append(int(leaf[at].sum()))
                total.append(int((upto[shard.first[at + 1]] - upto[shard.first[at] + max(depth - 1, 0)]).sum()))
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(leaves, pa.int64()), pa.array(total, pa.int64())],
                                             ["node", "n_leaves", "saved"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node over its lists, which come in order; only one list is in memory at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ends")):
            text = ",".join(map(str, ids.values.to_pylist())).encode()
            if name == node:
                digest.update(b"," + text)
            else:
                done.append((node, digest))
                node, digest = name, hashlib.sha256(text)
        yield _digests(done)
    yield _digests([(node, digest)])


def _digests(done: list[tuple]) -> pa.RecordBatch:
    done = [(node, digest.hexdigest()) for node, digest in done if digest]
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())],
                                      ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame, work: str) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``conversations`` holds ``conv_id`` (each once, never ``NULL``) and ``turns``, as :func:`group_turns` makes them; a
    conversation can have no turns. A node is known by ``conv_id``, its smallest member, and ``depth``. Further
    columns: ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below or at it),
    ``saved_chars`` (characters of turns that need not be stored again for each further member, below or at it)
    and ``ends_sha256`` (of the ids that end there, ascending and comma-joined). Without conversations
    there are no rows. Intermediate tables go to the folder ``work``.
    """
    spark = conversations.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def key(turn: F.Column) -> F.Column:
        whole = F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.unhex(F.substring(F.sha2(whole, 256), 1, 32))

    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.transform("turns", key).alias("keys"),
                                F.transform("turns", lambda t: F.length(t["text"])).alias("chars"))
    rows = stored(rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id"), "conversations")
    parts = stored(rows.select("conv_id", "keys").mapInArrow(
        _members, "node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, ends array<bigint>"), "parts")
    nodes = stored(parts.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"),
                                             F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "nodes")

    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    owners = nodes.join(children, "node", "left").groupBy("conv_id").agg(
        F.min("depth").alias("owned"), F.max(F.col("n_children").isNull()).alias("leaf"))
    known = rows.join(owners, "conv_id", "left").select(
        "conv_id", "keys", "chars", F.coalesce("owned", F.size("keys") + 1).cast("bigint").alias("owned"),
        F.coalesce("leaf", F.lit(False)).cast("int").alias("leaf"))
    below = known.sortWithinPartitions("conv_id").mapInArrow(_below, "node binary, n_leaves bigint, saved bigint")
    ends = parts.where(F.size("ends") > 0).select("node", "ends").repartition("node").sortWithinPartitions("node", F.col("ends")[0])
    ends = ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string")

    # All that is known of a node meets in one aggregation.
    every = nodes.unionByName(children, True).unionByName(below, True).unionByName(ends, True)
    whole = every.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("n_convs").alias("n_convs"), F.coalesce(F.max("n_children"), F.lit(0)).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")
