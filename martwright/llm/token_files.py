"""Token-id files: tokenized documents in ORC, in document order.

ORC suits token ids: integers are stored run-length and bit-packed, every
stripe can be read on its own, and stripe statistics, row indexes and Bloom
filters on the document id let a reader skip what it doesn't need.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.llm.text import NON_BLANK, Memory, blocks, hash_spans, text_bytes

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
FILE_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
                "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20), "compression": "zstd"}
_BYTES = np.arange(256)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LETTER = _VISIBLE & (_BYTES > 0x40) & ((_BYTES & 0x1F) > 0) & ((_BYTES & 0x1F) < 27)
_MARK = _VISIBLE & ~_LETTER & ~((_BYTES > 0x2F) & (_BYTES < 0x3A))
_JOINED = 200


class Encoder:
    """A tokenizer with the ids of the parts that it has met."""

    def __init__(self, definition: str, most_parts: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.by_part = splits_at_blanks(json.loads(definition))
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.length[list(vocabulary.values())] = list(map(len, vocabulary))
        self.parts = Memory(most_parts)
        self._forget()

    def _forget(self) -> None:
        self.parts.clear()
        self.first, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of ids of each text."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def _parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`whole` for distinct parts, many joined to one text where each starts with white space
        after a visible character. As each id stands for a known number of bytes, the parts' ids can be told apart."""
        safe = np.array([not NON_BLANK[x[0]] and bool(_VISIBLE[x[-1]] or x[-2:-1] == b"\xc3") for x in parts], bool)
        sizes = np.zeros(len(parts), np.int64)
        plain = [x for x, ok in zip(parts, safe) if ok]
        ids, _ = self.whole([b"".join(plain[i:i + _JOINED]).decode() for i in range(0, len(plain), _JOINED)])
        ends = np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)))
        sizes[safe] = np.diff(np.searchsorted(np.cumsum(self.length[ids]), ends, "left") + 1, prepend=0)
        rest, sizes[~safe] = self.whole([x.decode() for x, ok in zip(parts, safe) if not ok])
        out = np.empty(int(sizes.sum()), np.int32)
        mask = np.repeat(safe, sizes)
        out[mask], out[~mask] = ids, rest
        return out, sizes

    def _learn(self, parts: list[bytes]) -> np.ndarray:
        """Encode distinct parts and return their numbers."""
        ids, sizes = self._parts(parts)
        number = np.arange(len(self.size), len(self.size) + len(sizes))
        self.first = np.append(self.first, np.cumsum(sizes) - sizes + len(self.ids))
        self.size, self.ids = np.append(self.size, sizes), np.append(self.ids, ids)
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of ids of each text.

        If no piece of the tokenizer reaches over such cuts, texts are cut before
        white space after a visible character, and before a punctuation mark after
        a letter. Each distinct part is encoded once, and its ids are put wherever
        it occurs. A text that spells out an added token is encoded as a whole.
        """
        texts = pc.fill_null(texts, "")
        whole = np.full(len(texts), not self.by_part)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._by_part(texts)
        runs = np.append(np.flatnonzero(np.diff(whole, prepend=~whole[0])), len(whole))
        found = [self.whole(texts[a:b].to_pylist()) if whole[a] else self._by_part(texts[a:b])
                 for a, b in zip(runs[:-1], runs[1:])]
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def _by_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        cut, after = ~NON_BLANK[data], _VISIBLE[data[:-1]]
        after[1:] |= data[:-2] == 0xC3  # the visible two-byte characters from À to ÿ
        cut[1:] &= after
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[offsets[offsets < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        codes, kinds = pd.factorize(hash_spans(data, start, end))
        example = np.empty(len(kinds), np.int64)
        example[codes] = np.arange(len(codes))
        raw = data.tobytes()
        if self.parts.full():
            self._forget()
        place = self.parts.find(kinds, lambda new: self._learn(
            [raw[a:b] for a, b in zip(start[example[new]].tolist(), end[example[new]].tolist())]))[codes]
        n = self.size[place]
        to = np.cumsum(n)
        ids = self.ids[np.arange(int(n.sum())) + np.repeat(self.first[place] - to + n, n)]
        return ids, np.diff(np.append(0, to)[np.searchsorted(start, offsets)])


def _encoder(definition: str, kept: dict = {}) -> Encoder:
    """One encoder for each Python worker; the worker's later tasks use what it has learned."""
    if definition not in kept:
        kept[definition] = Encoder(definition)
    return kept[definition]


def splits_at_blanks(definition: dict) -> bool:
    """Whether the tokenizer always starts a new piece at white space after a visible character."""
    pre = definition.get("pre_tokenizer") or {}
    return (definition.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space"))


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int | None = 0) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every whole text; ``end_id`` is put after each document.

    A ``NULL`` or empty text has no ids but the end id. Other columns are not read.
    The tokenizer's definition goes to the tasks with the code, so only the
    calling process needs the file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tail = np.array([] if end_id is None else [end_id], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for rows in blocks(batch):
                ids, sizes = encoder.encode(rows.column("text"))
                ends = np.cumsum(sizes)
                ids = np.insert(ids, np.repeat(ends, len(tail)), np.tile(tail, len(sizes)))
                sizes = sizes + len(tail)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0) -> None:
    """Tokenize all documents and write them to ``path`` in ascending ``doc_id`` order.

    Files hold disjoint, ascending id ranges. Texts are sorted before they are
    tokenized, as they take less room than their ids.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokenize(ordered, tokenizer_file, end_id).write.options(**FILE_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, file``: all documents in the files."""
    return spark.read.schema(SCHEMA).orc(path).withColumn("file", F.col("_metadata.file_path"))


def document_starts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``start`` to ``rows``: the number of ids of all documents with smaller ``doc_id``.

    Both frames hold ``doc_id, n_tokens, file``, and files have disjoint id
    ranges. Sums run within each file; only the files' totals from ``counts``,
    one row per file, are summed up in one place.
    """
    before = Window.orderBy("low", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (counts.groupBy("file").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("total"))
             .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file")
            .withColumn("start", F.col("_before") + F.col("_within")).drop("_before", "_within"))


def digest(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents from :func:`read_token_files`.

    The checksum covers a document's ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            data = np.ascontiguousarray(ids.flatten().to_numpy(zero_copy_only=False), "<u4").view(np.uint8)
            ends = np.cumsum(sizes) * 4
            sums = [zlib.crc32(data[b - 4 * n:b]) for b, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), pa.array(sizes), pa.array(sums, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"])

    found = rows.select("doc_id", "file", "ids").mapInArrow(
        run, "doc_id bigint, file string, n_tokens bigint, ids_crc32 bigint")
    counts = rows.select("doc_id", "n_tokens", "file")
    return document_starts(found, counts).select("doc_id", "start", "n_tokens", "ids_crc32")
