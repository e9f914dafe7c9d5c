"""Finding benchmark items in training documents by winnowed fingerprints.

Words are lower-cased (A-Z) runs of letters, digits and everything beyond ASCII.
Both sides keep the smallest hash of ``GRAM`` words in every stretch of
``span - GRAM + 1`` such hashes. Two texts that share ``span`` words in a row then
share a fingerprint, so no such passage is missed. Every match is laid over the
item and extended word by word, which leaves no false ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.text import Words, blocks, constants, mix, slices, split_words
from martwright.session import ensure_checkpoint_dir

GRAM = 5
AT_ONCE = 1 << 20  # matches, and words laid over each other, that are in memory at a time
_NTH = constants(64, 7)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, whatever text they are in."""
    n = max(0, len(hashes) - size + 1)
    return mix(sum((hashes[k:k + n] * _NTH[k % 64] for k in range(size)), np.zeros(n, np.uint64)))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    return reduce(pick, (values[k:len(values) - width + 1 + k] for k in range(width)))


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of hashes that are the smallest of any ``width`` hashes in a row; ties all count."""
    if len(hashes) < width:
        return np.arange(len(hashes))
    low = _slide(hashes, width, np.minimum)
    top = _slide(np.concatenate([np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    return np.flatnonzero(top == hashes)


class Items:
    """Benchmark items with their fingerprints in sorted order."""

    def __init__(self, texts: pa.Array, span: int):
        words = split_words(texts)
        self.span, self.hash, self.first, self.size = span, words.hash, words.first[:-1], np.diff(words.first)
        item = words.text_of()
        picked = winnow(grams(words.hash, GRAM), span - GRAM + 1)
        picked = picked[(self.size[item[picked]] >= span) & (item[picked] == item[np.minimum(picked + GRAM, len(item)) - 1])]
        # Size of the hashed runs, whether only winnowed ones are kept, and the runs' hashes, places and items.
        self.kinds = [(GRAM, True, *self._sorted(grams(words.hash, GRAM), picked, item))] if len(picked) else []
        for n in np.unique(self.size[(self.size > 0) & (self.size < span)]).tolist():
            short = self.first[self.size == n]
            self.kinds.append((n, False, *self._sorted(grams(words.hash, n), short, item)))

    @staticmethod
    def _sorted(all_grams: np.ndarray, at: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = at[np.argsort(all_grams[at], kind="stable")]
        return all_grams[order], order, item[order]

    def candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an item and the document word where its first word would lie, some at a time."""
        for size, winnowed, prints, at, item in self.kinds:
            hashes = grams(words.hash, size)
            # Items shorter than a span are looked up as a whole, everywhere.
            here = winnow(hashes, self.span - GRAM + 1) if winnowed else np.arange(len(hashes))
            low = np.searchsorted(prints, hashes[here])
            here, low = here[low < len(prints)], low[low < len(prints)]
            same = prints[low] == hashes[here]
            here, low = here[same], low[same]
            times = np.searchsorted(prints, hashes[here], "right") - low
            for a, b in slices(times, AT_ONCE):
                n = times[a:b]
                match = np.arange(int(n.sum())) + np.repeat(low[a:b] - np.cumsum(n) + n, n)
                begin = np.repeat(here[a:b], n) - at[match] + self.first[item[match]]
                # In order and without repeats; places can lie before the first word.
                pair = np.unique(item[match] * (1 << 40) + begin + (1 << 39))
                pair_item, pair_begin = pair >> 40, (pair & ((1 << 40) - 1)) - (1 << 39)
                for c, d in slices(self.size[pair_item], AT_ONCE):
                    yield pair_item[c:d], pair_begin[c:d]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit, and the pairs of text and item that share a window."""
        hit, text_of, found = np.zeros(len(words) + 1, np.int64), words.text_of(), [np.zeros((2, 0), np.int64)]
        for item, begin in self.candidates(words):
            start, end, of = self._shared(words, text_of, item, begin)
            np.add.at(hit, start, 1)
            np.add.at(hit, end, -1)
            found.append(np.unique(np.stack([text_of[start], of]), axis=1))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return np.cumsum(hit)[:-1] > 0, pairs[0], pairs[1]

    def _shared(self, words: Words, text: np.ndarray, item: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """First words, words after the last, and items of the passages that items share with texts when laid over them."""
        size = self.size[item]
        ends = np.cumsum(size)
        pair = np.repeat(np.arange(len(item)), size)
        offset = np.arange(int(ends[-1])) - np.repeat(ends - size, size)
        at = begin[pair] + offset
        inside = (at >= 0) & (at < len(words))
        at = np.clip(at, 0, len(words) - 1)
        same = inside & (words.hash[at] == self.hash[self.first[item][pair] + offset])
        # A run of equal words ends where words differ, the item ends, or the text does.
        new = np.ones(len(same), bool)
        new[1:] = (pair[1:] != pair[:-1]) | ~same[1:] | ~same[:-1] | (text[at[1:]] != text[at[:-1]])
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(same)))
        full = same[start] & (length >= np.minimum(size[pair[start]], self.span))
        start, length = start[full], length[full]
        return at[start], at[start] + length, item[pair[start]]


def _runs(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last words of runs of hit words inside texts."""
    begin, end = hit.copy(), hit.copy()
    begin[1:] &= ~hit[:-1]
    end[:-1] &= ~hit[1:]
    edge = first[(first > 0) & (first < len(hit))]
    begin[edge], end[edge - 1] = hit[edge], hit[edge - 1]
    return np.flatnonzero(begin), np.flatnonzero(end)


def _scan(docs: DataFrame, items: pa.Table, span: int) -> DataFrame:
    """One pass over the documents with the given items; columns of ``docs`` other than ``text`` are passed on."""
    texts, ids = items.column("text").combine_chunks(), items.column("item_id").combine_chunks()
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(texts, span)
        for batch in batches:
            for rows in blocks(batch):
                words = split_words(rows.column("text"))
                hit, text, item = known.find(words)
                begin, end = _runs(hit, words.first)
                cut = lambda places: pa.array(np.searchsorted(places, np.arange(rows.num_rows + 1)).astype(np.int32))
                owner = words.text_of()[begin]
                spans = pa.StructArray.from_arrays([pa.array(begin - words.first[owner]),
                                                    pa.array(end + 1 - words.first[owner])], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [*map(rows.column, others), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(cut(owner), spans),
                     pa.ListArray.from_arrays(cut(text), ids.take(pa.array(item)).cast(pa.string()))],
                    [*others, "n_words", "spans", "items"])

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in others)
    return docs.mapInArrow(run, f"{kinds}n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, span: int = 10,
                         block_chars: int = 32_000_000) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every document.

    ``spans`` are the runs of words (first, one past the last) that lie in any
    occurrence of ``span`` words in a row of an item; an item of fewer words, but
    not none, has to occur as a whole. ``items`` are the ids, as text, of the
    items found. ``NULL`` and empty texts have no words and match nothing.
    Repeated items count once; an item without id marks words but isn't listed.

    The items go to all tasks. Beyond ``block_chars`` characters they are dealt
    into blocks of about that size, and the documents are read once per block, one
    block after the other, so that neither the driver nor a task holds more than
    one. What the blocks find is put together by the documents' texts; repeated
    and missing ids do no harm.
    """
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // block_chars + 1
    items = benchmark.select("item_id", "text").where(F.length("text") > 0).distinct()
    docs = docs.select("doc_id", "text")
    if n == 1:
        return _scan(docs, items.toArrow(), span).withColumn("items", F.array_distinct(F.filter("items", F.isnotnull)))
    ensure_checkpoint_dir(docs.sparkSession)
    keys = ["k1", "k2"]
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))
    block = F.pmod(F.xxhash64("text"), F.lit(n))
    passes = [_scan(docs.select("text", *keys), items.where(block == k).toArrow(), span)
              .where(F.size("spans") > 0).dropDuplicates(keys).checkpoint() for k in range(n)]
    merged = """aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<start:bigint,end:bigint>>), (done, x) ->
        CASE WHEN size(done) > 0 AND element_at(done, -1).end >= x.start
             THEN concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                         'end', greatest(element_at(done, -1).end, x.end))))
             ELSE concat(done, array(x)) END)"""
    found = reduce(DataFrame.unionByName, passes).groupBy(*keys).agg(
        F.expr(merged).alias("spans"), F.array_distinct(F.filter(F.flatten(F.collect_list("items")), F.isnotnull)).alias("items"))
    sizes = _scan(docs, items.limit(0).toArrow(), span).select("doc_id", "n_words", *keys)
    none = lambda column: F.coalesce(column, F.array().cast(found.schema[column].dataType)).alias(column)
    return sizes.join(found, keys, "left").select("doc_id", "n_words", none("spans"), none("items"))
