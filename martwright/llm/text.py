"""Splitting whole columns of text into hashed words with array arithmetic.

The text operators work on Arrow batches inside Spark tasks. Everything here is
vectorised over the UTF-8 bytes of many texts at once, so that no Python object
is made per word. ``NULL`` counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_CYCLE = 1 << 16


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection, so distinct values stay distinct."""
    h = np.asarray(h, np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE, _PLACE, _NTH_WORD = constants(256, 1), constants(_CYCLE, 2), constants(64, 3)


def _mask(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


#: Bytes of words made of digits, letters a-z and everything beyond ASCII.
WORD = _mask((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of words parted by blanks, tabs and line ends only.
NON_BLANK = ~_mask((0x20, 0x20), (0x09, 0x0D))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs whose sizes add up to about ``limit``."""
    cut = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(cut, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; every row is in one run."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    for a, b in slices(sizes, limit):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's first byte (one more entry for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of its kind, and for each kind the index of a word of it."""
        codes, _ = pd.factorize(self.hash)
        example = np.empty(codes.max(initial=-1) + 1, np.int64)
        example[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        return codes, example

    def text_of(self) -> np.ndarray:
        """Each word's text number."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes; spans are in order and don't overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    at = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(at, size)
    terms = _BYTE[data[place + np.repeat(start, size)]] * _PLACE[place % _CYCLE]
    return mix(np.add.reduceat(terms, at))


def split_words(texts: pa.Array, inside: np.ndarray = WORD, lower: bool = True) -> Words:
    """All words of the texts: longest runs of bytes marked in ``inside``, after A-Z are lower-cased."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    word = inside[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = word[edge]
    ends[edge - 1] = word[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def word_kinds(texts: pa.Array, limit: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, Words]:
    """For each word of many texts the number of its kind, each text's first word (one more for the end), and the kinds.

    As :func:`split_words` for all texts at once, but only one block's bytes and places are in memory at a time.
    """
    hashes, counts, known = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(0, np.uint64)
    spelled, sizes, kinds = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [known]
    for rows in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), limit=limit):
        words = split_words(rows.column(0))
        hashes.append(words.hash)
        counts.append(np.diff(words.first))
        example = words.distinct()[1]
        new = example[~np.isin(words.hash[example], known)]
        start, size = words.start[new], (words.end - words.start)[new]
        spelled.append(words.data[np.arange(int(size.sum())) + np.repeat(start - np.cumsum(size) + size, size)])
        sizes.append(size)
        kinds.append(words.hash[new])
        known = np.concatenate([known, kinds[-1]])
    # New kinds were kept in the order in which they first occur, which is also how they are numbered.
    codes, _ = pd.factorize(np.concatenate(hashes))
    end = np.cumsum(np.concatenate(sizes))
    return codes.astype(np.int32), np.concatenate([[0], np.cumsum(np.concatenate(counts))]), Words(
        np.concatenate(spelled), end - np.concatenate(sizes), end, np.array([0, len(known)]), known)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words inside one text, and each text's first run (one more for the end).

    A text with fewer words, but not none, has one run: all its words.
    """
    n = np.diff(words.first)
    runs = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(int(first[-1])) + np.repeat(words.first[:-1] - first[:-1], runs)
    take = np.repeat(np.minimum(n, size), runs)
    out = np.repeat(np.minimum(n, size).astype(np.uint64), runs)
    for k in range(size):
        here = k < take
        out[here] += words.hash[at[here] + k] * _NTH_WORD[k]
    return mix(out), first


def ngrams(data: np.ndarray, start: np.ndarray, end: np.ndarray, sizes: tuple[int, ...],
           buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each span of bytes, and the number of each n-gram's span; ``buckets`` is a power of two.

    Spans are put between marks, so that beginnings and ends differ from middles.
    """
    size = end - start + 2
    last = np.cumsum(size) - 1
    first = last - size + 1
    marked = np.empty(int(size.sum()), np.uint64)
    inner = np.ones(len(marked), bool)
    inner[first], inner[last] = False, False
    marked[first], marked[last] = 1, 2
    source = np.arange(len(marked)) + np.repeat(start - first - 1, size)
    marked[inner] = data[source[inner]]
    marked += np.uint64(3)
    owner = np.repeat(np.arange(len(start), dtype=np.int32), size)
    found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for n in sizes:
        if len(marked) >= n:
            stop = len(marked) - n + 1
            inside = owner[:stop] == owner[n - 1:]
            value = sum((marked[k:stop + k] * _NTH_WORD[k] for k in range(n)), np.zeros(stop, np.uint64))[inside]
            value = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - buckets.bit_length())
            found.append(value.astype(np.int64))
            owners.append(owner[:stop][inside])
    return np.concatenate(found), np.concatenate(owners)


class Memory:
    """Whole numbers kept by 64-bit hashes in sorted arrays; it starts anew when it holds ``most`` of them."""

    def __init__(self, most: int = 2_000_000):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.hash, self.value = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def full(self) -> bool:
        return len(self.hash) > self.most

    def find(self, hashes: np.ndarray, make: Callable[[list[int]], np.ndarray]) -> np.ndarray:
        """The numbers of distinct ``hashes``; ``make`` gives those of hashes not met before, by their positions."""
        at = np.searchsorted(self.hash, hashes)
        known = at < len(self.hash)
        known[known] = self.hash[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if not len(new):
            return self.value[at]
        new = new[np.argsort(hashes[new])]
        values = make(new.tolist())
        to = np.searchsorted(self.hash, hashes[new])
        self.hash, self.value = np.insert(self.hash, to, hashes[new]), np.insert(self.value, to, values)
        return self.value[np.searchsorted(self.hash, hashes)]
