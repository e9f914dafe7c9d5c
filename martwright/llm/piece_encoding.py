"""Encoding texts with a sentencepiece model of merges, many words at a time.

A text is cut between characters that stand next to each other in no piece, so that
no merge crosses a cut. The distinct words between cuts lie in one flat array of
symbols. In each round every word merges its best pair, wherever the pair stands,
from left to right; words without a pair leave the array. Equal scores go to the
leftmost pair, as in the sentencepiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.text import blocks, constants, mix

SPACE = "▁"
PART = 1 << 20       # characters that are encoded at once
LONG_WORD = 2048     # a longer word is merged pair by pair, as each round passes over the whole word
_NONE = np.int32(2**31 - 1)
_SHIFT = 21          # symbol numbers are below 2 ** 21
_PLACE = constants(LONG_WORD, 7)


class Places:
    """Finds the places of whole numbers in a list, many at a time. A number lies in the first free slot from its hash on."""

    def __init__(self, keys: list[int]):
        self.bits = max(8, (16 * len(keys)).bit_length())
        self.key, self.place = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int32)
        for place, (key, slot) in enumerate(zip(keys, self._slots(np.array(keys, np.int64)).tolist())):
            while self.key[slot] >= 0:
                slot = (slot + 1) % len(self.key)
            self.key[slot], self.place[slot] = key, place

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``wanted``, and which of them are in the list; the others' places mean nothing."""
        slot = self._slots(wanted)
        met = self.key[slot]
        there = met == wanted
        other = np.flatnonzero(~there & (met >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.key)
            met = self.key[slot[other]]
            there[other] = met == wanted[other]
            other = other[(met != wanted[other]) & (met >= 0)]
        return self.place[slot], there


class PieceEncoder:
    """Encodes with the pieces of a model file that has a piece for each byte and no user-defined ones.

    A symbol is a piece's id, or ``n_pieces`` plus the code point of a character that is no piece.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        n = self.n_pieces = self.library.get_piece_size()
        self.byte_id = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(map(self.library.is_byte, self.byte_id.tolist())):
            raise ValueError("the model has no pieces for bytes")
        ids = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        pieces = {self.library.id_to_piece(i): i for i in ids}
        order = np.unique([-self.library.get_score(i) for i in ids], return_inverse=True)[1]
        rank = dict(zip(ids, order.tolist()))
        self.of_char = np.arange(n, n + 0x110000, dtype=np.int32)
        self.hash_of_char = mix(np.arange(1, 0x110001))
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i

        def symbol(part: str) -> int | None:
            return pieces.get(part, int(self.of_char[ord(part)]) if len(part) == 1 else None)

        pairs = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                left, right = symbol(piece[:k]), symbol(piece[k:])
                if left is not None and right is not None:
                    pairs[left << _SHIFT | right] = (i, rank[i])
        self.set_pairs(pairs)
        self.joined = Places(sorted({ord(a) << _SHIFT | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])}))

    def set_pairs(self, pairs: dict[int, tuple[int, int]]) -> None:
        """What merges: two symbols' numbers as one, with the symbol they become and its rank."""
        self.pairs, self.known_pairs = pairs, Places(list(pairs))
        self.pair_into, self.pair_rank = np.array([*pairs.values(), (0, _NONE)], np.int32).T

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row and the number of ids of each text; ``None`` counts as the empty text."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            for part in self._parts(self.library.normalize(text or "")):
                parts.append(part)
                owner.append(i)
        found, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        group = (np.cumsum([0, *map(len, parts)]) // PART)[:-1]
        for a, b in zip(*_runs(group)):
            ids, size = self._encode_parts(parts[a:b])
            found.append(ids)
            sizes.append(size)
        total = np.bincount(np.array(owner, np.int64), np.concatenate(sizes), len(texts)).astype(np.int64)
        return np.concatenate(found), total

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of about ``PART`` characters, cut before a blank that no piece joins to what stands before."""
        start = 0
        while len(text) - start > PART:
            end = text.rfind(SPACE, start + 1, start + PART)
            while end > start and self.joined.find(np.array([ord(text[end - 1]) << _SHIFT | ord(SPACE)]))[1][0] \
                    or end > start and text[end - 1] == SPACE:
                end = text.rfind(SPACE, start + 1, end)
            if end <= start:
                break
            yield text[start:end]
            start = end
        yield text[start:]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).astype(np.int64)
        edge = np.cumsum([0, *map(len, parts)])
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(parts), np.int64)
        cut = np.ones(len(chars), bool)
        cut[1:] = ~self.joined.find(chars[:-1] << _SHIFT | chars[1:])[1]
        cut[edge[edge < len(chars)]] = True
        start = np.flatnonzero(cut)
        size = np.diff(start, append=len(chars))
        symbols = self.of_char[chars]
        # Equal words are encoded once; long ones are few and count as different.
        place = np.arange(len(chars)) - np.repeat(start, size)
        hashes = mix(np.add.reduceat(self.hash_of_char[chars] * _PLACE[place % LONG_WORD], start)) >> np.uint64(1)
        long = np.flatnonzero(size > LONG_WORD)
        hashes[long] = (1 << 63) + long.astype(np.uint64)
        codes, kinds = pd.factorize(hashes)
        example = np.empty(len(kinds), np.int64)
        example[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        ids, n_ids = self._encode_words(symbols, start[example], size[example])
        first = np.cumsum(n_ids) - n_ids
        per_word = n_ids[codes]
        before = np.concatenate([[0], np.cumsum(per_word)])
        out = ids[np.arange(int(before[-1])) + np.repeat(first[codes] - before[:-1], per_word)]
        return out, np.diff(before[np.searchsorted(start, edge)])

    def _encode_words(self, symbols: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``symbols[start:start + size]`` in a row, and each word's number of ids."""
        short = np.flatnonzero(size <= LONG_WORD)
        n = size[short]
        at = np.arange(int(n.sum())) + np.repeat(start[short] - (np.cumsum(n) - n), n)
        merged, word, hard = self._rounds(symbols[at], np.repeat(short, n))
        for i in np.concatenate([hard, np.flatnonzero(size > LONG_WORD)]).tolist():
            one = self._in_turn(symbols[start[i]:start[i] + size[i]].tolist())
            merged.append(np.array(one, np.int32))
            word.append(np.full(len(one), i))
        merged, word = np.concatenate(merged), np.concatenate(word)
        order = np.argsort(word, kind="stable")
        merged, word = merged[order], word[order]
        # What is no piece becomes the pieces of its bytes.
        unknown = np.flatnonzero(merged >= self.n_pieces)
        raw = [chr(c).encode() for c in (merged[unknown] - self.n_pieces).tolist()]
        times = np.ones(len(merged), np.int64)
        times[unknown] = list(map(len, raw))
        out = np.repeat(merged, times)
        out[out >= self.n_pieces] = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.bincount(np.repeat(word, times), minlength=len(start))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What two symbols merge into, and the rank of that piece (the best is 0)."""
        at, there = self.known_pairs.find(left.astype(np.int64) << _SHIFT | right)
        return self.pair_into[at], np.where(there, self.pair_rank[at], _NONE)

    def _rounds(self, symbol: np.ndarray, word: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Merge all words round by round: their last symbols, the word of each, and the words left out.

        A word is left out if a merge puts a pair beside it that is as good or better, as the
        next merge is then not the next equal pair. Such words are rare; they are merged pair by pair.
        """
        done, owners, hard = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        into, rank = np.zeros(len(symbol), np.int32), np.full(len(symbol), _NONE)
        if len(symbol) > 1:
            into[:-1], rank[:-1] = self._pair(symbol[:-1], symbol[1:])
            rank[:-1][word[1:] != word[:-1]] = _NONE
        while len(symbol):
            start, end = _runs(word)
            best = np.minimum.reduceat(rank, start)
            best_here = np.repeat(best, end - start)
            open_ = best_here < _NONE
            if not open_.all():
                done.append(symbol[~open_])
                owners.append(word[~open_])
                symbol, word, into, rank, best_here = (x[open_] for x in (symbol, word, into, rank, best_here))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best_here)
            # Of equal pairs that overlap, every second one is left once those before it are merged.
            begin, stop = _runs(at - np.arange(len(at)))
            at = at[(np.arange(len(at)) - np.repeat(begin, stop - begin)) % 2 == 0]
            level, new, owner = rank[at], into[at], word[at]
            last = len(symbol) - 1
            follows = np.minimum(at + 2, last)
            beside = (at + 2 <= last) & (word[follows] == owner)
            bad = beside & (self._pair(new, symbol[follows])[1] <= level)
            symbol[at] = new
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            symbol, word, into, rank = symbol[stay], word[stay], into[stay], rank[stay]
            at -= np.arange(len(at))
            last = len(symbol) - 1
            for here in (at, at - 1):
                ok = (here >= 0) & (here < last)
                left = here[ok]
                into[left], fresh = self._pair(symbol[left], symbol[left + 1])
                rank[left] = np.where(word[left] == word[left + 1], fresh, _NONE)
            rank[-1] = _NONE
            before = np.maximum(at - 1, 0)
            bad |= (at > 0) & (word[before] == owner) & (rank[before] <= level)
            if bad.any():
                out = np.unique(owner[bad])
                hard.append(out)
                stay = ~np.isin(word, out)
                symbol, word, into, rank = symbol[stay], word[stay], into[stay], rank[stay]
        return done, owners, np.concatenate(hard)

    def _in_turn(self, symbol: list[int]) -> list[int]:
        """Merge one word pair by pair, the best first and of equal ones the leftmost."""
        n = len(symbol)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))

        def entry(i: int, j: int) -> tuple | None:
            found = self.pairs.get(symbol[i] << _SHIFT | symbol[j])
            return found and (found[1], i, symbol[i], symbol[j], found[0])

        heap = [e for i in range(n - 1) if (e := entry(i, i + 1))]
        heapify(heap)
        while heap:
            _, i, left, right, new = heappop(heap)
            j = following[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue
            symbol[i], symbol[j] = new, -1
            after, before = following[j], preceding[i]
            following[i] = after
            if after < n:
                preceding[after] = i
                if e := entry(i, after):
                    heappush(heap, e)
            if before >= 0 and (e := entry(before, i)):
                heappush(heap, e)
        return [s for s in symbol if s >= 0]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions of the runs of equal values, and the positions after them."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
    return start, np.append(start[1:], len(values))


def _encoder(model: bytes, kept: dict = {}) -> PieceEncoder:
    """One encoder for each Python worker, shared by its tasks."""
    if model not in kept:
        kept[model] = PieceEncoder(model)
    return kept[model]


def read_model(model_file: str) -> bytes:
    """The contents of a model file, which tasks receive with their code."""
    with open(model_file, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids``: the piece ids of every whole text, without begin or end ids; ``NULL`` and empty texts have none.

    Other columns are left out; repeated rows are encoded each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for rows in blocks(batch, limit=PART):
                ids, sizes = encoder.encode(rows.column("text").to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text`` to rows with ``ids``: what the sentencepiece library decodes them to; ``NULL`` gives the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = [library.decode(ids) if ids else "" for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")

