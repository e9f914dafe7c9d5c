"""Counting the tokens of a unigram vocabulary without building them.

An Aho-Corasick automaton finds every piece of the vocabulary inside a word. Going
through the word once, the best score up to each character is kept with its
number of pieces. Of equal scores the path with the longer last piece wins, as in
the tokenizers that use such vocabularies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.text import Memory, blocks, hash_spans, text_bytes

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a sentencepiece model.

    Files of merges hold ranks instead of probabilities. Zipf's law turns them
    into estimates: a piece's probability falls with its rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i))]
    ranked = min(score for _, score in pieces) < -1000
    return [(piece, -math.log(2.0 - score) if ranked else score) for piece, score in pieces]


class UnigramCounter:
    """Counts the tokens of words under a vocabulary; characters without a piece count as their bytes' pieces."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.by_byte = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in vocabulary}
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.memory = Memory()

    def count(self, word: str) -> int:
        """Number of tokens of one word, whose blanks are written as ``SPACE``."""
        n = len(word)
        best, pieces, single = [0.0] + [-math.inf] * n, [0] * (n + 1), [False] * (n + 1)
        unknown = [False] * (n + 1)

        def close(end: int) -> None:
            """Settle a character's end: without a piece of its own it can also be unknown."""
            if not single[end] and best[end - 1] + self.unknown > best[end]:
                best[end], unknown[end] = best[end - 1] + self.unknown, True
                more = len(word[end - 1].encode()) if self.by_byte else int(not unknown[end - 1])
                pieces[end] = pieces[end - 1] + more

        done = 0
        for last, (size, score) in self.automaton.iter(word):
            end = last + 1
            while done < last:
                done += 1
                close(done)
            total = best[end - size] + score
            if total > best[end]:
                best[end], pieces[end] = total, pieces[end - size] + 1
            single[end] |= size == 1
        for end in range(done + 1, n + 1):
            close(end)
        return pieces[n]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text. A text is cut before each run of blanks, as pieces can hold several, and
        starts with a blank; ``NULL`` and empty texts have no tokens. Each distinct word with its blanks is counted once."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        cut = data == 0x20
        cut[1:] &= data[:-1] != 0x20
        cut[offsets[offsets < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        blank = data[start] == 0x20
        # A first word without a blank is the same word as one with it: hash what follows the first blank.
        inner = start + blank
        full = end > inner
        hashes = np.zeros(len(start), np.uint64)
        hashes[full] = hash_spans(data, inner[full], end[full])
        codes, kinds = pd.factorize(hashes)
        example = np.empty(len(kinds), np.int64)
        example[codes] = np.arange(len(codes))
        raw = data.tobytes()
        if self.memory.full():
            self.memory.clear()
        each = self.memory.find(kinds, lambda new: np.array(
            [self.count(SPACE + raw[inner[i]:end[i]].decode().replace(" ", SPACE)) for i in example[new].tolist()], np.int64))
        total = np.concatenate([[0], np.cumsum(each[codes])])
        return np.diff(total[np.searchsorted(start, offsets)])


def _counter(vocabulary: list[tuple[str, float]], kept: dict = {}) -> UnigramCounter:
    """One counter for each Python worker, shared by its tasks."""
    key = hash(tuple(vocabulary))
    if key not in kept:
        kept[key] = UnigramCounter(vocabulary)
    return kept[key]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text under a unigram vocabulary of pieces and log-probabilities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            for rows in blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counter.counts(rows.column("text")))], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint")
