"""Toxicity scores from subword vectors.

A word's vector is the mean of the vectors of its character n-grams, so that
misspelt and inflected forms that training never saw still share most of them. The
mean over the words of a short window goes through a linear softmax, and a text
scores as its worst window, however long it is. Vectors and softmax are trained
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.samples import labelled_sample
from martwright.llm.text import Words, blocks, ngrams, split_words, word_kinds

WINDOW = 2
NGRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18


def subwords(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of the chosen words, and the number of each n-gram's word."""
    return ngrams(words.data, words.start[which], words.end[which], NGRAMS, BUCKETS)


def window_means(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means over each ``WINDOW`` values in a row inside a text, the windows' first values, and each text's first
    window (one more for the end). A text with fewer values, but not none, is one window."""
    n = np.diff(first)
    count = np.where(n > WINDOW, n - WINDOW + 1, (n > 0).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(int(starts[-1])) + np.repeat(first[:-1] - starts[:-1], count)
    size = np.repeat(np.minimum(n, WINDOW), count)
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[at + size] - sums[at]) / np.maximum(size, 1), at, starts


@dataclass
class ToxicityModel:
    """``gram_logit`` is each n-gram vector's product with the softmax's weights (toxic less harmless)."""

    gram_logit: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that a text is toxic; a text without words has that of an empty window."""
        words = split_words(texts)
        out = np.full(len(texts), self.bias)
        if len(words):
            codes, example = words.distinct()
            grams, owner = subwords(words, example)
            total = np.bincount(owner, self.gram_logit[grams], len(example))
            logit = total / np.maximum(np.bincount(owner, minlength=len(example)), 1)
            means, _, starts = window_means(logit[codes], words.first)
            some = np.diff(starts) > 0
            out[some] += np.maximum.reduceat(means, starts[:-1][some])
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def _parts(kinds: Words, size: int = 1 << 15) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of words with the n-grams of each, and the places in the run of the words that they are from."""
    for start in range(0, len(kinds), size):
        part = np.arange(start, min(start + size, len(kinds)))
        yield part, *subwords(kinds, part)


def _sums(to: np.ndarray, values: np.ndarray, at: np.ndarray, n: int, step: int = 1 << 20) -> np.ndarray:
    """Sums of ``values[at]`` by ``to``, without holding all of ``values[at]``."""
    return sum((np.bincount(to[k:k + step], values[at[k:k + step]], n) for k in range(0, len(to), step)), np.zeros(n))


def train_toxicity(texts: pa.Array, toxic: np.ndarray, dimensions: int = 8, epochs: int = 60, rate: float = 1.0,
                   min_texts: int = 8, seed: int = 1) -> ToxicityModel:
    """Fit n-gram vectors and the softmax to labelled texts by adaptive gradient steps over all texts.

    At first every window of a text learns from its label; then only the window
    that scores highest does, as one remark makes a long text toxic while its
    other windows are harmless. N-grams of words met in fewer than ``min_texts``
    texts stay at zero, lest they only recall those texts. Without texts of both kinds, every text scores
    the share of toxic ones.
    """
    toxic = np.asarray(toxic, np.float64)
    share = toxic.mean() if len(toxic) else 0.0
    prior = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    codes, first, kinds = word_kinds(texts)
    if not len(codes) or share in (0.0, 1.0):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    n_kinds = len(kinds)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    n_texts = np.bincount(np.unique(codes * np.int64(len(texts)) + text_of) // len(texts), minlength=n_kinds)
    met, n_grams = np.zeros(BUCKETS), np.ones(n_kinds)
    for part, gram, of in _parts(kinds):
        met += np.bincount(gram, n_texts[part][of], BUCKETS)
        n_grams[part] = np.maximum(np.bincount(of, minlength=len(part)), 1)
    # N-grams that stay are numbered anew; 32 bits do for them and for words.
    used = np.flatnonzero(met >= min_texts)
    number = np.full(BUCKETS, -1, np.int32)
    number[used] = np.arange(len(used))
    grams, owner = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for part, gram, of in _parts(kinds):
        stay = number[gram] >= 0
        grams.append(number[gram[stay]])
        owner.append(part[of[stay]].astype(np.int32))
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(used), dimensions))
    weights, bias = rng.normal(0, 1, dimensions), prior
    seen_v, seen_w, seen_b = np.full(len(used), 1e-8), np.full(dimensions, 1e-8), 1e-8
    n_words = np.diff(first)
    filled = np.flatnonzero(n_words)
    for epoch in range(epochs):
        logit = _sums(owner, vectors @ weights, grams, n_kinds) / n_grams
        means, at, starts = window_means(logit[codes], first)
        if epoch < epochs // 4:
            value = np.bincount(text_of, logit[codes], len(texts))[filled] / n_words[filled]
            error = 1 / (1 + np.exp(-(value + bias))) - toxic[filled]
            per_text = np.zeros(len(texts))
            per_text[filled] = error / n_words[filled]
            per_word = np.bincount(codes, per_text[text_of], n_kinds)
        else:
            top = np.maximum.reduceat(means, starts[:-1][filled])
            error = 1 / (1 + np.exp(-(top + bias))) - toxic[filled]
            window_text = np.repeat(np.arange(len(filled)), np.diff(starts)[filled])
            best = np.flatnonzero(means == top[window_text])
            best = best[np.unique(window_text[best], return_index=True)[1]]
            size = np.minimum(n_words[filled], WINDOW)
            inside = np.arange(WINDOW)[None, :] < size[:, None]
            place = np.where(inside, at[best][:, None] + np.arange(WINDOW), 0)
            per_word = np.bincount(codes[place[inside]], np.repeat(error / size, size), n_kinds)
        pull = _sums(grams, per_word / n_grams, owner, len(used))
        step_w, step_b = pull @ vectors, error.sum()
        seen_v += pull ** 2
        seen_w += step_w ** 2
        seen_b += step_b ** 2
        vectors -= rate * (pull / np.sqrt(seen_v))[:, None] * weights
        weights -= rate * step_w / np.sqrt(seen_w)
        bias -= rate * step_b / np.sqrt(seen_b)
    gram_logit = np.zeros(BUCKETS, np.float32)
    gram_logit[used] = vectors @ weights
    return ToxicityModel(gram_logit, float(bias))


def toxicity_model(docs: DataFrame, labels: DataFrame, toxic: int = 1500, harmless: int = 3000) -> ToxicityModel:
    """Train on at most so many documents of each kind; ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1)."""
    sample = labelled_sample(docs, labels, "toxic", {1: toxic, 0: harmless})
    # A window of a long toxic text may lack what makes it toxic, so it only serves where no text is whole.
    whole = pc.or_(pc.equal(sample.column("label"), 0), pc.invert(sample.column("cut")))
    if pc.any(pc.and_(whole, pc.equal(sample.column("label"), 1))).as_py():
        sample = sample.filter(whole)
    return train_toxicity(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every whole text, from 0 to 1; ``NULL`` scores as the empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(rows.column("text")))],
                                                 ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
