"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of a fixed length. Filters of several widths run over
a window's bytes, each keeps its strongest response, and a softmax turns these into
probabilities. A text's probabilities are the means over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.samples import labelled_sample
from martwright.llm.text import blocks, text_bytes

WINDOW = 256
WIDTHS = (5, 4, 3, 2)
FILTERS = 12
UNDETERMINED = "und"
_BATCH = 32


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in rows of ``WINDOW``, filled up with blanks, and each text's number of rows."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    rows = -(-size // WINDOW)
    out = np.full(int(rows.sum()) * WINDOW, 0x20, np.uint8)
    shift = (np.cumsum(rows) - rows) * WINDOW - offsets[:-1]
    out[np.arange(len(data)) + np.repeat(shift, size)] = data
    return out.reshape(-1, WINDOW), rows


@dataclass
class LanguageModel:
    """``filters[k]`` holds every byte value's weights at place ``k`` of those filters that are wide enough, widest first."""

    labels: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's strongest response per filter, and the responses at all places where the widest filter fits."""
        stop = WINDOW - len(self.filters) + 1
        every = self.filters[0].take(rows[:, :stop], axis=0)
        for k, table in enumerate(self.filters[1:], 1):
            every[:, :, :table.shape[1]] += table.take(rows[:, k:stop + k], axis=0)
        return every.max(axis=1) + self.bias, every

    def strongest(self, rows: np.ndarray, pairs: list[np.ndarray], last: list[np.ndarray]) -> np.ndarray:
        """As :meth:`responses`, from the tables of :meth:`byte_pairs`: fewer, wider look-ups."""
        stop = WINDOW - len(self.filters) + 1
        codes = rows[:, :-1].astype(np.int64) * 256 + rows[:, 1:]
        every = pairs[0].take(codes[:, :stop], axis=0)
        for k, table in enumerate([*pairs[1:], *last]):
            at = 2 * (k + 1)
            every[:, :, :table.shape[1]] += table.take((codes if len(table) > 256 else rows)[:, at:stop + at], axis=0)
        return every.max(axis=1) + self.bias

    def byte_pairs(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The tables of every two places in a row as one table for two bytes, and the last one if it is left over."""
        pairs = []
        for a, b in zip(self.filters[::2], self.filters[1::2]):
            pairs.append(np.repeat(a, 256, axis=0))
            pairs[-1][:, :b.shape[1]] += np.tile(b, (256, 1))
        return pairs, self.filters[2 * len(pairs):]

    def softmax(self, top: np.ndarray) -> np.ndarray:
        logit = np.maximum(top, 0) @ self.weights + self.offset
        out = np.exp(logit - logit.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's label and its probability; -1 and 0 for texts without bytes."""
        rows, count = windows(texts)
        if not len(rows) or not self.labels:
            return np.full(len(texts), -1), np.zeros(len(texts))
        tables = self.byte_pairs()
        each = np.concatenate([self.softmax(self.strongest(rows[i:i + _BATCH], *tables)) for i in range(0, len(rows), _BATCH)])
        some = count > 0
        mean = np.zeros((len(texts), len(self.labels)))
        mean[some] = np.add.reduceat(each, (np.cumsum(count) - count)[some]) / count[some][:, None]
        return np.where(some, mean.argmax(axis=1), -1), mean.max(axis=1)


def train_language(texts: pa.Array, labels: list[str], steps: int = 800, batch: int = 64, rate: float = 0.01,
                   seed: int = 3) -> LanguageModel:
    """Fit the network by Adam steps on random windows, each label being drawn equally often."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    n = FILTERS * len(WIDTHS)
    filters = [draw(256, FILTERS * sum(w > k for w in WIDTHS), scale=0.3) for k in range(WIDTHS[0])]
    model = LanguageModel(names, filters, np.zeros(n, np.float32),
                          draw(n, len(names), scale=0.1), np.zeros(len(names), np.float32))
    rows, count = windows(texts)
    target = np.repeat(np.searchsorted(names, labels), count) if names else np.zeros(0, int)
    groups = [np.flatnonzero(target == k) for k in range(len(names))]
    groups = [g for g in groups if len(g)]
    if len(groups) < 2:
        return model
    parameters = [*model.filters, model.bias, model.weights, model.offset]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(g, -(-batch // len(groups))) for g in groups])
        x, y = rows[pick], target[pick]
        top, every = model.responses(x)
        error = model.softmax(top)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ model.weights.T) * (top > 0)
        best = every.argmax(axis=1)
        slopes = [np.zeros_like(table) for table in model.filters]
        for k, slope in enumerate(slopes):
            size = slope.shape[1]
            np.add.at(slope, (x[np.arange(len(y))[:, None], best[:, :size] + k], np.arange(size)), back[:, :size])
        slopes += [back.sum(axis=0), np.maximum(top, 0).T @ error, error.sum(axis=0)]
        for p, slope, m, v in zip(parameters, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def language_model(docs: DataFrame, most: int = 1000, max_chars: int = 20_000) -> LanguageModel:
    """Train on at most ``most`` documents of each ``lang`` that is not ``NULL``."""
    sample = labelled_sample(docs, docs, "lang", most, max_chars)
    return train_language(sample.column("text").combine_chunks(), sample.column("label").to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; without a letter it is ``und`` with score 0."""
    names = pa.array([*model.labels, None], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch):
                label, score = model.predict(rows.column("text"))
                found = names.take(pa.array(np.where(label < 0, len(names) - 1, label)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pc.fill_null(found, UNDETERMINED), pa.array(score.astype(np.float64))],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select("doc_id", lettered).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
