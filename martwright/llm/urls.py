"""URL filters: rules for hosts and paths, and a learned verdict where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.
It is trained in one process on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.text import ngrams, text_bytes

ALLOW, BLOCK = "allow", "block"
NGRAMS = (3, 4, 5)
BUCKETS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for ``NULL`` and without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    at = F.locate("://", text)
    rest = F.when(at > 0, F.substring(text, at + 3, F.length(text))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def apply_rules(urls: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``rule_verdict`` of the longest rule that fits (else ``NULL``).

    For a hand-written list: each rule is a condition of one expression.
    """
    host, path = split_url(url)
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    split = urls.withColumns({"host": host, "path": path}).withColumn("_found", found)
    return split.withColumns({"rule": F.col("_found.rule"), "rule_verdict": F.col("_found.verdict")}).drop("_found")


def features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of hosts and, apart from them, of paths, with the numbers of their URLs.

    All digits count as 0: running numbers in names and paths say nothing about their subject.
    """
    found = []
    for k, part in enumerate((hosts, paths)):
        data, offsets = text_bytes(part)
        data = np.where((data >= ord("0")) & (data <= ord("9")), np.uint8(ord("0")), data)
        grams, owner = ngrams(data, offsets[:-1], offsets[1:], NGRAMS, BUCKETS)
        found.append((grams + k * BUCKETS, owner))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_score(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """The probability that each URL is to be blocked."""
        grams, owner = features(hosts, paths)
        n = np.maximum(np.bincount(owner, minlength=len(hosts)), 1)
        logit = np.bincount(owner, self.weights[grams], len(hosts)) / np.sqrt(n) + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def train_url_model(hosts: pa.Array, paths: pa.Array, blocked: np.ndarray, epochs: int = 60, rate: float = 0.3) -> UrlModel:
    """Fit the regression by adaptive gradient steps, both labels weighing the same.

    With URLs of one label only, all get that label; with none, all are allowed.
    """
    blocked = np.asarray(blocked, np.float64)
    weights, seen, bias = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-8), 0.0
    if not len(blocked) or blocked.min() == blocked.max():
        return UrlModel(weights, 5.0 if len(blocked) and blocked[0] else -5.0)
    balance = np.where(blocked == 1, 0.5 / blocked.sum(), 0.5 / (1 - blocked).sum())
    grams, owner = features(hosts, paths)
    size = np.sqrt(np.maximum(np.bincount(owner, minlength=len(hosts)), 1))
    for _ in range(epochs):
        logit = np.bincount(owner, weights[grams], len(hosts)) / size + bias
        error = (1 / (1 + np.exp(-logit)) - blocked) * balance
        slope = np.bincount(grams, (error / size)[owner], 2 * BUCKETS) + 1e-6 * weights
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
        bias -= rate * error.sum()
    return UrlModel(weights, float(bias))


def filter_urls(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, most: int = 5000,
                block_from: float = 0.7) -> DataFrame:
    """Add ``host, path, rule, verdict, block_score`` to ``urls``, which holds ``url``.

    The verdict is the longest fitting rule's, else the model's, which blocks from a score of ``block_from``
    on: names that are like none in the table score near 0.5 and are allowed. ``labelled`` is a
    table of ``url`` and ``verdict``; without one, the URLs that rules decide are
    the examples. ``block_score`` is ``NULL`` where a rule decides. At most ``most`` of each verdict are learned from, chosen by hash.
    """
    ruled = apply_rules(urls, rules)
    known = ruled.where("rule IS NOT NULL") if labelled is None else \
        apply_rules(labelled, []).withColumn("rule_verdict", F.col("verdict"))
    known = known.select("host", "path", "rule_verdict").distinct()
    pick = lambda verdict: known.where(F.col("rule_verdict") == verdict).orderBy(F.xxhash64("host", "path"), "host", "path").limit(most)
    table = pick(ALLOW).unionByName(pick(BLOCK)).toArrow().combine_chunks()
    column = lambda name: pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in table.column(name).chunks)])
    model = train_url_model(column("host"), column("path"),
                            np.array([v == BLOCK for v in table.column("rule_verdict").to_pylist()], float))

    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model.block_score(hosts, paths))

    open_ = F.col("rule").isNull()
    return (ruled.withColumn("block_score", F.when(open_, score(F.when(open_, F.col("host")), F.when(open_, F.col("path")))))
            .withColumn("verdict", F.coalesce("rule_verdict", F.when(F.col("block_score") >= block_from, BLOCK).otherwise(ALLOW)))
            .drop("rule_verdict"))
