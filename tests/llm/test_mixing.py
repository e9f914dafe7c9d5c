"""Mixing: targets against a step-by-step reference, and what the mix takes."""

import random

from pyspark.sql import functions as F

from martwright.llm.mixing import mix_sources, mixed_documents, source_targets


def _targets(sizes, weights=(1, 2, 3), most=3):
    """Raise all open sources by weight until each limit is met, one after the other."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    done, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in done]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] >= most * sizes[s]]
        if not over:
            return done | share
        for s in over:
            done[s] = most * sizes[s]
            left -= done[s]


def test_targets(spark):
    for sizes in ({"a": 10, "b": 0, "é": 500, "Z": 3, None: 40}, {"x": 7}, {"a": 0, None: 0},
                  {f"s{i}": i ** 3 for i in range(30)}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
        expected = _targets(sizes)
        assert {r.source: r.source_size for r in rows} == sizes
        for r in rows:
            assert abs(r.target - expected[r.source]) < 1e-6 * (1 + expected[r.source])


def test_mix_is_near_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", " \t\n", "a", "a b"]) if i % 9 == 0 else "w " * rng.randint(1, 60),
             rng.choice(["big"] * 5 + ["s1", "s2", "S", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    first = {r.doc_id: r for r in mix_sources(docs.repartition(7)).collect()}
    again = {r.doc_id: r for r in mix_sources(docs.repartition(2)).collect()}
    assert first == again and len(first) == len(rows)
    taken, target = {}, {}
    for doc_id, text, source, _ in rows:
        r = first[doc_id]
        assert r.size == len((text or "").split()) and 0 <= r.copies <= 3
        taken[source] = taken.get(source, 0) + r.size * r.copies
        target[source] = r.target
    for source in target:
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 60
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["n"] for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {k: r.copies for k, r in first.items() if r.copies}


def test_rows_without_an_id_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 3 + [(None, "c d", "s")] * 2 + [(2, "e", "s")], "doc_id bigint, text string, source string")
    mixed = mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in mixed} == {1: 3, None: 2, 2: 1}


def test_no_documents_and_no_words(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mix_sources(docs).count() == 0
    empty = spark.createDataFrame([(1, None, None), (2, "", "a")], docs.schema)
    assert [(r.target, r.copies) for r in mix_sources(empty).collect()] == [(0.0, 0), (0.0, 0)]
