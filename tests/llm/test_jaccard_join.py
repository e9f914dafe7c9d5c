"""The n-gram join against comparing all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from martwright.llm import graph, jaccard_join
from martwright.llm.graph import connected_components
from martwright.llm.jaccard_join import jaccard_components, signatures, texts_of, tree_join


def _components(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def _brute(docs):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    sets = []
    for _, text in docs:
        w = lower(text).split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    return [(d[0], len(s), docs[r][0]) for d, s, r in zip(docs, sets, _components(len(docs), linked))]


def _made_up(rng):
    word = lambda: "".join(rng.choice("abcdé") for _ in range(3))
    docs = [None, "", " \n", "One two", "one TWO", "one two three four", "x"]
    shared = [word() for _ in range(60)]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy + shared * rng.randint(0, 1)))
    docs += rng.sample(docs, 30)
    rng.shuffle(docs)
    return [(i + 5, t) for i, t in enumerate(docs)]


def test_same_as_all_pairs(spark, tmp_path, monkeypatch):
    docs = _made_up(random.Random(8))
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, band string, side int")
    for page in (1000, 6):  # with small pages, large clusters are joined page by page
        monkeypatch.setattr(jaccard_join, "PAGE", page)
        rows = jaccard_components(frame.repartition(3), str(tmp_path / str(page))).collect()
        assert sorted(tuple(r) for r in rows) == _brute(docs)


def test_no_pair_at_the_limit_is_lost(spark, tmp_path):
    """Pairs that share 36 of 45 word sequences, 80 %, and nothing with other pairs."""
    docs = []
    for k in range(6000):
        words = [f"{k}x{i}" for i in range(48)]
        docs += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[9:]))]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    rows = jaccard_components(frame, str(tmp_path / "pairs"), percent=80).collect()
    assert len(rows) == len(docs)
    assert [r for r in rows if r.component_id != r.doc_id // 2 * 2] == []


def test_common_text_does_not_bring_unrelated_documents_together(spark, tmp_path):
    """2,000 documents share a third of their words; only three of them are copies with a changed word."""
    common = " ".join(f"c{i}" for i in range(100))
    docs = [(k, f"{common} " + " ".join(f"{k}x{i}" for i in range(200))) for k in range(2000)]
    docs += [(5000 + k, docs[k][1] + " end") for k in (3, 4, 5)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4)
    rows = jaccard_components(frame, str(tmp_path / "w")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {k: k % 5000 for k, _ in docs}
    assert spark.read.parquet(str(tmp_path / "w" / "crowds")).count() < 20


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for percent in (50, 80, 85, 99):
        for union in [*range(1, 150), *rng.integers(150, 3000, 100).tolist()]:
            found = rng.integers(0, 2**64, union, np.uint64)
            apart = union - -(-percent * union // 100)
            for only in {0, apart // 3, apart // 2, apart}:
                a, b = np.sort(found[only:]), np.sort(found[:len(found) - (apart - only)])
                assert not apart or len(np.intersect1d(signatures(a, percent), signatures(b, percent)))


def test_tree_on_many_sets():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(1, 300), np.uint64)
        for _ in range(10):
            kept = base[rng.random(len(base)) > rng.choice([0, 0.03, 0.1])]
            sets.append(np.unique(kept))
    linked = lambda a, b: len(sets[a]) > 0 and 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))
    assert tree_join(sets, np.zeros(len(sets), np.int64)).tolist() == _components(len(sets), linked)


def test_components(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    ids = sorted({x for link in links if link[0] != link[1] for x in link})
    pairs = {frozenset(x) for x in links}
    root = _components(len(ids), lambda a, b: frozenset((ids[a], ids[b])) in pairs)
    for block in (graph.BLOCK, 30):
        monkeypatch.setattr(graph, "BLOCK", block)
        rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(5), str(tmp_path / f"{block}")).collect()
        assert sorted(tuple(r) for r in rows) == [(x, ids[r]) for x, r in zip(ids, root)]


def test_few_links_take_no_rounds(spark, tmp_path):
    links = spark.range(1, 500).selectExpr("id AS a", "id - 1 AS b")
    assert {r.component for r in connected_components(links, str(tmp_path / "c")).collect()} == {0}
    assert sorted(x.name for x in (tmp_path / "c").iterdir()) == ["links", "stars-0"]


def test_no_documents(spark, tmp_path):
    assert jaccard_components(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "x")).count() == 0


def test_corpus_stays_in_place_when_few_texts_can_be_linked(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
        texts = texts_of(docs, spark.createDataFrame([(3, 3), (7, 3)], "doc_id bigint, cluster bigint"))
        assert sorted(r.doc_id for r in texts.collect()) == [3, 7]
        assert "hashpartitioning" not in texts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
