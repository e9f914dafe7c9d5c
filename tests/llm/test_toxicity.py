"""Toxicity: accuracy on texts and word forms that training never saw."""

import random
import subprocess
import sys

import pyarrow as pa

from martwright.llm.samples import labelled_sample
from martwright.llm.text import split_words, word_kinds
from martwright.llm.toxicity import score_toxicity, toxicity_model, train_toxicity

STEMS = ["grobnak", "zwirfel"]


def _made_up(rng, toxic, n):
    """Harmless syllable words; toxic texts hold one or more invented insults with random endings."""
    syllable = lambda: rng.choice(["ba", "lo", "mi", "tu", "re", "son", "ka", "den"])
    words = ["".join(syllable() for _ in range(rng.randint(1, 4))) for _ in range(n)]
    if toxic:
        for _ in range(1 + n // 80):
            words[rng.randrange(n)] = rng.choice(STEMS) + "".join(syllable() for _ in range(2))
    return " ".join(words)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, _made_up(rng, i % 4 == 0, rng.randint(5, 300)), int(i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(5000, 1), (1, None)], "doc_id bigint, toxic int")
    model = toxicity_model(docs, labels)
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (1002, "?!", None),
                                 (1003, _made_up(rng, False, 60000) + " grobnaklo", None)], docs.schema)
    got = {r.doc_id: r.score for r in score_toxicity(docs.unionByName(odd), model).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    held = [(got[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 600]
    assert sum(held) / len(held) > 0.97
    assert max(got[1000], got[1001], got[1002]) < 0.5 and got[1003] > 0.7


def test_without_both_labels():
    for y in ([], [0, 0], [1, 1]):
        model = train_toxicity(pa.array(["a b"] * len(y), pa.string()), y)
        assert 0 <= model.score(pa.array(["a b", None]))[0] <= 1


def test_only_long_texts_of_a_label(spark):
    """All toxic texts are longer than what is learned from one text."""
    rng = random.Random(5)
    rows = [(i, " ".join([_made_up(rng, False, 40)] + ["grobnak" + rng.choice(["lo", "mi"])] * 60 * (i % 2)), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 500, max_chars=300)
    assert sample.num_rows == 200 and max(map(len, sample["text"].to_pylist())) <= 300
    assert sample["cut"].to_pylist() == [len(t) > 300 for _, t, _ in rows]
    assert {r.doc_id % 2 for r in score_toxicity(docs, toxicity_model(docs, labels)).where("score > 0.7").collect()} == {1}


def test_words_are_numbered_the_same_in_blocks():
    texts = pa.array(["B a b", None, "", "c a ü", "a" * 50, "b b"])
    whole = split_words(texts)
    for limit in (1, 5, 1 << 20):
        codes, first, kinds = word_kinds(texts, limit)
        assert codes.tolist() == whole.distinct()[0].tolist() and first.tolist() == whole.first.tolist()
        assert [kinds.data[a:b].tobytes().decode() for a, b in zip(kinds.start, kinds.end)] == ["b", "a", "c", "ü", "a" * 50]


def test_training_on_much_text_takes_little_memory():
    """12 MB of text; the limit leaves room beside Spark in a driver process of 1.5 GB."""
    code = ("import random, resource, pyarrow as pa; from martwright.llm.toxicity import train_toxicity; r = random.Random(1);"
            "w = [''.join(r.choice('abcdefghijklmnop') for _ in range(r.randint(2, 9))) for _ in range(200_000)];"
            "t = pa.array([' '.join(r.choices(w, k=600)) for _ in range(3000)]); del w;"
            "peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1000; before = peak();"
            "train_toxicity(t, [i % 3 == 0 for i in range(3000)], epochs=3); print(peak() - before)")
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 350
