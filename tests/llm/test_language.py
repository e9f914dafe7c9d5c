"""Language identification: held-out accuracy on made-up languages, and odd texts."""

import random

from martwright.llm.language import identify_language, language_model

SYLLABLES = {"aa": ["ka", "lu", "mi", "tor"], "bb": ["sch", "ein", "ung", "tor"], "cc": ["é", "oux", "ait", "mi"]}


def _made_up(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice("abc") * 2 for _ in range(500)]
    rows = [(i, _made_up(rng, x, rng.randint(4, 300)), x) for i, x in enumerate(langs)]
    schema = "doc_id bigint, text string, lang string"
    model = language_model(spark.createDataFrame(rows[:300] + [(900, "x", None), (901, None, "aa")], schema))
    odd = [(1000, None, None), (1001, "", "aa"), (1002, " 12 ?!", "aa"), (1003, _made_up(rng, "bb", 40000), None)]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows[300:] + odd, schema), model).collect()}
    assert len(got) == 204 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == x for i, _, x in rows[300:]) >= 196
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "bb"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id bigint, text string, lang string")
    assert identify_language(docs, language_model(docs)).collect()[0].lang_pred == "und"
