"""The corpus pipeline on a small table of made-up documents."""

import os
import random

import pytest

import corpus_pipeline


def test_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice(["ba", "lo", "mi", "tu", "re"]) for _ in range(3)) for _ in range(n))
    item = say(30)
    rows = [(i, say(60) + (" grobnak grobnak" if i % 5 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(300)]
    copied = rows[1][1]
    rows += [(1000, copied, "en", "s0", 1), (1001, copied + " x", "en", "s1", 1), (1002, f"{say(50)} {item} {say(50)}", "en", "s2", 1),
             (1003, None, None, None, None), (1004, "", "en", "s0", 0), (None, say(40), "en", "s1", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: {r.doc_id for r in frame.collect()}
    clean = {i for i in range(300) if i % 5} | {1000, 1001, 1002, 1003, 1004, None}
    _, stages = zip(*corpus_pipeline.STAGES)
    kept = stages[0](spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == clean
    kept = stages[1](spark, kept, folder)
    assert kept.columns == docs.columns and ids(kept) == clean - {1000, 1001}
    kept = stages[2](spark, kept, folder)
    assert kept.columns == docs.columns and ids(kept) == clean - {1000, 1001, 1002}
    mixed = stages[3](spark, kept, folder)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(kept)
    assert stages[4](spark, mixed, folder).count() == mixed.count()
