"""Token counts, against a tokenizer that builds the tokens of the same vocabulary."""

import os
import random

import pytest

from martwright.llm.token_counts import count_tokens, read_vocabulary


def _tokenizer(vocabulary):
    from tokenizers import Tokenizer, models, pre_tokenizers

    unknown = [("<unk>", 0.0)]
    by_byte = any(p == "<0x00>" for p, _ in vocabulary)
    out = Tokenizer(models.Unigram(unknown + vocabulary, 0, by_byte))
    out.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", False)
    return out


def test_made_up_vocabulary_with_ties(spark):
    rng = random.Random(2)
    pieces = {"".join(rng.choice("ab▁") for _ in range(rng.randint(1, 4))) for _ in range(40)}
    pieces = sorted(p for p in pieces if "▁" not in p[1:])
    vocabulary = [(p, -float(rng.randint(1, 4))) for p in pieces if p != "b"]
    texts = [None, "", " ", "  a", "c", "ccab c", "日本"] + \
        ["".join(rng.choice("aaabb c") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    _same(spark, vocabulary, texts)


def test_public_vocabulary(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["The quick brown fox, it's  here.\nNew line\t tab 12345", "Où est l'été ? Ça và 日本語 🙂🙂 x", "a" * 3000, None,
             "Straße über Größe — “quotes” …", "def f(x):\n    if x:\n        return x  ", "   three blanks", " " * 40 + "x"]
    _same(spark, read_vocabulary(os.path.join(folder, "piece_bpe_32k.model")), texts)


def _same(spark, vocabulary, texts):
    tokenizer = _tokenizer(vocabulary)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(tokenizer.encode(t).ids) if t else 0 for i, t in enumerate(texts)}
