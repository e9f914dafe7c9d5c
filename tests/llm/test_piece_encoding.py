"""Piece ids, against the library that defines them."""

import os
import random

import pytest

from martwright.llm import piece_encoding
from martwright.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces, read_model


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model(os.path.join(folder, "piece_bpe_32k.model"))


def _texts():
    rng = random.Random(4)
    odd = [None, "", " ", "a  b", "   x", "\n x\t　y ▁z", "Ａ ﬁ é é ​\x00 ﻿", "<s> <0x0A> </s>", "日本語 🙂🙂",
           " " * 100 + "a", "a" * 5000, "def f(x):\n        return 1", "same text", "same text"]
    return odd + ["".join(rng.choice("thein ab\n ") for _ in range(rng.randint(1, 80))) for _ in range(2000)] + \
        ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/") for _ in range(3000)) for _ in range(5)]


def _same(encoder, texts):
    ids, sizes = encoder.encode(texts)
    want = [encoder.library.encode(t or "") for t in texts]
    assert sizes.tolist() == list(map(len, want))
    assert ids.tolist() == [i for w in want for i in w]


def test_same_ids_as_the_library(model):
    _same(PieceEncoder(model), _texts())


def test_long_texts_are_encoded_in_parts(model, monkeypatch):
    monkeypatch.setattr(piece_encoding, "PART", 50)
    _same(PieceEncoder(model), _texts())


def test_words_with_interfering_merges_take_turns(model):
    """A made-up order of merges in which joining one pair makes way for a better one."""
    encoder = PieceEncoder(model)
    a, b, c = 10, 11, 12
    encoder.set_pairs({b << 21 | c: (20, 5), a << 21 | 20: (21, 1), 21 << 21 | b: (22, 2)})
    word = piece_encoding.np.array([a, b, c, b, c], "int32")
    ids, sizes = encoder._encode_words(word, piece_encoding.np.array([0]), piece_encoding.np.array([5]))
    assert ids.tolist() == encoder._in_turn(word.tolist()) == [22, c]


def test_round_trip_in_spark(spark, model):
    texts = _texts()[:200]
    docs = spark.createDataFrame([(i // 2, t, -1) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    library = PieceEncoder(model).library
    want = [(i // 2, library.encode(t or "")) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, r.ids, r.text) for r in rows) == sorted((i, ids, library.decode(ids) if ids else "") for i, ids in want)
    assert encode_pieces(docs.limit(0), model).count() == 0
