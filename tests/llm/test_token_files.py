"""Token files: an exact round trip against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest

from martwright.llm.token_files import digest, read_token_files, write_token_files

# Texts made up for the test.
TEXTS = [None, "", " ", "a", "don't I'll we've", "a  b \n\n c\t", "Été à Paris, où ?", " × ÷× , x×,", "日本 語 　 x", "x" * 5000,
         "end <|endoftext|> of", "<|endoftext|>", "tab\t\ttab . , ;; ! !", "1,234.5 km² 3x", "a\r\nb\r\n", "éé, éé."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_round_trip(spark, tmp_path, name):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(folder, name)
    texts = TEXTS + ["".join((t or "-") + " " for t in TEXTS)] * 3
    docs = spark.createDataFrame([(10 * i + 1, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    path = str(tmp_path / "ids")
    write_token_files(docs.repartition(5), path, file)
    rows = read_token_files(spark, path)
    got = {r.doc_id: r.ids for r in rows.collect()}
    tokenizer = Tokenizer.from_file(file)
    expected = {10 * i + 1: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert got == expected
    start = 0
    for r in digest(rows).orderBy("doc_id").collect():
        ids = expected[r.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_no_documents(spark, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(docs, str(tmp_path / "ids"), os.path.join(folder, "byte_bpe_50k.json"))
    assert digest(read_token_files(spark, str(tmp_path / "ids"))).count() == 0
