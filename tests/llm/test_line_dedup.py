"""Line deduplication, against a plain pass over the documents in order."""

import random
import re

from martwright.llm.line_dedup import LineRuns, dedup_lines, drop_known_lines


def _key(line):
    return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _expected(docs):
    owner, out = {}, {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(_key(x)) < 10 or owner.setdefault(_key(x), doc_id) == doc_id]
        out[doc_id] = ("\n".join(keep), len(lines), len(lines) - len(keep))
    return out


def _made_up(n):
    rng = random.Random(4)
    pool = ["short", "", "  Exactly10 ", "exactly10c", "EXACTLY10C\t", "Ünïcode line É", "ünïcode line É", "  non-breaking x",
            *[f"a longer line number {i}" for i in range(60)]]
    line = lambda: rng.choice([" ", "", "\r"]) + rng.choice(pool) + rng.choice(["", "  ", "\r", "\x0b"])
    docs = [(i * 3, "\n".join(line() for _ in range(rng.randint(1, 9)))) for i in range(n)]
    return docs + [(1, None), (4, ""), (7, "\n\n"), (10, "the same long line\n" * 5), (13, "the same long line\n" * 5)]


def test_whole_table(spark, tmp_path):
    docs = _made_up(200)
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, h1 int, dropped int")
    for batches in (1, 4, 7):
        rows = dedup_lines(frame.repartition(3), str(tmp_path / str(batches)), batches).collect()
        assert len(rows) == len(docs)
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == _expected(docs)


def test_runs_are_merged_and_hold_each_key_once(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), buckets=2, fan_out=2)
    for k in range(5):
        batch = spark.createDataFrame([(k, f"line of batch {k}\nline of every batch")], "doc_id bigint, text string")
        assert drop_known_lines(batch, runs, str(tmp_path / f"b{k}")).collect()[0].n_dropped == int(k > 0)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.keys().count() == runs.keys().distinct().count() == 6
    runs.close()


def test_documents_without_id_come_last(spark, tmp_path):
    docs = [(1, "a line of the first\nits second line"), (None, "a line of the first\nonly here, without id"),
            (None, "a line without id\na line of the first"), (2, "its second line"), (None, None)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    for batches in (1, 4):
        rows = dedup_lines(frame, str(tmp_path / str(batches)), batches).collect()
        assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in rows) == [
            (0, "", 0), (0, "a line without id", 1), (0, "only here, without id", 1), (1, docs[0][1], 0), (2, "", 1)]


def test_no_documents(spark, tmp_path):
    assert dedup_lines(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "x")).count() == 0
