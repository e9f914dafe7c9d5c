"""Benchmark passages in documents, against a brute-force search."""

import random
import re
import tracemalloc

import pyarrow as pa

from martwright.llm.decontamination import Items, find_benchmark_items
from martwright.llm.text import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def _brute(docs, items, span=10):
    out = {}
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            parts = _words(item)
            size = min(span, len(parts))
            windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    if item_id is not None:
                        found.add(str(item_id))
        out[doc_id] = (len(words), hit, found)
    return out


def _made_up():
    """Random texts over few words, with planted passages and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["Ab", "c3", "été", "Über", "x", "yy", "z9", "日本"])
    say = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(i, say(rng.choice([1, 3, 9, 10, 11, 14, 30]))) for i in range(25)]
    items += [(25, None), (26, ""), (27, " .. "), (3, items[3][1]), (None, say(12))]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "x")]
    for i in range(4, 70):
        parts = [say(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            item = (rng.choice(items)[1] or "").split(" ")
            a = rng.randint(0, max(0, len(item) - 9))
            parts += [" ".join(item[a:a + rng.randint(8, 15)]).upper(), " ", say(rng.randint(0, 9))]
        docs.append((i, " ".join(parts)))
    return docs, items


def test_same_as_brute_force_with_one_block_and_with_several(spark):
    docs, items = _made_up()
    expected = _brute(docs, items)
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id bigint, text string, items int").repartition(3)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for chars in (10**6, 600):
        rows = find_benchmark_items(frame, bench, block_chars=chars).collect()
        got = {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, set(r["items"])) for r in rows}
        assert len(rows) == len(docs)
        assert got == expected
        assert sum(bool(x[1]) for x in got.values()) > 20


def test_repeated_and_missing_ids(spark):
    """Rows keep their own results whatever their ids, with one block of items and with several."""
    rng = random.Random(4)
    items = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(12))) for i in range(9)]
    docs = [(1, "a b"), (1, items[0][1]), (1, items[0][1]), (None, f"x {items[1][1]}"), (None, None), (1, f"{items[2][1]} {items[3][1]}")]
    want = sorted([(2, 0, []), (12, 12, ["0"]), (12, 12, ["0"]), (13, 12, ["1"]), (0, 0, []), (24, 24, ["2", "3"])])
    for chars in (10**6, 200):
        rows = find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                    spark.createDataFrame(items, "item_id bigint, text string"), block_chars=chars).collect()
        assert sorted((r.n_words, sum(s.end - s.start for s in r.spans), sorted(r["items"])) for r in rows) == want
        assert sorted(r.doc_id is None for r in rows) == [False] * 4 + [True] * 2


def test_benchmark_of_five_word_items_only(spark):
    rng = random.Random(2)
    say = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    items = [(i, say(5)) for i in range(40)]
    docs = [(i, f"{say(20)} {text} {say(20)}") for i, text in items]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                 spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in found} == {i: ([(20, 25)], [str(i)]) for i, _ in items}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in find_benchmark_items(docs, none).collect()] == [(1, 2, [], [])]
    assert find_benchmark_items(docs.limit(0), none).count() == 0


def test_one_repeated_word_takes_little_memory():
    """4 MB of one word against an item that repeats it, too."""
    known = Items(pa.array(["spam " * 60]), 10)
    words = split_words(pa.array(["spam " * 800_000 + "end"]))
    tracemalloc.start()
    hit, text, item = known.find(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hit.sum() == 800_000 and (text.tolist(), item.tolist()) == ([0], [0])
    assert peak < 300e6
