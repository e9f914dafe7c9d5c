"""The trie of conversations, against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from martwright.llm import prefix_trie as trie
from martwright.session import fresh_dir

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]


def _expected(conversations):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in ids if conversations[c] == node)
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                    sum(len(x) == len(node) + 1 for x in below), len(childless),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("shard", [3, 2048])
def test_made_up_conversations(spark, monkeypatch, shard):
    """Turns made up for the test; a third of the conversations are equal and one is long."""
    monkeypatch.setattr(trie, "SHARD", shard)
    rng = random.Random(shard)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["é", "hello", ""])) for _ in range(rng.randint(0, 5)))
                     for c in range(60)}
    conversations |= {c: (("user", "same"), ("bot", "reply")) for c in range(70, 100)} | {200: (("user", "same"),) * 60}
    df = spark.createDataFrame([(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations.items()],
                               "conv_id bigint, turns array<struct<role string, text string>>").repartition(4)
    assert _rows(trie.prefix_trie(df, fresh_dir(spark, "trie"))) == _expected(conversations)


def test_turns_with_gaps(spark):
    """Turns made up for the test."""
    rows = [(1, 2, "bot", "b", 0), (1, None, "user", None, 0), (1, 1, None, "a", 0), (1, 1, None, "a", 0), (None, 1, "user", "x", 0)]
    grouped = trie.group_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns int"))
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in grouped.collect()] == \
        [(1, [("user", ""), ("", "a"), ("", "a"), ("bot", "b")])]


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id bigint, turns array<struct<role string, text string>>")
    assert _rows(trie.prefix_trie(df, fresh_dir(spark, "trie"))) == []
