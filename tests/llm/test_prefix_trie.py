"""The prefix trie of conversations against one built in plain Python."""

import hashlib
import random

import pytest

from keyedflow.llm import prefix_trie
from keyedflow.llm.prefix_trie import conversation_keys

from ..conftest import spark_rows

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, depth string, keys int"


def plain_trie(conversations):
    """``conversations`` maps an id to its turns, pairs of role and text."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return sorted(rows, key=repr)


def rows_of(conversations):
    return [(c, i, role, text, "clash", 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


# Made-up chat turns, just long enough to differ.
TURNS = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("", "é漢😀"), ("u", "serhi"), ("assistant", "long " * 200)]


@pytest.mark.parametrize("range_bytes", [2000, 16 << 20])
def test_trie_equals_plain_trie(spark, monkeypatch, range_bytes):
    draw = random.Random(range_bytes)
    conversations = {}
    for conv_id in draw.sample(range(-50, 90_000), 250):
        # a third are the same conversation, and some go on from it
        turns = TURNS[:3] if draw.random() < 0.4 else draw.choices(TURNS, k=draw.randint(1, 4))
        conversations[conv_id] = turns + draw.choices(TURNS, k=draw.choice([0, 0, 0, 2]))
    conversations[95_000] = draw.choices(TURNS[:2], k=300)
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5)
    assert spark_rows(prefix_trie.prefix_trie(spark, conversation_keys(turns)), COLUMNS) == plain_trie(conversations)


def test_odd_rows_of_conversations(spark):
    odd = [
        (1, None, None, None, None, None),  # a null turn comes first, and nulls count as empty
        (1, 0, "user", "a", None, None),
        (2, 0, "user", "a", None, None),
        (2, 0, "user", "a", None, None),  # a repeated row is a turn of its own
        (None, 0, "user", "a", None, None),  # belongs to no conversation
    ]
    keys = conversation_keys(spark.createDataFrame(odd, SCHEMA))
    without_turns = spark.createDataFrame([(9, [])], "conv_id long, keys array<string>")
    want = {1: [("", ""), ("user", "a")], 2: [("user", "a")] * 2, 9: []}
    assert spark_rows(prefix_trie.prefix_trie(spark, keys.union(without_turns)), COLUMNS) == plain_trie(want)


def test_no_conversations_give_no_nodes(spark):
    nodes = prefix_trie.prefix_trie(spark, conversation_keys(spark.createDataFrame([], SCHEMA)))
    assert nodes.columns == COLUMNS and nodes.count() == 0
