"""The prefix trie against one built from plain dictionaries; turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marketframe.llm import tries

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, node int, n_convs string"


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    for path in members:
        for d in range(len(path) + 1):
            below[path[:d]].append(path)
    inner = {path[:-1] for path in members if path}
    return sorted((
        who[0], len(path), members[path[:-1]][0] if path else -1, len(who), sum(len(p) == len(path) + 1 for p in below[path]),
        sum(p not in inner for p in below[path]), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below[path] if p),
        hashlib.sha256(",".join(str(c) for c in who if len(conversations[c]) == len(path)).encode()).hexdigest(),
    ) for path, who in members.items())


def rows_of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.select(COLUMNS).collect())


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 17])
def test_same_nodes_as_a_plain_trie(spark, shard_turns):
    pick = random.Random(5)
    kinds = [("user", "hi"), ("user", "hié"), ("bot", "hi"), ("", ""), ("u", "ser")]
    conversations = {}
    for conv_id in range(150):
        base = conversations.get(pick.randrange(conv_id), []) if conv_id and pick.random() < 0.7 else []
        conversations[conv_id] = base[:pick.randint(0, 6)] + pick.choices(kinds, k=pick.randint(0, 3))
    conversations[2**60] = conversations[2**60 + 1] = pick.choices(kinds, k=3000)  # long ones, and ids beyond doubles
    rows = [(c, t if t else None, role or None, text or None, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c, "y") for c in [*conversations, None]], "conv_id long, turn string")
    short = {c: t for c, t in conversations.items() if len(t) < 100}
    got = rows_of(tries.prefix_trie(turns, ids, shard_turns))
    assert [r for r in got if r[1] > 20] == [r for r in plain_path(conversations[2**60], 2**60) if r[1] > 20]
    few = turns.where("conv_id < 1000")
    assert rows_of(tries.prefix_trie(few, ids.where("conv_id < 1000"), shard_turns)) == plain_trie(short)


def plain_path(turns, conv_id):
    """Nodes that only conv_id and the id after it pass, under depth 20."""
    saved, out = 0, []
    for d in range(len(turns), 0, -1):
        saved += len(turns[d - 1][1])
        ends = f"{conv_id},{conv_id + 1}" if d == len(turns) else ""
        out.append((conv_id, d, conv_id, 2, int(d < len(turns)), 1, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_repeated_turns_and_no_conversations(spark):
    rows = [(c, 1, "user", text, 1, "x") for c in (1, 2) for text in ("a", "b", "b")]
    got = rows_of(tries.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert [(r[0], r[1], r[3]) for r in got] == [(1, d, 2) for d in range(4)]  # all three turns, in one order for both
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
