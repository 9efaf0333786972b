"""The trie of conversations against one built in memory."""

import hashlib

import numpy as np
import pytest

from shiftlens.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"
rng = np.random.default_rng(9)


def brute_force(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaf = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaf), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def table(spark, conversations):
    rows = [(c, t, r, x, 1, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    return spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], SCHEMA)


@pytest.fixture(params=[False, True], ids=["one shard", "many shards"])
def shards(spark, request):
    """Whether small ranges stay apart."""
    if request.param:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_trie_matches_brute_force(spark, shards):
    # Made-up chat turns. One conversation is long, some are copies, and each of a chain goes on where another ends.
    conversations = {int(c): [(("user", "bot")[i % 2], str(rng.integers(3)) + "é") for i in range(rng.integers(1, 6))] for c in rng.permutation(60)}
    conversations[7] = [("user", str(i)) for i in range(90)]
    conversations |= {100 + i: conversations[7][:40 + i] + [("bot", "end")] * (i % 2) for i in range(20)} | {-5: conversations[3], 130: [("", "")]}
    extra = {**conversations, 200: [], 201: []}
    everyone = spark.createDataFrame([(c,) for c in extra] * 2, "conv_id long")
    got = trie.prefix_trie(table(spark, conversations), everyone).collect()
    assert {tuple(r) for r in got} == brute_force(extra) and len(got) == len({tuple(r) for r in got})


def test_odd_turns(spark):
    rows = [(1, None, None, "a", 1, None), (1, 0, "u", None, 1, None), (1, 0, "u", None, 1, None), (2, 5, "", "a", 1, None), (None, 1, "u", "x", 1, None)]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == brute_force({1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    empty = trie.prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert {tuple(r) for r in empty} == brute_force({3: []})


def test_queue_spills_in_order():
    queue, items = trie.SpillingQueue(limit=10), [tuple(int(x) for x in rng.integers(0, 50, 3)) for _ in range(500)]
    got = []
    for n, item in enumerate(items):
        queue.push(item)
        if n == 250:
            got = list(queue.pop_up_to((20,)))
    assert got == sorted(i for i in items[:251] if i[0] <= 20)
    rest = list(items)
    for i in got:
        rest.remove(i)
    assert list(queue.pop_up_to((99,))) == sorted(rest)
