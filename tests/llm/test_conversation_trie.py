"""The trie of conversations against a dictionary of all beginnings. The chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tifo.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(conversations):
    """All nodes of conversations (id: list of (role, text)), from every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, found in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(found) - 1) * len(k[-1][1].encode()) if k else 0
    return Counter(
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k], hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest())
        for k, m in members.items()
    )


@pytest.mark.parametrize("container", [9, 1000])
def test_nodes_equal_all_beginnings(spark, container):
    rng = random.Random(container)
    turns = [("user", "hi"), ("assistant", "é" * 5), ("user", ""), ("", "hi"), ("system", "a:b")]
    found = {c: rng.choices(turns, weights=[9, 4, 1, 1, 1], k=rng.randint(0, 7)) for c in range(150)}
    long = [("user", str(k % 7)) for k in range(300)]
    found |= {200: long, 201: long[:299], 202: long + turns, 5000: long, 12345678901: long[:150] + turns}
    rows = [(c, k, *t) for c, ts in found.items() for k, t in enumerate(ts)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    out = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, container)
    assert Counter(map(tuple, out.collect())) == by_hand(found)


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, rows without a conversation are left out, repeated rows count twice."""
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b"), (None, 0, "user", "lost")]
    table = spark.createDataFrame([(*r, "x", b"y") for r in rows], SCHEMA + ", path string, node binary")
    expected = by_hand({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
    assert Counter(map(tuple, conversation_trie(table).collect())) == expected
    assert conversation_trie(table.limit(0)).count() == 0
