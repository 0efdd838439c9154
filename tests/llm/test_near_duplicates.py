"""Groups against a comparison of all pairs, on made-up texts with edits around the threshold."""

import random
import re

import numpy as np

import tifo.llm.near_duplicates as near_duplicates_module
from tifo.llm.near_duplicates import SignatureTree, near_duplicates


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [min((d for (d, _), g in zip(rows, group) if g == own and d is not None), default=None) for own in group]
    return sorted(((d, len(s), i if s else d) for (d, _), s, i in zip(rows, sets, ids)), key=repr)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{k}é" for k in range(400)]
    passage = rng.choices(words, k=60)
    rows = []
    for k in range(60):
        text = rng.choices(words, k=rng.choice([2, 4, 5, 8, 40, 150])) + passage * (k % 3 == 0)
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy).replace("w1", "W1")))
    rows += [(None, rows[5][1]), (3, rows[3][1]), (9000, None), (9001, ""), (9002, " \t"), (9003, "one two"), (9004, "One\vtwo"), (9005, "x y " * 60_000), (9006, "x y " * 60_000 + "z")]
    rng.shuffle(rows)
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out), key=repr) == brute(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trees_lose_no_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**32, 200)
    sets = [np.unique(np.concatenate((base[: rng.integers(80, 200)], rng.integers(0, 2**32, rng.integers(0, 90))))) for _ in range(150)]
    sets.sort(key=len)
    bits = np.zeros((len(sets), 1024), bool)
    for row, s in zip(bits, sets):
        row[s % 1024] = True
    tree = SignatureTree(np.packbits(bits, axis=1).view(np.uint64), np.array([len(s) for s in sets]), np.arange(len(sets)))
    found = {pair for i, j in tree.pairs() for pair in zip(i.tolist(), j.tolist())}
    alike = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * (both := len(np.intersect1d(sets[i], sets[j]))) >= 75 * (len(sets[i]) + len(sets[j]) - both)}
    assert alike and alike <= found
    assert len(found) < 0.7 * len(sets) * (len(sets) - 1) / 2


def test_trees_join_a_large_group_by_few_pairs():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2**63, 8, np.uint64) | np.uint64(1) << rng.integers(0, 63, (300, 8), np.uint64)
    n = np.sort(np.bitwise_count(bits).sum(axis=1).astype(np.int64) + 5)
    tree = SignatureTree(bits, n, np.arange(300))
    every = sum(len(i) for i, _ in tree.pairs())
    joins = list(tree.joins(lambda i, j: True))
    assert every > 40_000 and len(joins) == 299 and len(set(tree.group.tolist())) == 1


def test_candidate_pairs_grow_with_the_texts(spark, monkeypatch):
    """A group of texts that are alike, but not similar enough, leaves fewer pairs than texts."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    common = rng.choices(words, k=80)
    rows = [(k, " ".join(common + rng.choices(words, k=24))) for k in range(120)]
    found = []
    search = near_duplicates_module._tree_pairs

    def counted(*args, **more):
        pairs = search(*args, **more)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates_module, "_tree_pairs", counted)
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out), key=repr) == brute(rows)
    assert found and sum(found) < 2 * len(rows)


def test_any_name_of_the_key(spark):
    rows = [(k, f"the same {k // 2} words in both of these texts") for k in range(4)]
    for name in ("class", "component", "id"):
        out = near_duplicates(spark.createDataFrame(rows, f"{name} long, text string"), name)
        assert sorted((r[name], r.component_id) for r in out.collect()) == [(0, 0), (1, 0), (2, 2), (3, 2)]
