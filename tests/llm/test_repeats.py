"""Removed bytes against a set of all 50-byte strings, on made-up texts."""

import random

import pyarrow as pa

from tifo.llm.repeats import LENGTH, _settle, remove_repeats


def brute(rows):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        if doc_id is not None:
            for k in range(len(data) - LENGTH + 1):
                first[data[k : k + LENGTH]] = min(doc_id, first.get(data[k : k + LENGTH], doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1 if doc_id is not None else 0):
            if first[data[k : k + LENGTH]] < doc_id:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def test_removed_bytes_equal_all_windows(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdé ", k=9))
    passages = ["".join(word() for _ in range(rng.randint(4, 12))) for _ in range(12)]
    rows = []
    for k in range(150):
        parts = [rng.choice(passages)[rng.randint(0, 9) :] if rng.random() < 0.5 else word() * rng.choice([1, 8]) for _ in range(rng.randint(0, 8))]
        rows.append((rng.randint(0, 120), "".join(parts)))
    rows += [(None, passages[0]), (500, None), (501, ""), (502, "x" * 49), (503, "x" * 50), (504, "x" * 300_000), (505, "x" * 51 + "y"), rows[3], rows[3]]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out), key=repr) == brute(rows)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_own_columns_stay(spark):
    rows = [(k, "x" * 60, k, "own") for k in range(2)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, ranges long, text_id string")).collect()
    assert sorted((r.doc_id, r.ranges, r.text_id, r.n_removed) for r in out) == [(0, 0, "own", 0), (1, 1, "own", 60)]


def test_stretches_to_compare_carry_no_end():
    """Their bytes tell it; only ranges that are settled already have one."""
    rows = [(5, 1, 0, 0, 60, b"a" * 60, 7), (5, 2, 0, 10, 70, b"a" * 60, 7), (6, 3, 0, 0, 55, b"b" * 55, 8)]
    names = ["anchor", "doc_id", "text_id", "start", "end", "bytes", "content"]
    held = pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])
    out = [r for batch in _settle([held]) for r in batch.to_pylist()]
    assert [(r["doc_id"], r["start"], r["end"], r["bytes"]) for r in out] == [(1, 0, None, b"a" * 60), (3, 0, None, b"b" * 55), (2, 10, 70, None)]
