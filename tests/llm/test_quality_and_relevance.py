"""Counts against plain Python, perplexity of made-up junk, and likeness to a made-up target."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tifo.llm.quality import judge_quality, kneser_ney

WORDS = [a + b for a in ("ta", "ri", "mo", "sel", "kin") for b in ("ban", "der", "lo", "fi", "nu", "gé")]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    inside = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts_and_bands(spark):
    rng = random.Random(3)
    rows = [(k, "xx", "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(0, 12))) for _ in range(rng.randint(1, 12)))) for k in range(150)]
    rows += [(900, "xx", "".join(rng.choices("QXZJ#0;", k=600)).replace("J", " ")), (901, None, None), (902, "xx", ""), (903, "xx", "a b\na b\n\n \n" * 9), (904, "xx", "é<" * 90_000)]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    texts = {d: t for d, _, t in rows}
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    kept = {r.doc_id for r in out if r.kept}
    assert 900 not in kept and kept >= {r.doc_id for r in out if r.doc_id < 150 and not r.base_failed}


def test_model_is_a_distribution(spark):
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 4, (20, 4)) @ (256 ** np.arange(1, 5))
    rows = [(int(c) + k, int(n)) for c in set(contexts.tolist()) for k, n in enumerate(rng.poisson(0.3, 256))]
    model = kneser_ney(spark.createDataFrame(rows, "gram long, n long"))
    sums = model.groupBy(F.shiftright("gram", 8)).agg(F.sum(F.exp(-F.col("loss"))).alias("p"), F.count("*").alias("n")).collect()
    assert {r.n for r in sums} == {256} and np.allclose([r.p for r in sums], 1, atol=1e-5)


def test_junk_that_passes_the_counts_is_rejected(spark):
    # Made-up junk: a symbol after each word, or a table without its cells' borders.
    rng = random.Random(8)
    rows = []
    for k in range(600):
        words = rng.choices(WORDS, k=80)
        if k % 3 == 0:
            words = [w + rng.choice(("###", "$$$", "&&&")) for w in words] if k % 2 else " | ".join(words).split(" ")
        rows.append((k, "xx" if k % 5 else None, " ".join(words)))
    good = spark.createDataFrame([(k,) for k in range(400) if k % 3], "doc_id long")
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), good).where("not base_failed").collect()
    assert not [r.doc_id for r in out if r.kept and r.doc_id % 3 == 0]
    fine = [r.kept for r in out if r.doc_id % 3]
    assert sum(fine) > 0.97 * len(fine)


def plain_relevance(texts, target):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    counts = []
    for chosen in (target, texts):
        words, pairs = Counter(), Counter()
        for t in map(split, chosen):
            words.update(t)
            pairs.update(zip([None, *t], t))
        counts.append((words, pairs))
    vocabulary = len(counts[0][0] | counts[1][0])
    less = lambda n: max(n - 1, 0)
    out = []
    for t in map(split, texts):
        loss = []
        for words, pairs in counts:
            share = [(less(words[w]) + 0.5) / (words.total() + 0.5 * vocabulary) for w in t]
            seen = [(min(less(pairs[a, b]), less(words[a])), less(words[a])) for a, b in zip([None, *t], t)]
            loss.append(sum(-math.log((n + 50 * s) / (of + 50)) for (n, of), s in zip(seen, share)) / max(len(t), 1))
        out.append(loss[1] - loss[0])
    return out


def test_quality_keeps_own_columns(spark):
    rows = [(k, "xx", " ".join(WORDS[k:]), k, "own") for k in range(9)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, _group long, _low string")
    assert {(r._group - r.doc_id, r._low) for r in judge_quality(documents).collect()} == {(0, "own")}
    assert judge_quality(documents.limit(0)).count() == 0
