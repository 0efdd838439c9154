"""Held-out accuracy and odd rows. All texts are made up for the tests; the marked words stand for insults."""

import random

from pyspark.sql import functions as F

from tifo.llm.toxicity import fit_toxicity, toxicity

INSULTS = ["zorkhead", "blunk", "grotface", "vilewit"]


def made_up(n, seed):
    rng = random.Random(seed)
    plain = [a + b for a in ("ta", "ri", "mo", "sel") for b in ("ban", "der", "lo", "fi", "nu")]
    for k in range(n):
        words = rng.choices(plain, k=rng.randint(20, 200))
        for _ in range(2 + len(words) // 50 if k % 3 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).upper() + "!")
        yield k, " ".join(words), int(k % 3 == 0)


def test_held_out_documents_are_told_apart(spark):
    rows = spark.createDataFrame(made_up(300, 1), "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    fresh = spark.createDataFrame(made_up(90, 2), "doc_id long, text string, toxic int")
    scored = fresh.select("toxic", (toxicity(model, F.col("text")) >= 0.5).cast("int").alias("said")).collect()
    assert sum(r.toxic == r.said for r in scored) == 90


def test_odd_rows(spark):
    rows = spark.createDataFrame([*made_up(60, 3), (None, None, None), (0, "", 0), (0, "", 1)], "doc_id long, text string, toxic int")
    model = fit_toxicity(rows, rows.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("?!",), ("é" * 2_000_000,)], "text string")
    scores = [r[0] for r in odd.select(toxicity(model, F.col("text"))).collect()]
    assert all(0 <= s < 0.5 for s in scores)
    assert len(set(scores)) == 1


def test_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = fit_toxicity(none, none)
    assert 0 < spark.createDataFrame([("x",)], "text string").select(toxicity(model, F.col("text"))).first()[0] < 0.5
