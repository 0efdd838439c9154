"""All stages on a small made-up corpus with one case of each kind."""

import random

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b for a in ("ta", "ri", "mo", "sel", "kin") for b in ("ban", "der", "lo", "fi", "nu", "ga")]
    text = lambda: " ".join(rng.choices(words, k=90))
    item = " ".join(rng.choices(words, k=40))
    plain = [(k, text()) for k in range(60)]
    toxic = [(k, f"{text()} blunk {text()} grotface") for k in range(100, 140)]  # made-up insults
    odd = [(200, plain[7][1] + " end"), (201, f"{text()} {item} {text()}"), (202, "write to ann@example.org " + text()), (203, None), (204, ""), (7, plain[7][1]), (None, text())]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(d, t, "en", None, len(t or "")) for d, t in plain + toxic + odd]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    marks = [(d, 1, 0) for d, _ in plain] + [(d, 1, 1) for d, _ in toxic[:30]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"out{k}"))
        docs = spark.read.parquet(str(tmp_path / f"out{k}"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(left, key=str) == sorted([*range(60), 202, 203, 204, None], key=str)
    assert docs.count() == len(left)
    assert left[202].startswith("write to [EMAIL] ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left)


def test_empty_tables_and_own_columns(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, key string, row int"), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame([(1, "a few words of text", "k", 5), (2, "a few words of text", "k", 6)], "doc_id long, text string, key string, row int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.collect() == [(1, "a few words of text", "k", 5)]
