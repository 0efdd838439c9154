"""Loading the mention feeds: splits and replays give the same table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tifo.operators.mentions import clean_mentions, quarantine_reason
from tifo.plans import ingest


def _feeds(spark, d):
    return spark.read.parquet(os.path.join(d, "social_topics.parquet")), spark.read.parquet(
        os.path.join(d, "news_topics.parquet")
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_and_replayed_loads_equal_one_load(spark, odd):
    social, news = _feeds(spark, odd)
    expected = clean_mentions(social, news)
    expected = expected.where(quarantine_reason(expected).isNull())
    want = _rows(expected)

    one = os.path.join(tempfile.mkdtemp(prefix="tifo-ingest-"), "mentions")
    ingest.load_mentions(spark, social, news, one)
    assert _rows(ingest.mention_table(spark, one)) == want

    split = os.path.join(tempfile.mkdtemp(prefix="tifo-ingest-"), "mentions")
    cut = dt.datetime(2025, 3, 1)
    ingest.load_mentions(spark, social, news, split, up_to=cut)
    assert ingest.last_arrival(spark, split) <= cut
    ingest.load_mentions(spark, social, news, split)
    # Replaying everything adds nothing.
    assert ingest.load_mentions(spark, social, news, split) is None
    assert _rows(ingest.mention_table(spark, split)) == want

    q = ingest.quarantine_table(spark, split)
    assert q.where(F.col("reason").isNull()).count() == 0
    assert q.count() + len(want) == clean_mentions(social, news).count()


def test_stopped_load_is_invisible(spark, odd):
    social, news = _feeds(spark, odd)
    table = os.path.join(tempfile.mkdtemp(prefix="tifo-ingest-"), "mentions")
    ingest.load_mentions(spark, social, news, table, up_to=dt.datetime(2025, 1, 1))
    before = _rows(ingest.mention_table(spark, table))
    # A load folder without a commit marker stands for a load that stopped.
    os.makedirs(os.path.join(table, "load-999999999999999-deadbeef", "status=clean"))
    assert _rows(ingest.mention_table(spark, table)) == before


def test_schema_is_validated(spark):
    bad = spark.createDataFrame([(1, "x")], "mention_id bigint, topic string")
    with pytest.raises(ValueError, match="missing column date"):
        ingest.validate_feed(bad, "social feed", True)


def test_compaction_keeps_rows(spark):
    from tifo.sources import store

    table = os.path.join(tempfile.mkdtemp(prefix="tifo-compact-"), "t")
    schema = "k bigint, v string"
    for i in range(5):
        store.append_part(spark.createDataFrame([(i, f"v{i}")], schema), table)
    assert store.compact(spark, table, schema, every=10) is None
    snap = store.compact(spark, table, schema, every=3)
    assert snap is not None
    store.append_part(spark.createDataFrame([(9, "v9")], schema), table)
    # A snapshot folder without a commit marker stands for one that stopped.
    os.makedirs(os.path.join(table, "snapshot-load-999999999999999-deadbeef"))
    rows = sorted(tuple(r) for r in store.read_parts(spark, table, schema).collect())
    assert rows == [(0, "v0"), (1, "v1"), (2, "v2"), (3, "v3"), (4, "v4"), (9, "v9")]
    assert len(store._current_parts(spark, table)) == 2


def test_load_committed_after_a_snapshot_is_read(spark, tmp_path):
    from tifo.sources import store

    table = str(tmp_path / "t")
    for k in range(3):
        spark.range(k, k + 1).write.parquet(f"{table}/load-{k}9")
    assert store.compact(spark, table, "id long", every=3)
    spark.range(99, 100).write.parquet(f"{table}/load-05")
    assert sorted(r.id for r in store.read_parts(spark, table, "id long").collect()) == [0, 1, 2, 99]


def test_feeds_may_load_one_after_the_other(spark, tmp_path, sf001):
    social, news = (spark.read.parquet(os.path.join(sf001, f"{name}_topics.parquet")) for name in ("social", "news"))
    ingest.load_mentions(spark, social, news, str(tmp_path / "once"))
    for feeds in ((social, None), (None, news), (social, news)):
        ingest.load_mentions(spark, *feeds, str(tmp_path / "split"))
    keys = [sorted(tuple(r) for r in ingest.committed(spark, str(tmp_path / t)).select("side", "mention_id").collect()) for t in ("once", "split")]
    assert keys[0] == keys[1]
