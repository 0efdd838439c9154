"""Streaming jobs: the final tables equal the batch reports whatever the
batch boundaries, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq

from tifo.operators.mentions import clean_mentions, quarantine_reason
from tifo.plans import ingest
from tifo.plans import sentiment
from tifo.sources.tables import SCHEMAS
from tifo.streaming import jobs


def _split_feed(src_dir, table, folder, pieces, start=0):
    """Write a feed as several files in arrival order, as a landing folder
    would receive it."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("ingested_at")
    n = t.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    for i in range(start, pieces):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"{table}_{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_stream_restart_and_replay(spark, odd):
    land = tempfile.mkdtemp(prefix="tifo-land-")
    out = tempfile.mkdtemp(prefix="tifo-stream-")
    table, cp = os.path.join(out, "table"), os.path.join(out, "cp")
    # First only part of each feed has landed.
    for t in ("social_topics", "news_topics"):
        t_all = pq.read_table(os.path.join(odd, f"{t}.parquet")).sort_by("ingested_at")
        half = t_all.num_rows // 2
        pq.write_table(t_all.slice(0, half), os.path.join(land, f"{t}_000.parquet"))
    def run():
        jobs.mention_ingest(
            spark,
            jobs.feed_stream(spark, land, "social_topics", 1),
            jobs.feed_stream(spark, land, "news_topics", 1),
            table,
            cp,
        ).awaitTermination()

    run()
    # The rest lands, plus a replayed copy of the first file; the job restarts.
    for t in ("social_topics", "news_topics"):
        t_all = pq.read_table(os.path.join(odd, f"{t}.parquet")).sort_by("ingested_at")
        half = t_all.num_rows // 2
        pq.write_table(t_all.slice(half), os.path.join(land, f"{t}_001.parquet"))
        pq.write_table(t_all.slice(0, half), os.path.join(land, f"{t}_002.parquet"))
    run()
    social = spark.read.parquet(os.path.join(odd, "social_topics.parquet"))
    news = spark.read.parquet(os.path.join(odd, "news_topics.parquet"))
    want = clean_mentions(social, news)
    want = want.where(quarantine_reason(want).isNull())
    assert _rows(ingest.mention_table(spark, table)) == _rows(want)


def test_alert_stream_emits_each_alert_once(spark, sf001):
    land = tempfile.mkdtemp(prefix="tifo-land-")
    _split_feed(sf001, "social_topics", land, 4)
    _split_feed(sf001, "social_topics", land, 4, start=2)  # replayed pieces, same names
    # A copy under new names stands for a feed that redelivers rows.
    for name in sorted(os.listdir(land))[:2]:
        pq.write_table(pq.read_table(os.path.join(land, name)), os.path.join(land, "social_topics_copy_" + name))
    out = tempfile.mkdtemp(prefix="tifo-stream-")
    jobs.negative_alerts(
        spark, jobs.feed_stream(spark, land, "social_topics", 1), os.path.join(out, "t"), os.path.join(out, "cp")
    ).awaitTermination()
    got = jobs.BatchStore(spark, os.path.join(out, "t"), jobs.ALERT_SCHEMA).read_all()
    assert got.count() == got.select("mention_id").distinct().count()
    assert _rows(got) == _rows(sentiment.negative_alerts(spark, sf001))


def test_hourly_counts_follow_lateness_rule(spark, sf001):
    import duckdb

    land = tempfile.mkdtemp(prefix="tifo-land-")
    _split_feed(sf001, "social_topics", land, 5)
    out = tempfile.mkdtemp(prefix="tifo-stream-")
    jobs.hourly_mentions(
        spark, jobs.feed_stream(spark, land, "social_topics", 1), os.path.join(out, "t"), os.path.join(out, "cp")
    ).awaitTermination()
    got = {(r.window_start, r.topic): (r.mentions, r.pos_pct) for r in jobs.hourly_table(spark, os.path.join(out, "t")).collect()}
    con = duckdb.connect()
    want = con.execute(
        f"""
        WITH s AS (
          SELECT DISTINCT ON (mention_id) mention_id, date, trim(topic) AS topic,
                 CASE WHEN isnan(pos_pct) THEN NULL ELSE pos_pct END AS pos_pct, ingested_at
          FROM read_parquet('{os.path.join(sf001, "social_topics.parquet")}')
        )
        SELECT date_trunc('hour', date) AS w, topic, count(*) AS n, avg(pos_pct) AS p FROM s
        WHERE date IS NOT NULL AND nullif(topic, '') IS NOT NULL
          AND ingested_at <= date_trunc('hour', date) + INTERVAL 1 HOUR + INTERVAL 7 DAY
        GROUP BY 1, 2
        """
    ).fetchall()
    assert len(got) == len(want)
    for w, topic, n, p in want:
        gn, gp = got[(w, topic)]
        assert gn == n
        assert (gp is None and p is None) or abs(gp - p) < 1e-9


def test_future_dated_mention_drops_no_later_ones(spark):
    """Made-up mentions, one per batch: one dated years ahead, then late ones that still count, then one too late."""
    day = dt.datetime(2025, 3, 10, 12)
    rows = [
        (1, day, day),
        (2, dt.datetime(2030, 1, 1), day + dt.timedelta(hours=1)),
        (3, day - dt.timedelta(days=6), day + dt.timedelta(hours=2)),
        (3, day - dt.timedelta(days=6), day + dt.timedelta(hours=2)),
        (4, day + dt.timedelta(minutes=1), day + dt.timedelta(days=7)),
        (5, dt.datetime(2030, 1, 1, 0, 5), day + dt.timedelta(days=8)),
        (6, day, day + dt.timedelta(days=9)),
    ]
    land, out = tempfile.mkdtemp(prefix="tifo-land-"), tempfile.mkdtemp(prefix="tifo-stream-")
    for k, (mention, date, arrived) in enumerate(rows):
        row = spark.createDataFrame([(mention, date, "t", "x", 10.0 * mention, 0.0, 0.0, arrived)], SCHEMAS["social_topics"])
        row.coalesce(1).write.parquet(os.path.join(land, f"b{k}"))
        time.sleep(0.05)
    feed = spark.readStream.schema(SCHEMAS["social_topics"]).option("maxFilesPerTrigger", 1).parquet(f"{land}/*")
    jobs.hourly_mentions(spark, feed, os.path.join(out, "t"), os.path.join(out, "cp")).awaitTermination()
    got = {r.window_start: (r.mentions, r.pos_pct) for r in jobs.hourly_table(spark, os.path.join(out, "t")).collect()}
    assert got == {day: (2, 25.0), dt.datetime(2030, 1, 1): (2, 35.0), day - dt.timedelta(days=6): (1, 30.0)}


def test_index_stream_equals_batch_index(spark, sf001):
    from tifo.plans import index as index_plans
    from tifo.plans import streams

    got = {r.player: r for r in streams.stream_player_index(spark, sf001).collect()}
    want = {r.player: r for r in index_plans.player_index(spark, sf001).collect()}
    assert set(got) == set(want)
    for p, r in got.items():
        assert r.mentions == want[p].mentions
        assert abs(r.player_index - want[p].player_index) < 1e-9
        assert abs(r.engagement - want[p].engagement) < 1e-6


def test_index_stream_restarts_over_new_files(spark, odd):
    from tifo.plans import index as index_plans

    land = tempfile.mkdtemp(prefix="tifo-land-")
    out = tempfile.mkdtemp(prefix="tifo-stream-")
    for t in ("social_topics", "news_topics", "post_exports"):
        _split_feed_any(odd, t, land, 3)

    def run():
        jobs.player_index(
            spark,
            jobs.feed_stream(spark, land, "social_topics", 1),
            jobs.feed_stream(spark, land, "news_topics", 1),
            jobs.feed_stream(spark, land, "post_exports", 1),
            os.path.join(out, "t"),
            os.path.join(out, "cp"),
        ).awaitTermination()

    run()
    # A redelivered copy of a file lands and the job restarts.
    for t in ("social_topics", "post_exports"):
        first = sorted(f for f in os.listdir(land) if f.startswith(t))[0]
        pq.write_table(pq.read_table(os.path.join(land, first)), os.path.join(land, f"{t}_again.parquet"))
    run()
    got = {r.player: r.player_index for r in jobs.index_table(spark, os.path.join(out, "t")).collect()}
    want = {r.player: r.player_index for r in index_plans.player_index(spark, odd).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in got) < 1e-9


def _split_feed_any(src_dir, table, folder, pieces):
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = t.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    for i in range(pieces):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"{table}_{i:03d}.parquet"))


def test_tables_stored_as_folders_are_streamed(spark, tmp_path, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "social_topics.parquet"))
    rows.repartition(3).write.parquet(str(tmp_path / "social_topics.parquet"))
    query = jobs.feed_stream(spark, str(tmp_path), "social_topics").writeStream.format("memory").queryName("from_folder").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("from_folder").count() == rows.count()
