"""Reactions, levels and name search against brute force over small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tifo.operators.distributions import pairwise_correlations
from tifo.operators.timelines import minute_number, monthly_levels, rise_over_trailing, totals_around
from tifo.plans import trends


def test_points_near_several_events_count_for_each(spark):
    rng = random.Random(8)
    events = [(k, rng.randint(0, 3000)) for k in range(40)] + [(100, 100_000), (101, 0), (102, 0)]
    points = [(rng.randint(-300, 3300), rng.choice([None, 1.0, 2.5])) for _ in range(2000)]
    df = totals_around(spark.createDataFrame(events, "id int, at long"), spark.createDataFrame(points, "at long, v double"), "at", 90, ["v"])
    out = {r.id: r for r in df.collect()}
    assert len(out) == len(events)
    for k, at in events:
        for side, low, high in (("before", at - 90, at), ("after", at, at + 90)):
            found = [v for t, v in points if low <= t < high]
            values = [v for v in found if v is not None]
            assert (out[k][f"n_{side}"] or 0, out[k][f"sum_v_{side}"] or 0) == (len(found), pytest.approx(sum(values)))
            assert (out[k][f"n_v_{side}"] or 0) == len(values)


def test_minutes_follow_the_wall_clock(spark):
    rows = [(dt.datetime(1970, 1, 2, 0, 1, 59, 999999),), (dt.datetime(1969, 12, 31, 23, 59),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz").select(minute_number(F.col("t")))
    assert [r[0] for r in df.collect()] == [1441, -1, None]


def test_match_reaction_by_hand(spark, tmp_path):
    cells = [("01-03-2025", "20:00", "2 - 0"), ("02-03-2025", "19:00", "0 - 1"), ("31-02-2025", "20:00", "1 - 0"), ("05-03-2025", "25:00", "1 - 0"), ("09-03-2025", "12:00", "")]
    html = "<table><tr><td>Dag</td></tr>" + "".join(f"<tr><td>x</td><td>{d}</td><td>{t}</td><td>HVS - B{k}</td><td>Cup</td><td>{r}</td></tr>" for k, (d, t, r) in enumerate(cells)) + "</table>"
    spark.createDataFrame([(1, dt.datetime(2025, 4, 1), "u", html)], "page_id long, fetched_at timestamp_ntz, url string, html string").write.parquet(f"{tmp_path}/match_pages.parquet")
    times = ["2025-03-01 19:59:59", "2025-03-01 20:00", "2025-03-02 18:59:59.5", "2025-03-02 19:00", "2025-02-28 19:59", None]
    rows = [(k, t, None, "x", 10.0 * k, float("nan"), 0.0, "2025-05-01") for k, t in enumerate(times)]
    mentions = spark.createDataFrame(rows + rows[:1], "mention_id long, date string, topic string, platform string, pos_pct double, neg_pct double, neu_pct double, ingested_at string")
    mentions.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("date", "ingested_at")}).write.parquet(f"{tmp_path}/social_topics.parquet")
    out = {r.match: r for r in trends.match_reaction(spark, str(tmp_path), hours=24).collect()}
    assert set(out) == {"HVS - B0", "HVS - B1"}
    first, second = out["HVS - B0"], out["HVS - B1"]
    assert (first.mentions_before, first.mentions_after, first.pos_before, first.pos_after, first.neg_after) == (1, 3, 0.0, 20.0, None)
    assert (second.mentions_before, second.mentions_after, second.pos_before, second.match_status) == (3, 1, 10.0, "L")


def test_levels_carry_forward(spark):
    rows = [
        ("a", 1, "2025-01-10", 100), ("a", 2, "2025-01-10", 110), ("a", 3, "2025-04-01", 90),
        ("b", 4, "2025-02-28", 1000), ("b", 5, "2025-02-01", 5),
    ]
    df = spark.createDataFrame([("g", *r) for r in rows] + [("h", "c", 9, "2025-03-05", 7)], "g string, m string, o long, d string, v long").withColumn("d", F.col("d").cast("date"))
    out = {(r.g, r.month_end.month): (r.members, r.total, r.growth) for r in monthly_levels(df, "m", ["g"], "d", "o", "v").collect()}
    assert out == {
        ("g", 1): (1, 110, None), ("g", 2): (2, 1110, 0), ("g", 3): (2, 1110, 0), ("g", 4): (2, 1090, -20),
        ("h", 3): (1, 7, None), ("h", 4): (1, 7, 0),
    }


def test_missing_days_count_as_none(spark):
    rows = [("x", "2025-01-01", 28), ("x", "2025-01-29", 5), ("x", "2025-01-30", 1), ("y", "2025-01-29", 4), ("w", "2025-01-29", 4)]
    df = spark.createDataFrame(rows, "topic string, day string, mentions long").withColumn("day", F.col("day").cast("date"))
    out = {(r.topic, r.day.day): (r.trailing, r.place) for r in rise_over_trailing(df, "topic", 28).collect()}
    # On the 29th x rose by 5 - 28 / 28, as much as y and w did from nothing, so the names decide.
    assert out == {("x", 1): (0, 1), ("w", 29): (0, 1), ("x", 29): (28, 2), ("y", 29): (0, 3), ("x", 30): (5, 1)}


def test_correlations_by_hand(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 9.0, float("nan")), (None, 1.0, 5.0)]
    out = {(r.metric_a, r.metric_b): (r.rows, r.correlation) for r in pairwise_correlations(spark.createDataFrame(rows, "a double, b double, c double"), "abc").collect()}
    assert out == {("a", "b"): (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 4, 9])[0, 1])), ("a", "c"): (3, None), ("b", "c"): (3, None)}
    none = pairwise_correlations(spark.createDataFrame([], "a double, b double, c double"), "abc").collect()
    assert [(r.rows, r.correlation) for r in none] == [(0, None)] * 3
