"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tifo.plans import common, engagement, sentiment


def test_likes_quantiles_rank_bound(spark, sf001):
    posts = common.posts(spark, sf001, keep=["platform", "likes"]).where(F.col("likes").isNotNull())
    values = {}
    for r in posts.collect():
        values.setdefault(r.platform, []).append(r.likes)
    out = {r.platform: r for r in engagement.approx_likes_quantiles(spark, sf001).collect()}
    assert set(out) == set(values)
    for platform, vs in values.items():
        vs.sort()
        n = len(vs)
        assert out[platform].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            v = out[platform][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(max(lo, 1) <= r <= max(hi, 1) for r in ranks), (platform, col)


def test_distinct_hashtags_within_five_percent(spark, sf001):
    posts = common.posts(spark, sf001, keep=["platform", "date_posted", "hashtags"]).where(F.col("date_posted").isNotNull())
    exact = {}
    counts = {}
    for r in posts.collect():
        key = (r.platform, r.date_posted.date())
        exact.setdefault(key, set()).update(t for t in (r.hashtags or []) if t is not None)
        counts[key] = counts.get(key, 0) + 1
    out = {(r.platform, r.day): r for r in engagement.approx_distinct_hashtags(spark, sf001).collect()}
    assert set(out) == set(exact)
    for key, tags in exact.items():
        assert out[key].posts == counts[key]
        n = len(tags)
        assert abs(out[key].distinct_tags - n) <= math.ceil(0.05 * n) if n else out[key].distinct_tags == 0


def test_trending_bound(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "social_topics.parquet")).to_pandas().drop_duplicates("mention_id")
    t["topic"] = t.topic.str.strip()
    t = t[t.topic.notna() & (t.topic != "")]
    exact = t.groupby("topic").size().sort_values(ascending=False)
    n_rows = len(t)
    got = {r.topic: r.mentions for r in sentiment.approx_trending_topics(spark, sf001).collect()}
    tenth = exact.iloc[9]
    for topic, c in exact.items():
        if c > tenth + 0.001 * n_rows:
            assert topic in got
        if c < tenth - 0.001 * n_rows:
            assert topic not in got
    for topic, m in got.items():
        assert abs(m - exact[topic]) <= 0.001 * n_rows
