"""The popularity index: hand-derived cases and rank properties."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tifo.operators import index as idx
from tifo.operators.mentions import clean_mentions
from tifo.operators.posts import unify_posts
from tifo.operators.ranking import with_approx_pct_ranks, with_pct_rank, with_pct_ranks
from tifo.plans import index as plans

MENTION_SCHEMA = (
    "mention_id bigint, date timestamp_ntz, topic string, platform string, pos_pct double, neg_pct double, "
    "neu_pct double, ingested_at timestamp_ntz"
)
POST_SCHEMA = "post_id string, dataset string, likes bigint, num_comments bigint, num_shares bigint, date_posted timestamp_ntz"


def _mentions(spark, rows, start_id):
    t = dt.datetime(2025, 1, 1)
    data = [(start_id + i, t, topic, "Instagram", pos, 0.0, 0.0, t) for i, (topic, pos) in enumerate(rows)]
    return spark.createDataFrame(data, MENTION_SCHEMA)


def _golden_inputs(spark, with_post=True):
    social = _mentions(spark, [("A", 80.0), ("A", 60.0), ("B", 0.0), ("C", 50.0)], 1)
    news = _mentions(spark, [("A", 40.0), ("B", 30.0), ("D", 90.0)], 100)
    rows = [("p1", "facebook_posts", 100, 20, 20, dt.datetime(2025, 1, 1))] if with_post else []
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    return social, news, posts


def test_golden_full_index(spark):
    social, news, posts = _golden_inputs(spark)
    out = {
        r.player: r
        for r in idx.player_index(clean_mentions(social, news), unify_posts(posts)).collect()
    }
    want = {"A": (3, 60, 60, 90), "B": (2, 30, 40, 55), "C": (1, 50, 20, 42.5), "D": (1, 90, 20, 62.5)}
    for p, (m, s, e, i) in want.items():
        assert out[p].mentions == m
        assert out[p].pos_sentiment == pytest.approx(s)
        assert out[p].engagement == pytest.approx(e)
        assert out[p].player_index == pytest.approx(i)


def test_golden_full_index_without_posts(spark):
    social, news, posts = _golden_inputs(spark, with_post=False)
    out = {r.player: r.player_index for r in idx.player_index(clean_mentions(social, news), unify_posts(posts)).collect()}
    assert out == pytest.approx({"A": 82.5, "B": 52.5, "C": 47.5, "D": 67.5})


def test_golden_simple_index(spark):
    social, news, _ = _golden_inputs(spark)
    overview = spark.createDataFrame(
        [("o1", "socials_overview", 100, 20, 20, dt.datetime(2025, 1, 1))], POST_SCHEMA
    )
    out = {
        r.player: r
        for r in idx.player_index_simple(
            clean_mentions(social, news), unify_posts(overview, datasets=("socials_overview",))
        ).collect()
    }
    want = {"A": (2, 55, 60, 100), "B": (1, 15, 30, 47.5), "C": (1, 25, 30, 57.5), "D": (0, 45, 0, 45)}
    for p, (m, s, e, i) in want.items():
        assert (out[p].mentions, out[p].pos_sentiment, out[p].engagement) == pytest.approx((m, s, e))
        assert out[p].player_index == pytest.approx(i)


def test_rank_golden(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 40.0), (5, None)], "id int, v double")
    out = {r.id: r.r for r in with_pct_rank(df, "v", "r", ["id"]).collect()}
    assert out == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=30)), min_size=1, max_size=120))
def test_rank_equals_pandas(spark, values):
    df = spark.createDataFrame(
        [(i, None if v is None else float(v)) for i, v in enumerate(values)], "id int, v double"
    )
    # Few buckets force values across many buckets even for small inputs.
    got = {r.id: r.r for r in with_pct_ranks(df, {"r": F.col("v")}, ["id"], buckets=4).collect()}
    want = pd.Series(values, dtype="float64").rank(method="average", pct=True)
    for i, w in enumerate(want):
        if pd.isna(w):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(w)


def test_rank_groups_and_repartition(spark):
    rows = [(i, i % 3, float((i * 7) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, g int, v double")
    a = {r.id: r.r for r in with_pct_ranks(df, {"r": F.col("v")}, ["id"], by=["g"]).collect()}
    b = {r.id: r.r for r in with_pct_ranks(df.repartition(17), {"r": F.col("v")}, ["id"], by=["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    want = pdf.groupby("g")["v"].rank(method="average", pct=True)
    assert a == b
    for i, w in zip(pdf.id, want):
        assert a[i] == pytest.approx(w)


def test_approx_ranks_within_bound(spark):
    rows = [(i, float((i * 37) % 501), float(i % 7)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    out = with_approx_pct_ranks(df, {"ra": F.col("a"), "rb": F.col("b")}).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "a", "b"])
    exact_a = pdf.a.rank(method="average", pct=True)
    exact_b = pdf.b.rank(method="average", pct=True)
    out = out.set_index("id").loc[pdf.id]
    assert (out.ra.to_numpy() - exact_a.to_numpy()).__abs__().max() <= 0.005
    assert (out.rb.to_numpy() - exact_b.to_numpy()).__abs__().max() <= 0.005


def test_approx_index_close_to_exact(spark, sf001):
    exact = {r.player: r for r in plans.player_index(spark, sf001).collect()}
    approx = {r.player: r for r in plans.approx_player_index(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for p, r in approx.items():
        assert r.mentions == exact[p].mentions
        assert abs(r.player_index - exact[p].player_index) <= 0.5


def test_filters_restrict_mentions_and_posts(spark, sf001):
    full = {r.player: r for r in plans.player_index(spark, sf001).collect()}
    part = {
        r.player: r
        for r in plans.player_index(spark, sf001, start="2025-01-01", end="2025-03-31", platforms=["Instagram"]).collect()
    }
    assert set(part) <= set(full)
    assert all(part[p].mentions <= full[p].mentions for p in part)


def test_leaderboard_and_search(spark, sf001):
    board = plans.player_leaderboard(spark, sf001, n=5).orderBy("place").collect()
    assert [r.place for r in board] == [1, 2, 3, 4, 5]
    assert all(a.player_index >= b.player_index for a, b in zip(board, board[1:]))
    found = plans.search_players(spark, sf001, pattern="é").collect()
    assert all("é" in r.player.lower() for r in found)


def test_weekly_weeks_start_monday(spark, sf001):
    weeks = plans.weekly_player_index(spark, sf001).select("week_start").distinct().collect()
    assert weeks and all(w.week_start.weekday() == 0 for w in weeks)


def test_allocated_engagement_sums_to_pool(spark, sf001):
    out = plans.player_index(spark, sf001).agg(F.sum("engagement").alias("e")).first().e
    posts = plans.common.posts(spark, sf001, keep=plans.POST_KEEP)
    pool = posts.agg(
        F.sum(F.coalesce("likes", F.lit(0)) + F.coalesce("num_comments", F.lit(0)) + F.coalesce("num_shares", F.lit(0)))
    ).first()[0]
    assert out == pytest.approx(pool, rel=1e-9)
