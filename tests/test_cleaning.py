"""Column clean-up, cleaning steps and data-quality reports."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tifo.functions.labels import canonical_club, canonical_platform, platform_from_dataset
from tifo.functions.numbers import blend_sentiment, plain_int
from tifo.functions.text import clean_text, strip_ws
from tifo.operators import cleaning
from tifo.operators.mentions import date_bounds
from tifo.plans import catalog, engagement, exports
from tifo.sources.tables import TABLES


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize(
    "raw,want",
    [
        ("Instagram ", "Instagram"),
        ("TIKTOK", "TikTok"),
        ("Tiktok", "TikTok"),
        ("x", "Twitter/X"),
        ("Twitter/x", "Twitter/X"),
        ("twitter", "Twitter/X"),
        ("FaceBook", "Facebook"),
        ("youtube", "YouTube"),
        ("snapchat", "Snapchat"),
        ("  ", None),
        (None, None),
    ],
)
def test_canonical_platform(spark, raw, want):
    assert _one(spark, canonical_platform, raw) == want


def test_platform_from_dataset(spark):
    assert _one(spark, platform_from_dataset, "youtube_competitors") == "YouTube"
    assert _one(spark, platform_from_dataset, "twitter_competitors") == "Twitter/X"
    assert _one(spark, platform_from_dataset, "competitor_profiles") == "Unknown"


@pytest.mark.parametrize(
    "raw,want",
    [(" hvs havenstad ", "HVS"), ("FC Korenburg", "KORENBURG"), ("AFC ROOSENDRECHT", "AFC ROOSENDRECHT"), (None, None)],
)
def test_canonical_club(spark, raw, want):
    assert _one(spark, canonical_club, raw) == want


def test_club_aliases_parameter(spark):
    out = _one(spark, lambda c: canonical_club(c, {"HVS HAVENSTAD": "HVS"}), "hvs havenstad")
    assert out == "HVS"


@pytest.mark.parametrize(
    "raw,want", [(" 1234 ", 1234), ("12.3K", None), ("1,234", None), ("not available", None), ("99999999999999999999", None)]
)
def test_plain_int(spark, raw, want):
    assert _one(spark, plain_int, raw) == want


def test_strip_unicode_white_space(spark):
    assert _one(spark, strip_ws, "   Ruben \t\n") == "Ruben"


@pytest.mark.parametrize(
    "raw,want", [(" not available ", None), ("N/A", None), ("  ", None), ("nan", None), ("Not Available", "Not Available")]
)
def test_clean_null_tokens(spark, raw, want):
    assert _one(spark, clean_text, raw) == want


def test_blend_sentiment(spark):
    df = spark.createDataFrame([(60.0, 40.0), (0.0, 30.0), (50.0, 0.0), (0.0, 0.0)], "s double, n double")
    out = [r.b for r in df.select(blend_sentiment("s", "n").alias("b")).collect()]
    assert out == pytest.approx([160 / 3, 30.0, 50.0, 0.0])


def test_date_bounds():
    assert date_bounds("7d", "2026-01-01 00:00:00") == (dt.datetime(2025, 12, 25), None)
    assert date_bounds("season") == (None, None)
    assert date_bounds("custom", None, "2025-01-01", "2025-01-31") == (dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1))


def test_clean_table_steps(spark):
    # Made-up raw export rows: padding, repeats, an empty row and null tokens.
    rows = [
        (" a ", "1", "x"),
        ("a", "2", "y"),
        ("a", "2", "y"),
        (None, None, None),
        (" not available ", "N/A", "  "),
        ("Not Available", "3", "z"),
    ]
    df = spark.createDataFrame(rows, "` Pos Sentiment (%) ` string, `Like Count` string, `Name` string")
    out = cleaning.clean_table(df)
    assert out.columns == ["pos_sentiment_(%)", "like_count", "name"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([("a", "1", "x"), ("a", "2", "y"), (None, None, None), ("Not Available", "3", "z")], key=repr)
    typed = cleaning.promote_numeric(out)
    assert dict(typed.dtypes)["like_count"] == "bigint"
    bad = cleaning.promote_numeric(spark.createDataFrame([("1",), ("2k",)], "like_count string"))
    assert dict(bad.dtypes)["like_count"] == "string"


def test_null_profile_matches_arrow(spark, odd):
    got = {(r.table_name, r.column_name): (r.rows, r.nulls) for r in catalog.null_profile(spark, odd).collect()}
    for name in TABLES:
        t = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        for col in t.column_names:
            values = t.column(col).to_pylist()
            nulls = sum(1 for v in values if v is None or (isinstance(v, float) and math.isnan(v)))
            assert got[(name, col)] == (t.num_rows, nulls), (name, col)


def test_histogram_counts_sum_to_rows(spark, sf001):
    hist = engagement.likes_histogram(spark, sf001).orderBy("bin").collect()
    n = engagement._overview_likes(spark, sf001).count()
    assert len(hist) == 20 and sum(r["count"] for r in hist) == n
    assert all(a.upper == pytest.approx(b.lower) for a, b in zip(hist, hist[1:]))


def test_histogram_single_value_and_empty(spark):
    from tifo.operators.distributions import histogram

    one = spark.createDataFrame([(5,), (5,)], "likes int")
    rows = histogram(one, "likes", 4).orderBy("bin").collect()
    assert rows[0].lower == 4.5 and rows[-1].upper == 5.5 and sum(r["count"] for r in rows) == 2
    assert histogram(spark.createDataFrame([], "likes int"), "likes").count() == 0


def test_clean_exports_resumes_and_isolates(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "export_lines.parquet"))
    # Made-up files: a Twitter export without its posts column, which cannot
    # be flattened, and an export with a header and no records.
    broken = spark.createDataFrame(
        [
            ("drop_x/twitter_competitor_profiles.csv", 0, "a;b"),
            ("drop_x/twitter_competitor_profiles.csv", 1, "1;2"),
            ("drop_y/players_export.csv", 0, "Name,Goals"),
        ],
        "file_name string, line_no bigint, line string",
    )
    out_dir = os.path.join(tempfile.mkdtemp(prefix="tifo-clean-"), "out")
    first = {r.file_name: r for r in exports.clean_export_files(spark, lines.unionByName(broken), out_dir).collect()}
    assert first["drop_x/twitter_competitor_profiles.csv"].status == "failed"
    assert first["drop_x/twitter_competitor_profiles.csv"].rows == 0
    assert (first["drop_y/players_export.csv"].status, first["drop_y/players_export.csv"].rows) == ("ok", 0)
    assert all(r.status == "ok" for n, r in first.items() if not n.startswith("drop_x/"))
    again = {r.file_name: r for r in exports.clean_export_files(spark, lines.unionByName(broken), out_dir).collect()}
    assert again == first
    followers = [r for n, r in first.items() if n.endswith("competitor_followers.csv")]
    assert followers and all(r.columns == 3 for r in followers)
    twitter = [r for n, r in first.items() if n.endswith("twitter_competitor_profiles.csv") and r.status == "ok"]
    assert twitter and all(r.columns == 12 for r in twitter)


def test_parse_dates(spark):
    df = spark.createDataFrame(
        [("2025-01-02 03:04:05", "21-07-2024"), ("2025-01-02T03:04:05", "junk"), (None, "21/07/2024")],
        "date string, date_posted string",
    )
    got = [tuple(r) for r in cleaning.parse_dates(df).collect()]
    assert got == [
        (dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2024, 7, 21)),
        (dt.datetime(2025, 1, 2, 3, 4, 5), None),
        (None, dt.datetime(2024, 7, 21)),
    ]


@pytest.mark.parametrize("raw", ["snap chat", "we-chat", "3d tv", "ÉLAN vital", "don't"])
def test_title_case_matches_python(spark, raw):
    from tifo.functions.labels import title_case

    assert _one(spark, title_case, raw) == raw.title()
