"""Topic mentions: cleaning, de-duplication and the dashboard filters.

A mention is one scored row of the social or the news feed.  The two feeds
share a layout (news has no platform), so they are tagged with a `side` and
handled as one table: one shuffle removes copies of both at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tifo.functions.labels import canonical_platform
from tifo.functions.numbers import nan_to_null
from tifo.functions.text import stripped_or_null

SCORES = ("pos_pct", "neg_pct", "neu_pct")

MENTION_COLUMNS = (
    "side",
    "mention_id",
    "date",
    "topic",
    "platform",
    "pos_pct",
    "neg_pct",
    "neu_pct",
    "ingested_at",
)

SIDE_SOCIAL = "social"
SIDE_NEWS = "news"


def _tagged(df: DataFrame, side: str) -> DataFrame:
    platform = canonical_platform("platform") if "platform" in df.columns else F.lit(None).cast("string")
    return df.select(
        F.lit(side).alias("side"),
        F.col("mention_id").cast("bigint").alias("mention_id"),
        F.col("date").cast("timestamp_ntz").alias("date"),
        stripped_or_null("topic").alias("topic"),
        platform.alias("platform"),
        *[nan_to_null(F.col(s).cast("double")).alias(s) for s in SCORES],
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def clean_mentions(
    social: DataFrame | None,
    news: DataFrame | None = None,
    dedupe: bool = True,
    lower: dt.datetime | None = None,
    upper: dt.datetime | None = None,
    platforms: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Social and news mentions as one cleaned table.

    Topic is stripped of white space (case kept, empty as null), the social
    platform gets its canonical spelling, NaN scores become null and copies of
    a (side, mention_id) count once.  Either feed may be absent.

    Date bounds and a platform selection are applied before copies are
    removed: copies are identical, so the result is the same, but the date
    bounds then reach the Parquet scan and fewer rows are shuffled.

    `keep` names the columns a caller needs besides side and mention_id.
    Copies are removed by grouping on all kept columns, which is a hash
    aggregation on the map side and the reduce side; picking one row per key
    instead would need a sort-based aggregation for the text columns.
    """
    parts = []
    if social is not None:
        parts.append(_tagged(social, SIDE_SOCIAL))
    if news is not None:
        parts.append(_tagged(news, SIDE_NEWS))
    if not parts:
        raise ValueError("at least one mention feed is required")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = filter_platforms(filter_dates(out, "date", lower, upper), platforms)
    if keep is not None:
        out = out.select("side", "mention_id", *[c for c in keep if c not in ("side", "mention_id")])
    if dedupe:
        out = out.dropDuplicates()
    return out


def quarantine_reason(df: DataFrame) -> Column:
    """Why a cleaned mention is unusable, or null if it is usable."""
    out_of_range = None
    for s in SCORES:
        bad = F.col(s).isNotNull() & ((F.col(s) < 0) | (F.col(s) > 100))
        out_of_range = bad if out_of_range is None else (out_of_range | bad)
    return (
        F.when(F.col("date").isNull(), F.lit("null date"))
        .when(F.col("topic").isNull(), F.lit("null topic"))
        .when(out_of_range, F.lit("score out of range"))
    )


def date_bounds(
    preset: str | None = None,
    as_of: dt.datetime | str | None = None,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Lower bound and exclusive upper bound of a dashboard time selection.

    '7d' and '30d' set only a lower bound, `as_of` minus the days; 'custom'
    covers whole days from `start` to `end`, both included; 'season' or no
    preset with no dates sets no bound.  With no preset, `start` and `end` act
    as a custom range where given.
    """
    def as_date(x):
        return dt.date.fromisoformat(x) if isinstance(x, str) else x

    def as_ts(x):
        return dt.datetime.fromisoformat(x) if isinstance(x, str) else x

    if preset in ("7d", "30d"):
        days = 7 if preset == "7d" else 30
        anchor = as_ts(as_of) if as_of is not None else dt.datetime(2026, 1, 1)
        return anchor - dt.timedelta(days=days), None
    if preset == "season":
        return None, None
    if preset not in (None, "custom"):
        raise ValueError(f"unknown time preset {preset!r}")
    lo = hi = None
    if start is not None:
        s = as_date(start)
        lo = dt.datetime(s.year, s.month, s.day)
    if end is not None:
        e = as_date(end) + dt.timedelta(days=1)
        hi = dt.datetime(e.year, e.month, e.day)
    return lo, hi


def filter_dates(df: DataFrame, column: str, lower=None, upper=None) -> DataFrame:
    """Keep rows with lower <= column < upper; a bound drops null dates.

    The bounds are literals, so the filter reaches the Parquet scan.  A table
    without the column passes through unchanged.
    """
    if column not in df.columns:
        return df
    if lower is not None:
        df = df.where(F.col(column) >= F.lit(lower).cast("timestamp_ntz"))
    if upper is not None:
        df = df.where(F.col(column) < F.lit(upper).cast("timestamp_ntz"))
    return df


def filter_platforms(df: DataFrame, platforms: Sequence[str] | None, pass_news: bool = True) -> DataFrame:
    """Keep rows of the listed platforms; an empty list keeps everything.

    News mentions carry no platform and pass when `pass_news` is set.
    """
    if not platforms or "platform" not in df.columns:
        return df
    keep = F.col("platform").isin(list(platforms))
    if pass_news and "side" in df.columns:
        keep = (F.col("side") == SIDE_NEWS) | keep
    return df.where(keep)


def filtered_mentions(
    social: DataFrame | None,
    news: DataFrame | None,
    preset: str | None = "30d",
    as_of=None,
    start=None,
    end=None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """The cleaned mentions that pass a dashboard time preset and platform
    selection: the rows every filtered view starts from."""
    lo, hi = date_bounds(preset, as_of, start, end)
    return clean_mentions(social, news, lower=lo, upper=hi, platforms=platforms)
