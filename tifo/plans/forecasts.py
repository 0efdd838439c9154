"""Forecasts of daily topic mentions and platform engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tifo.operators import forecast as fc
from tifo.operators.posts import engagement
from tifo.plans import common
from tifo.plans import sqltext as sq


def topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily social mention counts per topic (copies of a mention once)."""
    ments = common.mentions(spark, data_dir, news=False, keep=("topic", "date"))
    return fc.daily_series(ments, "topic", "date")


def platform_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily post engagement per platform of the unified posts."""
    posts = common.posts(spark, data_dir, keep=["platform", "date_posted", "likes", "num_comments", "num_shares"])
    return fc.daily_series(posts.withColumn("_eng", engagement()), "platform", "date_posted", "_eng")


def future_frame(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """The days each topic's mention forecast covers: history and horizon."""
    return fc.future_frame(topic_series(spark, data_dir), "topic", periods)


def forecast_topic_mentions(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """Each topic's daily mentions forecast with an 80% band."""
    return fc.forecast(topic_series(spark, data_dir), "topic", periods)


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """How well each topic's last days of mentions are forecast from its earlier ones."""
    tested = fc.backtest(topic_series(spark, data_dir), "topic", horizon)
    return tested.withColumn("actual", tested["actual"].cast("bigint"))


def forecast_platform_engagement(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """Each platform's daily post engagement forecast with an 80% band."""
    return fc.forecast(platform_series(spark, data_dir), "platform", periods)


# The forecast days of each topic, stated in SQL.
FUTURE_FRAME_SQL = f"""
WITH {sq.MENTIONS_CTE},
series AS (
  SELECT topic, CAST(date AS DATE) AS ds FROM social_m WHERE topic IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
last AS (SELECT topic, max(ds) AS l FROM series GROUP BY 1)
SELECT topic, ds, false AS is_future FROM series
UNION ALL
SELECT topic, CAST(l + to_days(CAST(i AS INTEGER)) AS DATE), true FROM last, range(1, 31) t(i)
"""
