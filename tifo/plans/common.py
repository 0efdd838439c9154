"""Inputs shared by the reports: cleaned mentions and unified posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tifo.operators.mentions import clean_mentions
from tifo.operators.posts import unify_posts
from tifo.sources.tables import read_table


def mentions(spark: SparkSession, data_dir: str, social: bool = True, news: bool = True, **filters) -> DataFrame:
    """Cleaned, de-duplicated social and/or news mentions of a data folder."""
    return clean_mentions(
        read_table(spark, data_dir, "social_topics") if social else None,
        read_table(spark, data_dir, "news_topics") if news else None,
        **filters,
    )


def posts(spark: SparkSession, data_dir: str, where=None, keep=None) -> DataFrame:
    """The unified post table of a data folder."""
    return unify_posts(read_table(spark, data_dir, "post_exports"), where=where, keep=keep)
