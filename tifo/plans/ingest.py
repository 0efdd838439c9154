"""Loading the mention feeds into the cleaned mention table.

The table lives in a folder of committed loads (see `sources.store`).  Each
load holds the new cleaned mentions and the new quarantined ones, written
together in one commit (`status=clean` and `status=quarantine` inside the
load), so a stop mid-load leaves no half of it behind.

A load takes the feed rows that arrived after the last committed arrival
time, cleans them, drops copies and mentions the table already holds (an
anti-join on (side, mention_id) against the committed keys), and commits.
Replaying a feed, or splitting it into any sequence of loads, therefore
gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.operators.mentions import MENTION_COLUMNS, clean_mentions, quarantine_reason
from tifo.plans import sqltext as sq
from tifo.session import shared_dir
from tifo.sources import store
from tifo.sources.tables import read_table

LOAD_SCHEMA = (
    "side string, mention_id bigint, date timestamp_ntz, topic string, platform string, pos_pct double, "
    "neg_pct double, neu_pct double, ingested_at timestamp_ntz, reason string, status string"
)

LOAD_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in LOAD_SCHEMA.split(",")]

# Columns a mention feed must have, with the types they must cast from.
REQUIRED = {
    "mention_id": ("bigint", "int"),
    "date": ("timestamp_ntz", "timestamp"),
    "topic": ("string",),
    "pos_pct": ("double", "float", "int", "bigint"),
    "neg_pct": ("double", "float", "int", "bigint"),
    "neu_pct": ("double", "float", "int", "bigint"),
    "ingested_at": ("timestamp_ntz", "timestamp"),
}


def validate_feed(df: DataFrame, name: str, social: bool) -> None:
    """Reject a feed whose columns or types do not fit the mention table."""
    types = dict(df.dtypes)
    problems = []
    required = dict(REQUIRED, **({"platform": ("string",)} if social else {}))
    for col, allowed in required.items():
        if col not in types:
            problems.append(f"missing column {col}")
        elif types[col] not in allowed:
            problems.append(f"column {col} is {types[col]}, expected one of {', '.join(allowed)}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


def committed(spark: SparkSession, table_dir: str) -> DataFrame:
    return store.read_parts(spark, table_dir, LOAD_SCHEMA)


def last_arrival(spark: SparkSession, table_dir: str) -> dt.datetime | None:
    """The latest arrival time the table has committed, or None."""
    return committed(spark, table_dir).agg(F.max("ingested_at")).first()[0]


def load_mentions(
    spark: SparkSession,
    social: DataFrame | None,
    news: DataFrame | None,
    table_dir: str,
    up_to: dt.datetime | None = None,
) -> str | None:
    """Run one load: feed rows (that arrived at or before `up_to`, if given)
    whose keys the table does not have yet, whatever was loaded before and in
    what order.  Returns the committed load's
    path, or None when there was nothing new."""
    if social is not None:
        validate_feed(social, "social feed", True)
    if news is not None:
        validate_feed(news, "news feed", False)

    def window(df):
        if df is None:
            return None
        if up_to is not None:
            df = df.where(F.col("ingested_at") <= F.lit(up_to).cast("timestamp_ntz"))
        return df

    batch = clean_mentions(window(social), window(news))
    known = committed(spark, table_dir).select("side", "mention_id")
    new = batch.join(known, ["side", "mention_id"], "left_anti")
    new = new.withColumn("reason", quarantine_reason(new))
    new = new.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    if new.isEmpty():
        return None
    path = f"{table_dir.rstrip('/')}/{store.new_part_name('load-')}"
    new.select(*LOAD_SCHEMA_COLUMNS).write.partitionBy("status").parquet(path)
    store.compact(spark, table_dir, LOAD_SCHEMA, partition_by="status")
    return path


def mention_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned mention table: every committed clean mention."""
    return committed(spark, table_dir).where(F.col("status") == "clean").select(*MENTION_COLUMNS)


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined mentions with the reason they were held back."""
    return committed(spark, table_dir).where(F.col("status") == "quarantine").drop("status")


def load_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both mention feeds into a new cleaned mention table in the shared
    folder and read the table back."""
    table_dir = shared_dir(spark, "tables", "mentions", store.new_part_name("run-"))
    load_mentions(
        spark, read_table(spark, data_dir, "social_topics"), read_table(spark, data_dir, "news_topics"), table_dir
    )
    return mention_table(spark, table_dir)


# The cleaned mention table, stated in SQL.
LOAD_TOPIC_MENTIONS_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT side, mention_id, date, topic, platform, pos_pct, neg_pct, neu_pct, ingested_at FROM mentions
WHERE date IS NOT NULL AND topic IS NOT NULL
  AND coalesce(pos_pct BETWEEN 0 AND 100, true) AND coalesce(neg_pct BETWEEN 0 AND 100, true)
  AND coalesce(neu_pct BETWEEN 0 AND 100, true)
"""
