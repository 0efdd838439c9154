"""The streaming jobs run over a data folder until every row has arrived.

Each report starts its job with an available-now trigger over the folder's
feed files, waits for it to finish, and reads the resulting table.  Output
and checkpoints go to a new folder under the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tifo.plans.ingest import mention_table
from tifo.plans import sqltext as sq
from tifo.plans.matches import read_match_table
from tifo.session import shared_dir
from tifo.sources import store
from tifo.streaming import jobs


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = shared_dir(spark, "streams", name, store.new_part_name("run-"))
    return f"{run}/table", f"{run}/checkpoint"


def stream_mention_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both mention feeds into the cleaned mention table."""
    table, cp = _dirs(spark, "mentions")
    q = jobs.mention_ingest(
        spark, jobs.feed_stream(spark, data_dir, "social_topics"), jobs.feed_stream(spark, data_dir, "news_topics"), table, cp
    )
    q.awaitTermination()
    return mention_table(spark, table)


def stream_hourly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the social feed into hourly mention counts per topic."""
    table, cp = _dirs(spark, "hourly")
    jobs.hourly_mentions(spark, jobs.feed_stream(spark, data_dir, "social_topics"), table, cp).awaitTermination()
    return jobs.hourly_table(spark, table)


def stream_negative_alerts(spark: SparkSession, data_dir: str, threshold: float = 25) -> DataFrame:
    """Stream the social feed into the alert table, each alert once."""
    table, cp = _dirs(spark, "alerts")
    jobs.negative_alerts(spark, jobs.feed_stream(spark, data_dir, "social_topics"), table, cp, threshold).awaitTermination()
    return jobs.BatchStore(spark, table, jobs.ALERT_SCHEMA).read_all()


def stream_player_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream mentions and posts into a continuously refreshed index."""
    table, cp = _dirs(spark, "index")
    jobs.player_index(
        spark,
        jobs.feed_stream(spark, data_dir, "social_topics"),
        jobs.feed_stream(spark, data_dir, "news_topics"),
        jobs.feed_stream(spark, data_dir, "post_exports"),
        table,
        cp,
    ).awaitTermination()
    return jobs.index_table(spark, table)


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetched fixture pages into the match table."""
    table, cp = _dirs(spark, "matches")
    jobs.match_upsert(spark, jobs.feed_stream(spark, data_dir, "match_pages"), table, cp).awaitTermination()
    return read_match_table(spark, table)


# The hourly counts the stream ends with, stated in SQL.
STREAM_HOURLY_MENTIONS_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT CAST(date_trunc('hour', date) AS TIMESTAMP) AS window_start, topic, count(*) AS mentions,
       avg(pos_pct) AS pos_pct
FROM social_m
WHERE date IS NOT NULL AND topic IS NOT NULL
  AND ingested_at <= date_trunc('hour', date) + INTERVAL 1 HOUR + INTERVAL 7 DAY
GROUP BY 1, 2
"""
