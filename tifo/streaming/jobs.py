"""Structured Streaming jobs over the export feeds.

Each job reads its feeds as file streams (new Parquet files landing in a
folder), keeps its progress and its operator state (de-duplication keys,
running aggregates) in its checkpoint folder, and writes its tables under
the shared folder with exactly-once micro-batch output (`BatchStore`): a
batch re-run after a failure finds its part committed and writes nothing.
The hourly counts bound their state with an event-time watermark; the
de-duplication of ids must remember every id ("seen again, however late,
adds nothing"), so its state grows with the number of distinct ids and
lives in the state store, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tifo.functions.labels import canonical_platform
from tifo.functions.numbers import nan_to_null
from tifo.functions.text import stripped_or_null
from tifo.operators import index as idx
from tifo.operators.mentions import clean_mentions, quarantine_reason
from tifo.operators.posts import unify_posts
from tifo.plans import matches as match_plans
from tifo.plans.ingest import LOAD_SCHEMA, LOAD_SCHEMA_COLUMNS
from tifo.sources.tables import SCHEMAS
from tifo.streaming.batches import BatchStore

# How late a mention may arrive after its hour ends and still count.
LATENESS = "7 days"


def feed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of `table`'s Parquet files landing in `folder`; each may also be a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# --- cleaned mention table -------------------------------------------------


def mention_ingest(spark: SparkSession, social: DataFrame, news: DataFrame, table_dir: str, checkpoint: str, once=True):
    """Merge arriving mentions into the cleaned mention table (the same
    table layout as the batch loader).

    Copies are dropped by the stream's own de-duplication on (side,
    mention_id): its state store keeps every key seen, so a mention arriving
    again, however late, adds nothing, and each batch only looks up its own
    keys.  Unusable rows go to quarantine with a reason.  Each batch's rows
    are one committed part named by batch id, so a re-run batch changes
    nothing.
    """
    loads = BatchStore(spark, table_dir, LOAD_SCHEMA)
    stream = clean_mentions(social, news, dedupe=False).dropDuplicates(["side", "mention_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("reason", quarantine_reason(batch))
        new = new.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        loads.write(batch_id, new.select(*LOAD_SCHEMA_COLUMNS), partition_by="status")

    return _start(stream, handle, checkpoint, once=once)


# --- hourly mention counts --------------------------------------------------

HOURLY_SCHEMA = (
    "seen_hour timestamp_ntz, window_start timestamp_ntz, topic string, mentions bigint, pos_sum double, pos_count bigint, batch_id bigint"
)


def hourly_mentions(spark: SparkSession, social: DataFrame, table_dir: str, checkpoint: str, once=True):
    """Hourly mention counts and mean positivity per topic.

    A mention counts when it arrives at most LATENESS after its hour ends.
    The watermark follows the time a mention was seen: its own time, or its
    arrival if it is dated later, so that a mention dated in the future does
    not make the job forget hours that still get rows.  It trails that time by
    LATENESS and a little over an hour, so an hour's state is dropped only once
    no counted row can still come, and copies are dropped by (mention_id, time)
    within the same bound.  Updated counts are appended per batch; the table is
    the latest count per hour seen, hour and topic, added up per (hour, topic).
    """
    date, arrived = (F.col(c).cast("timestamp") for c in ("date", "ingested_at"))
    rows = social.select(
        "mention_id",
        F.date_trunc("hour", date).alias("hour"),
        F.least(date, arrived).alias("seen"),
        stripped_or_null("topic").alias("topic"),
        nan_to_null("pos_pct").alias("pos_pct"),
        arrived.alias("arrived"),
    ).where("hour is not null and topic is not null")
    rows = rows.where(F.col("arrived") <= F.col("hour") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATENESS}"))
    rows = rows.withWatermark("seen", f"{LATENESS} 61 minutes").dropDuplicates(["mention_id", "seen"])
    counts = rows.groupBy(F.window("seen", "1 hour").alias("w"), "hour", "topic").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("pos_pct").alias("pos_sum"), F.count("pos_pct").alias("pos_count")
    )
    out = BatchStore(spark, table_dir, HOURLY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        out.write(
            batch_id,
            batch.select(
                F.col("w.start").cast("timestamp_ntz").alias("seen_hour"),
                F.col("hour").cast("timestamp_ntz").alias("window_start"),
                "topic",
                "mentions",
                "pos_sum",
                "pos_count",
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            ),
        )

    return _start(counts, handle, checkpoint, output_mode="update", once=once)


def hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest count per (hour, topic)."""
    parts = BatchStore(spark, table_dir, HOURLY_SCHEMA).read_all()
    latest = parts.groupBy("seen_hour", "window_start", "topic").agg(F.max(F.struct("batch_id", "mentions", "pos_sum", "pos_count")).alias("_r"))
    return latest.groupBy("window_start", "topic").agg(
        F.sum("_r.mentions").alias("mentions"), F.try_divide(F.sum("_r.pos_sum"), F.sum("_r.pos_count")).alias("pos_pct")
    )


# --- negative-sentiment alerts ----------------------------------------------

ALERT_SCHEMA = "mention_id bigint, date timestamp_ntz, topic string, platform string, neg_pct double"


def negative_alerts(spark: SparkSession, social: DataFrame, table_dir: str, checkpoint: str, threshold=25, once=True):
    """Raise each alert once: mentions at or above the threshold, with the
    stream's de-duplication on mention_id (its state holds the ids of the
    alerts raised, not of all mentions) and one batch-named part per batch."""
    alerts = BatchStore(spark, table_dir, ALERT_SCHEMA)
    stream = (
        social.select(
            "mention_id",
            F.col("date").cast("timestamp_ntz").alias("date"),
            stripped_or_null("topic").alias("topic"),
            canonical_platform("platform").alias("platform"),
            nan_to_null("neg_pct").alias("neg_pct"),
        )
        .where(F.col("neg_pct") >= F.lit(float(threshold)))
        .dropDuplicates(["mention_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts.write(batch_id, batch)

    return _start(stream, handle, checkpoint, once=once)


# --- player index -----------------------------------------------------------

INDEX_SCHEMA = "player string, mentions bigint, pos_sentiment double, engagement double, player_index double"


def player_index(
    spark: SparkSession,
    social: DataFrame,
    news: DataFrame,
    posts: DataFrame,
    table_dir: str,
    checkpoint: str,
    once=True,
):
    """Keep the player index current.

    Mentions and posts arrive on one stream.  The stream drops copies by id
    (state store) and keeps running per-topic counts and sentiment sums and
    the engagement pool in one streaming aggregation (one row per topic plus
    one pool row).  After each batch the whole aggregate, a table of topic
    size, is ranked and written as that batch's index version.
    """
    index = BatchStore(spark, table_dir, INDEX_SCHEMA)
    mentions = clean_mentions(social, news, dedupe=False, keep=("topic", "pos_pct")).select(
        F.lit("mention").alias("kind"),
        "side",
        F.col("mention_id").cast("string").alias("id"),
        "topic",
        "pos_pct",
        F.lit(None).cast("bigint").alias("eng"),
    )
    unified = unify_posts(posts, keep=["likes", "num_comments", "num_shares"], dedupe=False)
    post_rows = unified.select(
        F.lit("post").alias("kind"),
        F.lit(None).cast("string").alias("side"),
        F.col("post_id").alias("id"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("double").alias("pos_pct"),
        (F.coalesce("likes", F.lit(0)) + F.coalesce("num_comments", F.lit(0)) + F.coalesce("num_shares", F.lit(0))).alias(
            "eng"
        ),
    )
    rows = mentions.unionByName(post_rows).dropDuplicates(["kind", "side", "id"])
    rows = rows.where((F.col("kind") == "post") | F.col("topic").isNotNull())
    social_row = F.col("side") == "social"
    news_row = F.col("side") == "news"
    totals = rows.groupBy("kind", "topic").agg(
        F.count_if(social_row).alias("mentions_social"),
        F.count_if(news_row).alias("mentions_news"),
        F.avg(F.when(social_row, F.col("pos_pct"))).alias("pos_social"),
        F.avg(F.when(news_row, F.col("pos_pct"))).alias("pos_news"),
        F.sum("eng").alias("pool"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        if index.part(batch_id):
            return
        stats = batch.where(F.col("kind") == "mention").select(
            "topic",
            "mentions_social",
            "mentions_news",
            F.coalesce("pos_social", F.lit(0.0)).alias("pos_social"),
            F.coalesce("pos_news", F.lit(0.0)).alias("pos_news"),
        )
        pool = batch.where(F.col("kind") == "post").select(F.col("pool").cast("double").alias("pool"))
        ranked = idx.index_from_stats(stats, pool)
        # Index versions replace each other; they are never read together.
        index.write(
            batch_id, ranked.select("player", "mentions", "pos_sentiment", "engagement", "player_index"), compact=False
        )

    return _start(totals, handle, checkpoint, output_mode="complete", once=once)


def index_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest index version."""
    latest = BatchStore(spark, table_dir, INDEX_SCHEMA).latest()
    return latest if latest is not None else spark.createDataFrame([], INDEX_SCHEMA)


# --- match table ------------------------------------------------------------


def match_upsert(spark: SparkSession, pages: DataFrame, table_dir: str, checkpoint: str, club="HVS", once=True):
    """Merge each batch of fetched pages into the match table; replaying a
    page changes nothing, as the newest fetch of a fixture always wins."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        match_plans.refresh_match_table(spark, batch, table_dir, club)

    return _start(pages, handle, checkpoint, once=once)
