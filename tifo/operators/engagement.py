"""Engagement reports over unified posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tifo.functions.labels import canonical_platform
from tifo.operators.posts import engagement

HOURS = range(24)


def engagement_efficiency(posts: DataFrame, own: DataFrame) -> DataFrame:
    """Engagement per follower on each platform of the posts.

    `own` is the club's followers per platform, one row per platform label;
    adaptive execution broadcasts it once its size is measured.
    efficiency_pct is null unless followers > 0.
    """
    eng = posts.groupBy("platform").agg(F.sum(engagement()).cast("bigint").alias("engagement"))
    out = eng.join(own, "platform", "left")
    eff = F.when(F.col("followers") > 0, 100.0 * F.col("engagement") / F.col("followers"))
    return out.select("platform", "engagement", "followers", eff.alias("efficiency_pct"))


def content_type_engagement(posts: DataFrame) -> DataFrame:
    """Mean likes, comments and shares per platform and content type;
    avg_eng is their sum, null if any of them is."""
    means = (
        posts.where(F.col("content_type").isNotNull())
        .groupBy("platform", "content_type")
        .agg(
            F.avg("likes").alias("likes"),
            F.avg("num_comments").alias("num_comments"),
            F.avg("num_shares").alias("num_shares"),
        )
    )
    return means.withColumn("avg_eng", F.col("likes") + F.col("num_comments") + F.col("num_shares"))


def engagement_heatmap(posts: DataFrame) -> DataFrame:
    """Mean engagement by weekday (full English name) and hour of posting,
    one column per hour, 0 where no post falls.

    The 24 hour columns are conditional averages of one aggregation, so the
    hours need no pivot pass and every weekday row has all 24 columns.
    """
    p = posts.where(F.col("date_posted").isNotNull()).select(
        F.date_format("date_posted", "EEEE").alias("day"),
        F.hour("date_posted").alias("_hour"),
        engagement().alias("_eng"),
    )
    return p.groupBy("day").agg(
        *[
            F.coalesce(F.avg(F.when(F.col("_hour") == h, F.col("_eng"))), F.lit(0.0)).alias(f"h{h:02d}")
            for h in HOURS
        ]
    )


def likes_by_source(overview: DataFrame) -> DataFrame:
    """Mean likes per canonical source of the overview posts, counting
    missing likes as 0."""
    return (
        overview.select("post_id", canonical_platform("source").alias("source"), "likes")
        .dropDuplicates()
        .where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.avg(F.coalesce(F.col("likes"), F.lit(0))).alias("likes"))
    )


def likes_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per platform,
    with the exact number of posts.

    Each platform's sketch is built with partial aggregation on the map
    side; a value's rank error is at most n / accuracy.
    """
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    out = (
        posts.where(F.col("likes").isNotNull())
        .groupBy("platform")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "platform",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def distinct_hashtags_per_day(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hashtags (case-sensitive) and exact post count per
    platform and calendar day of posting.

    Tags are counted with a HyperLogLog++ sketch per group, merged across
    tasks, so no tag list is ever shuffled; rsd is its relative error.
    """
    tagged = posts.where(F.col("date_posted").isNotNull()).select(
        "platform",
        F.to_date("date_posted").alias("day"),
        F.posexplode_outer("hashtags").alias("_pos", "_tag"),
    )
    return tagged.groupBy("platform", "day").agg(
        F.approx_count_distinct("_tag", rsd).cast("bigint").alias("distinct_tags"),
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).cast("bigint").alias("posts"),
    )
