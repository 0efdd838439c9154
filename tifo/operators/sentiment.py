"""Sentiment reports over cleaned mentions.

All reports here are single aggregations over the mention table (plus, for
the timeline, the press headlines).  Conditional aggregates compute both
sides in one pass instead of one scan per side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tifo.functions.numbers import nan_to_null
from tifo.functions.text import icase_regex
from tifo.operators.mentions import SCORES, SIDE_NEWS, SIDE_SOCIAL


def _social() -> Column:
    return F.col("side") == SIDE_SOCIAL


def _news() -> Column:
    return F.col("side") == SIDE_NEWS


def _side_avg(cond: Column, col: str) -> Column:
    return F.avg(F.when(cond, F.col(col)))


def overall_side_mean(social: Column, news: Column) -> Column:
    """Both sides' means weighted equally; a missing one counts as 0, null if both are missing."""
    return F.when(social.isNotNull() | news.isNotNull(), (F.coalesce(social, F.lit(0.0)) + F.coalesce(news, F.lit(0.0))) / 2)


def overall_sentiment(mentions: DataFrame) -> DataFrame:
    """Positive, negative and neutral sentiment with both sides weighted
    equally: (social mean + news mean) / 2, a missing mean counting as 0,
    null when both are missing.  Rows with null topics count too."""
    return mentions.agg(*[overall_side_mean(_side_avg(_social(), s), _side_avg(_news(), s)).alias(s) for s in SCORES])


def sentiment_by_platform(mentions: DataFrame) -> DataFrame:
    """Mean of the three sentiments per social platform."""
    return (
        mentions.where(_social() & F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(*[F.avg(s).alias(s) for s in SCORES])
    )


def press_rows(headlines: DataFrame, preferred: str = "eventregistry_headlines", fallback: str = "google_headlines"):
    """Press headlines used for sentiment: the preferred export if it has
    rows, else the fallback; and only if the chosen rows carry any positive
    sentiment.  Copies of a headline_id count once."""
    h = headlines.select(
        "headline_id",
        "dataset",
        F.col("date").cast("timestamp_ntz").alias("date"),
        nan_to_null(F.col("pos_pct").cast("double")).alias("pos_pct"),
        nan_to_null(F.col("neg_pct").cast("double")).alias("neg_pct"),
    ).where(F.col("dataset").isin(preferred, fallback))
    # Whether the preferred export has rows: one number for all tasks.
    has_preferred = h.agg(F.count_if(F.col("dataset") == preferred) > 0).scalar()
    chosen = h.withColumn("_pick", F.when(has_preferred, F.lit(preferred)).otherwise(F.lit(fallback)))
    chosen = chosen.where(F.col("dataset") == F.col("_pick")).drop("_pick")
    has_scores = chosen.agg(F.count("pos_pct") > 0).scalar()
    return chosen.withColumn("_use", has_scores).where("_use").drop("_use").dropDuplicates()


def sentiment_timeline(mentions: DataFrame, headlines: DataFrame | None) -> DataFrame:
    """Mean positive and negative sentiment per source type ('Social',
    'News', 'Press') and exact timestamp."""
    parts = mentions.select(
        F.when(_social(), F.lit("Social")).otherwise(F.lit("News")).alias("source_type"),
        "date",
        "pos_pct",
        "neg_pct",
    )
    if headlines is not None:
        press = press_rows(headlines).select(F.lit("Press").alias("source_type"), "date", "pos_pct", "neg_pct")
        parts = parts.unionByName(press)
    return (
        parts.where(F.col("date").isNotNull())
        .groupBy("source_type", "date")
        .agg(F.avg("pos_pct").alias("pos_pct"), F.avg("neg_pct").alias("neg_pct"))
    )


def monthly_sentiment(mentions: DataFrame) -> DataFrame:
    """Monthly means of the three sentiments, labelled by month end.
    Months whose three means are all null are dropped."""
    out = (
        mentions.where(F.col("date").isNotNull())
        .groupBy(F.last_day("date").alias("month_end"))
        .agg(*[F.avg(s).alias(s) for s in SCORES])
    )
    return out.na.drop(how="all", subset=list(SCORES))


def sponsor_sentiment(mentions: DataFrame, pattern: str = "sponsor") -> DataFrame:
    """Per topic matching a pattern (any case): mean positive and negative
    sentiment and the number of rows, `volume`."""
    return (
        mentions.where(F.col("topic").rlike(icase_regex(pattern)))
        .groupBy("topic")
        .agg(F.avg("pos_pct").alias("pos_pct"), F.avg("neg_pct").alias("neg_pct"), F.count(F.lit(1)).alias("volume"))
    )


def side_means(mentions: DataFrame) -> DataFrame:
    """Per topic: mean positive and negative sentiment on each side, a
    missing side as 0."""
    return (
        mentions.where(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(
            F.coalesce(_side_avg(_social(), "pos_pct"), F.lit(0.0)).alias("pos_social"),
            F.coalesce(_side_avg(_social(), "neg_pct"), F.lit(0.0)).alias("neg_social"),
            F.coalesce(_side_avg(_news(), "pos_pct"), F.lit(0.0)).alias("pos_news"),
            F.coalesce(_side_avg(_news(), "neg_pct"), F.lit(0.0)).alias("neg_news"),
        )
    )


def social_vs_news(mentions: DataFrame, n: int = 30) -> DataFrame:
    """The n topics with the most positive social sentiment, with both sides'
    positive and negative means."""
    return side_means(mentions).orderBy(F.desc("pos_social"), F.asc("topic")).limit(n)


def sentiment_long(mentions: DataFrame, n: int = 60) -> DataFrame:
    """Each topic's social and news positive mean as two rows; the n rows
    with the highest positivity, ties by topic then source."""
    means = side_means(mentions)
    long = means.select(
        "topic",
        F.inline(
            F.array(
                F.struct(F.lit("Social").alias("source"), F.col("pos_social").alias("pos_sentiment")),
                F.struct(F.lit("News").alias("source"), F.col("pos_news").alias("pos_sentiment")),
            )
        ),
    )
    return long.orderBy(F.desc("pos_sentiment"), F.asc("topic"), F.asc("source")).limit(n)


def negative_alerts(mentions: DataFrame, threshold: float = 25) -> DataFrame:
    """Social mentions whose negative share reaches the threshold, worst
    first.  Null and NaN never qualify."""
    return (
        mentions.where(_social() & (F.col("neg_pct") >= F.lit(float(threshold))))
        .select("mention_id", "date", "topic", "platform", "neg_pct")
        .orderBy(F.desc("neg_pct"), F.asc("mention_id"))
    )


def trending_topics(mentions: DataFrame, n: int = 10) -> DataFrame:
    """The n topics with the most social rows, ties by topic."""
    return (
        mentions.where(_social() & F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .orderBy(F.desc("mentions"), F.asc("topic"))
        .limit(n)
    )


def top_topics_per_platform(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Each platform's k most mentioned topics, numbered by place.

    The window is partitioned by platform and cut at k, which Spark runs as a
    per-partition group limit before the final window.
    """
    counts = (
        mentions.where(_social() & F.col("topic").isNotNull() & F.col("platform").isNotNull())
        .groupBy("platform", "topic")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    w = Window.partitionBy("platform").orderBy(F.desc("mentions"), F.asc("topic"))
    return (
        counts.withColumn("place", F.row_number().over(w).cast("int"))
        .where(F.col("place") <= k)
        .select("platform", "place", "topic", "mentions")
    )
