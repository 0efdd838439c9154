"""Mention, sentiment and topic reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.labels import canonical_platform
from tifo.functions.text import icase_regex
from tifo.operators import sentiment as sen
from tifo.operators.mentions import clean_mentions, date_bounds
from tifo.operators.posts import unify_comments
from tifo.plans import common
from tifo.plans import sqltext as sq
from tifo.plans.index import PLAYER_INDEX_SQL, player_index
from tifo.sources.tables import read_table

MENTION_OUT = ("side", "mention_id", "date", "topic", "platform", "pos_pct", "neg_pct", "neu_pct")


def filtered_mentions(
    spark: SparkSession,
    data_dir: str,
    preset: str = "30d",
    as_of: str = "2026-01-01 00:00:00",
    start=None,
    end=None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """Cleaned mentions that pass a time preset ('7d', '30d', 'season' or
    'custom' with start and end) and a platform selection."""
    lo, hi = date_bounds(preset, as_of, start, end)
    return common.mentions(spark, data_dir, lower=lo, upper=hi, platforms=platforms, keep=MENTION_OUT[2:])


def kpi_counts(
    spark: SparkSession,
    data_dir: str,
    preset: str = "season",
    as_of: str = "2026-01-01 00:00:00",
    start=None,
    end=None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """Headline counts: unified posts, unified comments and mention rows that
    pass the filters (copies of an id once)."""
    lo, hi = date_bounds(preset, as_of, start, end)

    def where():
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("date_posted") >= F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("date_posted") < F.lit(hi).cast("timestamp_ntz"))
        if platforms:
            cond = cond & F.col("platform").isin(list(platforms))
        return cond

    posts = common.posts(spark, data_dir, where=where(), keep=[])
    comments = unify_comments(read_table(spark, data_dir, "post_comments"), where=where(), keep=[])
    ments = common.mentions(spark, data_dir, lower=lo, upper=hi, platforms=platforms, keep=())
    return ments.agg(F.count(F.lit(1)).alias("topic_rows")).select(
        posts.agg(F.count(F.lit(1))).scalar().alias("posts"),
        comments.agg(F.count(F.lit(1))).scalar().alias("comments"),
        "topic_rows",
    )


def overall_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral sentiment, social and news weighted equally."""
    return sen.overall_sentiment(common.mentions(spark, data_dir, keep=("pos_pct", "neg_pct", "neu_pct")))


def sentiment_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per social platform."""
    ments = common.mentions(spark, data_dir, news=False, keep=("platform", "pos_pct", "neg_pct", "neu_pct"))
    return sen.sentiment_by_platform(ments)


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative sentiment over time for social, news and press."""
    ments = common.mentions(spark, data_dir, keep=("date", "pos_pct", "neg_pct"))
    return sen.sentiment_timeline(ments, read_table(spark, data_dir, "headlines"))


def monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly news sentiment, labelled by month end."""
    ments = common.mentions(spark, data_dir, social=False, keep=("date", "pos_pct", "neg_pct", "neu_pct"))
    return sen.monthly_sentiment(ments)


def sponsor_sentiment(spark: SparkSession, data_dir: str, pattern: str = "sponsor") -> DataFrame:
    """Sentiment and volume of news topics about sponsors."""
    ments = common.mentions(spark, data_dir, social=False, keep=("topic", "pos_pct", "neg_pct"))
    return sen.sponsor_sentiment(ments, pattern)


def social_vs_news(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Top topics by social positivity, with both sides' sentiment."""
    return sen.social_vs_news(common.mentions(spark, data_dir, keep=("topic", "pos_pct", "neg_pct")), n)


def sentiment_long(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """Social and news positivity per topic in long form, top n rows."""
    return sen.sentiment_long(common.mentions(spark, data_dir, keep=("topic", "pos_pct", "neg_pct")), n)


def negative_alerts(spark: SparkSession, data_dir: str, threshold: float = 25) -> DataFrame:
    """Social mentions at or above a negative-sentiment threshold, worst first."""
    ments = common.mentions(spark, data_dir, news=False, keep=("date", "topic", "platform", "neg_pct"))
    return sen.negative_alerts(ments, threshold)


def trending_topics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The topics with the most social mentions."""
    return sen.trending_topics(common.mentions(spark, data_dir, news=False, keep=("topic",)), n)


def approx_trending_topics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Trending topics over a very large feed.

    Counts of distinct mentions are exact, which meets any error bound; the
    work is one partial aggregation of (topic, mention_id) on the map side, a
    shuffle of the distinct pairs and a top-n sort that keeps n rows per task.
    """
    ments = clean_mentions(read_table(spark, data_dir, "social_topics"), None, keep=("topic",))
    return sen.trending_topics(ments, n)


def top_topics_per_platform(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each social platform's k most mentioned topics."""
    ments = common.mentions(spark, data_dir, news=False, keep=("topic", "platform"))
    return sen.top_topics_per_platform(ments, k)


def keyword_search(spark: SparkSession, data_dir: str, pattern: str = "valkenier") -> DataFrame:
    """Every social topic, news topic and comment matching a pattern
    (case-insensitive, Unicode), tagged with its source."""
    rx = icase_regex(pattern)
    ments = common.mentions(spark, data_dir, keep=("date", "topic", "platform", "pos_pct", "neg_pct"))
    ments = ments.where(F.col("topic").rlike(rx)).select(
        F.when(F.col("side") == "social", F.lit("Social Topic")).otherwise(F.lit("News Topic")).alias("tag"),
        F.col("mention_id").cast("string").alias("row_id"),
        "date",
        F.lit(None).cast("timestamp_ntz").alias("date_posted"),
        "platform",
        "topic",
        F.lit(None).cast("string").alias("text"),
        "pos_pct",
        "neg_pct",
    )
    comments = unify_comments(
        read_table(spark, data_dir, "post_comments"),
        where=F.col("text").rlike(rx),
        keep=["date_posted", "platform", "text"],
    ).select(
        F.lit("Comment").alias("tag"),
        F.col("comment_id").alias("row_id"),
        F.lit(None).cast("timestamp_ntz").alias("date"),
        "date_posted",
        "platform",
        F.lit(None).cast("string").alias("topic"),
        "text",
        F.lit(None).cast("double").alias("pos_pct"),
        F.lit(None).cast("double").alias("neg_pct"),
    )
    return ments.unionByName(comments)


def topic_overview(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Top topics by mentions with their allocated engagement and mean
    sentiment: the topic summary the topic page shows, built from the
    mention and post tables.  `n=None` lists every topic."""
    index = player_index(spark, data_dir)
    ments = common.mentions(spark, data_dir, keep=("topic", "neg_pct"))
    neg = ments.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.avg("neg_pct").alias("neg_pct"))
    out = index.join(neg, index.player == neg.topic, "left").select(
        index.player.alias("topic"),
        "mentions",
        "engagement",
        F.col("pos_sentiment").alias("pos_pct"),
        "neg_pct",
    )
    out = out.orderBy(F.desc("mentions"), F.asc("topic"))
    return out.limit(n) if n is not None else out


def platform_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platforms a user can filter by: those of social mentions and posts."""
    social = read_table(spark, data_dir, "social_topics")
    a = social.select(canonical_platform("platform").alias("platform"))
    b = common.posts(spark, data_dir, keep=["platform"]).select("platform")
    return a.unionByName(b).where(F.col("platform").isNotNull()).distinct()


# Reference SQL of the reports above.
FILTERED_MENTIONS_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT side, mention_id, date, topic, platform, pos_pct, neg_pct, neu_pct
FROM mentions WHERE date >= TIMESTAMP '2025-12-02 00:00:00'
"""

KPI_COUNTS_SQL = f"""
WITH {sq.MENTIONS_CTE}, {sq.POSTS_CTE}, {sq.COMMENTS_CTE}
SELECT CAST((SELECT count(*) FROM posts) AS BIGINT) AS posts,
       CAST((SELECT count(*) FROM comments) AS BIGINT) AS comments,
       CAST((SELECT count(*) FROM mentions) AS BIGINT) AS topic_rows
"""

OVERALL_SENTIMENT_SQL = f"""
WITH {sq.MENTIONS_CTE},
m AS (
  SELECT avg(pos_pct) FILTER (WHERE side = 'social') AS ps, avg(pos_pct) FILTER (WHERE side = 'news') AS pn,
         avg(neg_pct) FILTER (WHERE side = 'social') AS ns, avg(neg_pct) FILTER (WHERE side = 'news') AS nn,
         avg(neu_pct) FILTER (WHERE side = 'social') AS us, avg(neu_pct) FILTER (WHERE side = 'news') AS un
  FROM mentions
)
SELECT CASE WHEN ps IS NULL AND pn IS NULL THEN NULL ELSE (coalesce(ps, 0) + coalesce(pn, 0)) / 2 END AS pos_pct,
       CASE WHEN ns IS NULL AND nn IS NULL THEN NULL ELSE (coalesce(ns, 0) + coalesce(nn, 0)) / 2 END AS neg_pct,
       CASE WHEN us IS NULL AND un IS NULL THEN NULL ELSE (coalesce(us, 0) + coalesce(un, 0)) / 2 END AS neu_pct
FROM m
"""

SENTIMENT_BY_PLATFORM_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT platform, avg(pos_pct) AS pos_pct, avg(neg_pct) AS neg_pct, avg(neu_pct) AS neu_pct
FROM social_m WHERE platform IS NOT NULL GROUP BY platform
"""

SENTIMENT_TIMELINE_SQL = f"""
WITH {sq.MENTIONS_CTE},
h AS (
  SELECT DISTINCT ON (headline_id) dataset, date, {sq.nan_null('pos_pct')} AS pos_pct, {sq.nan_null('neg_pct')} AS neg_pct
  FROM headlines WHERE dataset IN ('eventregistry_headlines', 'google_headlines')
),
chosen AS (
  SELECT * FROM h WHERE dataset = CASE WHEN EXISTS (SELECT 1 FROM h WHERE dataset = 'eventregistry_headlines')
                                       THEN 'eventregistry_headlines' ELSE 'google_headlines' END
),
press AS (SELECT * FROM chosen WHERE EXISTS (SELECT 1 FROM chosen WHERE pos_pct IS NOT NULL)),
allrows AS (
  SELECT CASE WHEN side = 'social' THEN 'Social' ELSE 'News' END AS source_type, date, pos_pct, neg_pct FROM mentions
  UNION ALL SELECT 'Press', date, pos_pct, neg_pct FROM press
)
SELECT source_type, date, avg(pos_pct) AS pos_pct, avg(neg_pct) AS neg_pct
FROM allrows WHERE date IS NOT NULL GROUP BY source_type, date
"""

MONTHLY_SENTIMENT_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT * FROM (
  SELECT last_day(date) AS month_end, avg(pos_pct) AS pos_pct, avg(neg_pct) AS neg_pct, avg(neu_pct) AS neu_pct
  FROM news_m WHERE date IS NOT NULL GROUP BY 1
) WHERE pos_pct IS NOT NULL OR neg_pct IS NOT NULL OR neu_pct IS NOT NULL
"""

SPONSOR_SENTIMENT_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT topic, avg(pos_pct) AS pos_pct, avg(neg_pct) AS neg_pct, count(*) AS volume
FROM news_m WHERE regexp_matches(topic, 'sponsor', 'i') GROUP BY topic
"""

_SIDE_MEANS = """
means AS (
  SELECT topic,
    coalesce(avg(pos_pct) FILTER (WHERE side = 'social'), 0) AS pos_social,
    coalesce(avg(neg_pct) FILTER (WHERE side = 'social'), 0) AS neg_social,
    coalesce(avg(pos_pct) FILTER (WHERE side = 'news'), 0) AS pos_news,
    coalesce(avg(neg_pct) FILTER (WHERE side = 'news'), 0) AS neg_news
  FROM mentions WHERE topic IS NOT NULL GROUP BY topic
)"""

SOCIAL_VS_NEWS_SQL = f"""
WITH {sq.MENTIONS_CTE}, {_SIDE_MEANS}
SELECT * FROM means ORDER BY pos_social DESC, topic ASC LIMIT 30
"""

SENTIMENT_LONG_SQL = f"""
WITH {sq.MENTIONS_CTE}, {_SIDE_MEANS},
long AS (
  SELECT topic, 'Social' AS source, pos_social AS pos_sentiment FROM means
  UNION ALL SELECT topic, 'News', pos_news FROM means
)
SELECT * FROM long ORDER BY pos_sentiment DESC, topic ASC, source ASC LIMIT 60
"""

NEGATIVE_ALERTS_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT mention_id, date, topic, platform, neg_pct FROM social_m WHERE neg_pct >= 25
"""

TRENDING_TOPICS_SQL = f"""
WITH {sq.MENTIONS_CTE}
SELECT topic, count(*) AS mentions FROM social_m WHERE topic IS NOT NULL
GROUP BY topic ORDER BY mentions DESC, topic ASC LIMIT 10
"""

TOP_TOPICS_PER_PLATFORM_SQL = f"""
WITH {sq.MENTIONS_CTE},
c AS (
  SELECT platform, topic, count(*) AS mentions FROM social_m
  WHERE topic IS NOT NULL AND platform IS NOT NULL GROUP BY platform, topic
)
SELECT platform, CAST(place AS INTEGER) AS place, topic, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY mentions DESC, topic ASC) AS place FROM c
) WHERE place <= 10
"""

KEYWORD_SEARCH_SQL = f"""
WITH {sq.MENTIONS_CTE}, {sq.COMMENTS_CTE}
SELECT CASE WHEN side = 'social' THEN 'Social Topic' ELSE 'News Topic' END AS tag,
       CAST(mention_id AS VARCHAR) AS row_id, date, CAST(NULL AS TIMESTAMP) AS date_posted, platform, topic,
       CAST(NULL AS VARCHAR) AS text, pos_pct, neg_pct
FROM mentions WHERE regexp_matches(topic, 'valkenier', 'i')
UNION ALL
SELECT 'Comment', comment_id, NULL, date_posted, platform, NULL, text, NULL, NULL
FROM comments WHERE regexp_matches(text, 'valkenier', 'i')
"""

PLATFORM_LIST_SQL = f"""
WITH {sq.POSTS_CTE}
SELECT DISTINCT platform FROM (
  SELECT {sq.platform('platform')} AS platform FROM social_topics
  UNION ALL SELECT platform FROM posts
) WHERE platform IS NOT NULL
"""

TOPIC_OVERVIEW_SQL = f"""
WITH {sq.MENTIONS_CTE},
idx AS ({PLAYER_INDEX_SQL}),
neg AS (SELECT topic, avg(neg_pct) AS neg_pct FROM mentions WHERE topic IS NOT NULL GROUP BY topic)
SELECT idx.player AS topic, mentions, engagement, pos_sentiment AS pos_pct, neg.neg_pct
FROM idx LEFT JOIN neg ON idx.player = neg.topic
ORDER BY mentions DESC, topic ASC LIMIT 10
"""
