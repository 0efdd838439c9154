"""Player popularity index reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.operators import index as idx
from tifo.operators.mentions import date_bounds
from tifo.operators.posts import unify_posts
from tifo.plans import common
from tifo.plans import sqltext as sq
from tifo.sources.tables import read_table

INDEX_COLUMNS = ("player", "mentions", "pos_sentiment", "engagement", "player_index")
# Columns the index reads from the mention and the post tables.
MENTION_KEEP = ("topic", "pos_pct")
POST_KEEP = ["likes", "num_comments", "num_shares"]


def player_index(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """Every topic ranked by the popularity index.

    Optional `start` and `end` (whole days, both included) bound the mention
    dates and the post dates; `platforms` keeps those platforms' social
    mentions and posts, and all news.
    """
    lo, hi = date_bounds(None, None, start, end)
    ments = common.mentions(spark, data_dir, lower=lo, upper=hi, platforms=platforms, keep=MENTION_KEEP)
    where = None
    if lo is not None:
        where = F.col("date_posted") >= F.lit(lo).cast("timestamp_ntz")
    if hi is not None:
        cond = F.col("date_posted") < F.lit(hi).cast("timestamp_ntz")
        where = cond if where is None else where & cond
    if platforms:
        cond = F.col("platform").isin(list(platforms))
        where = cond if where is None else where & cond
    return idx.player_index(ments, common.posts(spark, data_dir, where=where, keep=POST_KEEP))


def player_index_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simpler index: social mentions, two-sided mean sentiment and the
    overview posts' likes and comments."""
    overview = unify_posts(
        read_table(spark, data_dir, "post_exports"), datasets=("socials_overview",), keep=POST_KEEP
    )
    return idx.player_index_simple(common.mentions(spark, data_dir, keep=MENTION_KEEP), overview)


def approx_player_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index with approximate percentile ranks (error at most 0.005 per
    rank), for topic counts too large to rank exactly at interactive speed."""
    out = idx.player_index(
        common.mentions(spark, data_dir, keep=MENTION_KEEP),
        common.posts(spark, data_dir, keep=POST_KEEP),
        approximate=True,
    )
    return out.select(*INDEX_COLUMNS)


def platform_player_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of every social platform at once, as the platform filter
    would give it: that platform's social mentions and posts, and all news.
    Ranks are within the platform."""
    ments = common.mentions(spark, data_dir, keep=("topic", "pos_pct", "platform"))
    social = ments.where(F.col("side") == "social").where(F.col("platform").isNotNull())
    # The platforms seen in the social feed: a handful of labels, passed to
    # the tasks as one small array so that news rows can be repeated per
    # platform without a join.
    platforms = social.agg(F.collect_set("platform")).scalar()
    news = (
        ments.where(F.col("side") == "news")
        .withColumn("_platforms", platforms)
        .select(F.explode("_platforms").alias("platform"), *[c for c in ments.columns if c != "platform"])
    )
    per_platform = social.unionByName(news)
    posts = common.posts(spark, data_dir, keep=[*POST_KEEP, "platform"])
    out = idx.player_index(per_platform, posts, by=["platform"])
    return out.select("platform", *INDEX_COLUMNS)


def weekly_player_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of every week (Monday to Sunday) with mentions, over that
    week's mentions and posts; ranks are within the week."""
    ments = common.mentions(spark, data_dir, keep=("topic", "pos_pct", "date")).where(F.col("date").isNotNull())
    ments = ments.withColumn("week_start", F.to_date(F.date_trunc("week", "date")))
    posts = common.posts(spark, data_dir, keep=[*POST_KEEP, "date_posted"]).where(F.col("date_posted").isNotNull())
    posts = posts.withColumn("week_start", F.to_date(F.date_trunc("week", "date_posted")))
    out = idx.player_index(ments, posts, by=["week_start"])
    return out.select("week_start", *INDEX_COLUMNS)


def player_leaderboard(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top n topics of the unfiltered index as places 1..n."""
    return idx.leaderboard(player_index(spark, data_dir), n)


def search_players(spark: SparkSession, data_dir: str, pattern: str = "ter ") -> DataFrame:
    """Index rows whose player matches a regular expression; scores are those
    of the whole index."""
    return idx.search_index(player_index(spark, data_dir), pattern).select("player", "mentions", "player_index")


def value_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players' market value and output beside their popularity index.

    The roster joins the index on the exact name; only players with a
    market value are kept.
    """
    players = read_table(spark, data_dir, "players").where(F.col("market_value_eur").isNotNull())
    index = player_index(spark, data_dir).select(F.col("player").alias("name"), "player_index")
    return players.join(index, "name").where(F.col("player_index").isNotNull()).select(
        "player_id", "name", "position", "market_value_eur", "goals", "assists", "performance_score", "player_index"
    )


def _index_sql(stats_select: str, pool_cte: str, partition: str = "") -> str:
    by = f"{partition}, " if partition else "total_key, "
    return f"""
WITH {sq.MENTIONS_CTE},
{sq.POSTS_CTE},
{pool_cte},
stats AS ({stats_select}),
shared AS (
  SELECT s.*, coalesce(CAST(s.mentions AS DOUBLE) / nullif(t.total, 0) * p.pool, 0) AS engagement
  FROM stats s
  LEFT JOIN (SELECT {by}sum(mentions) AS total FROM stats GROUP BY ALL) t USING ({partition or 'total_key'})
  LEFT JOIN pool p USING ({partition or 'total_key'})
),
ranked AS (
  SELECT *, round(pos_sentiment, 9) AS k_s, round(engagement, 9) AS k_e FROM shared
)
SELECT * EXCLUDE (k_s, k_e{', total_key' if not partition else ''}),
  100 * (0.4 * {sq.avg_rank('mentions', partition)} + 0.4 * {sq.avg_rank('k_s', partition)}
         + 0.2 * {sq.avg_rank('k_e', partition)}) AS player_index
FROM ranked
"""


# The index over the whole input, stated in SQL.
PLAYER_INDEX_SQL = _index_sql(
    """
  SELECT 1 AS total_key, topic AS player, mentions_social, mentions_news, pos_social, pos_news,
         mentions_social + mentions_news AS mentions,
         CASE WHEN (CASE WHEN pos_social > 0 THEN 2 ELSE 0 END) + (CASE WHEN pos_news > 0 THEN 1 ELSE 0 END) > 0
              THEN (2 * pos_social + pos_news)
                   / ((CASE WHEN pos_social > 0 THEN 2 ELSE 0 END) + (CASE WHEN pos_news > 0 THEN 1 ELSE 0 END))
              ELSE 0 END AS pos_sentiment
  FROM (
    SELECT topic,
      count(*) FILTER (WHERE side = 'social') AS mentions_social,
      count(*) FILTER (WHERE side = 'news') AS mentions_news,
      coalesce(avg(pos_pct) FILTER (WHERE side = 'social'), 0) AS pos_social,
      coalesce(avg(pos_pct) FILTER (WHERE side = 'news'), 0) AS pos_news
    FROM mentions WHERE topic IS NOT NULL GROUP BY topic
  ) g""",
    """pool AS (
  SELECT 1 AS total_key, CAST(sum(coalesce(likes, 0) + coalesce(num_comments, 0) + coalesce(num_shares, 0)) AS DOUBLE) AS pool
  FROM posts
)""",
)

_BLEND = """CASE WHEN (CASE WHEN pos_social > 0 THEN 2 ELSE 0 END) + (CASE WHEN pos_news > 0 THEN 1 ELSE 0 END) > 0
              THEN (2 * pos_social + pos_news)
                   / ((CASE WHEN pos_social > 0 THEN 2 ELSE 0 END) + (CASE WHEN pos_news > 0 THEN 1 ELSE 0 END))
              ELSE 0 END"""


def _grouped_stats(source: str, key: str) -> str:
    return f"""
  SELECT {key}, topic AS player, mentions_social, mentions_news, pos_social, pos_news,
         mentions_social + mentions_news AS mentions, {_BLEND} AS pos_sentiment
  FROM (
    SELECT {key}, topic,
      count(*) FILTER (WHERE side = 'social') AS mentions_social,
      count(*) FILTER (WHERE side = 'news') AS mentions_news,
      coalesce(avg(pos_pct) FILTER (WHERE side = 'social'), 0) AS pos_social,
      coalesce(avg(pos_pct) FILTER (WHERE side = 'news'), 0) AS pos_news
    FROM {source} WHERE topic IS NOT NULL GROUP BY {key}, topic
  ) g"""


# The simpler index variant, stated in SQL.
PLAYER_INDEX_SIMPLE_SQL = f"""
WITH {sq.MENTIONS_CTE},
overview AS (
  SELECT DISTINCT ON (post_id) likes, num_comments FROM post_exports WHERE dataset = 'socials_overview'
),
stats AS (
  SELECT topic AS player, count(*) FILTER (WHERE side = 'social') AS mentions,
         (coalesce(avg(pos_pct) FILTER (WHERE side = 'social'), 0)
          + coalesce(avg(pos_pct) FILTER (WHERE side = 'news'), 0)) / 2 AS pos_sentiment
  FROM mentions WHERE topic IS NOT NULL GROUP BY topic
),
shared AS (
  SELECT *, coalesce(CAST(mentions AS DOUBLE) / nullif((SELECT sum(mentions) FROM stats), 0)
                     * (SELECT CAST(sum(coalesce(likes, 0) + coalesce(num_comments, 0)) AS DOUBLE) FROM overview), 0)
            AS engagement
  FROM stats
),
ranked AS (SELECT *, round(pos_sentiment, 9) AS k_s, round(engagement, 9) AS k_e FROM shared)
SELECT player, mentions, pos_sentiment, engagement,
  100 * (0.4 * {sq.avg_rank('mentions')} + 0.4 * {sq.avg_rank('k_s')} + 0.2 * {sq.avg_rank('k_e')}) AS player_index
FROM ranked
"""

# The index of every social platform, stated in SQL.
PLATFORM_PLAYER_INDEX_SQL = f"""
WITH {sq.MENTIONS_CTE},
{sq.POSTS_CTE},
plats AS (SELECT DISTINCT platform FROM social_m WHERE platform IS NOT NULL),
per_platform AS (
  SELECT p.platform AS pl, m.side, m.topic, m.pos_pct
  FROM plats p JOIN mentions m ON m.side = 'news' OR m.platform = p.platform
),
stats AS ({_grouped_stats('per_platform', 'pl')}),
pool AS (
  SELECT platform AS pl, CAST(sum(coalesce(likes, 0) + coalesce(num_comments, 0) + coalesce(num_shares, 0)) AS DOUBLE)
         AS pool
  FROM posts GROUP BY platform
),
shared AS (
  SELECT s.*, coalesce(CAST(s.mentions AS DOUBLE) / nullif(t.total, 0) * p.pool, 0) AS engagement
  FROM stats s LEFT JOIN (SELECT pl, sum(mentions) AS total FROM stats GROUP BY pl) t USING (pl)
  LEFT JOIN pool p USING (pl)
),
ranked AS (SELECT *, round(pos_sentiment, 9) AS k_s, round(engagement, 9) AS k_e FROM shared)
SELECT pl AS platform, player, mentions, pos_sentiment, engagement,
  100 * (0.4 * {sq.avg_rank('mentions', 'pl')} + 0.4 * {sq.avg_rank('k_s', 'pl')}
         + 0.2 * {sq.avg_rank('k_e', 'pl')}) AS player_index
FROM ranked
"""

# The index of every week with mentions, stated in SQL.
WEEKLY_PLAYER_INDEX_SQL = f"""
WITH {sq.MENTIONS_CTE},
{sq.POSTS_CTE},
weekly AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS wk, side, topic, pos_pct FROM mentions WHERE date IS NOT NULL
),
stats AS ({_grouped_stats('weekly', 'wk')}),
pool AS (
  SELECT CAST(date_trunc('week', date_posted) AS DATE) AS wk,
         CAST(sum(coalesce(likes, 0) + coalesce(num_comments, 0) + coalesce(num_shares, 0)) AS DOUBLE) AS pool
  FROM posts WHERE date_posted IS NOT NULL GROUP BY 1
),
shared AS (
  SELECT s.*, coalesce(CAST(s.mentions AS DOUBLE) / nullif(t.total, 0) * p.pool, 0) AS engagement
  FROM stats s LEFT JOIN (SELECT wk, sum(mentions) AS total FROM stats GROUP BY wk) t USING (wk)
  LEFT JOIN pool p USING (wk)
),
ranked AS (SELECT *, round(pos_sentiment, 9) AS k_s, round(engagement, 9) AS k_e FROM shared)
SELECT wk AS week_start, player, mentions, pos_sentiment, engagement,
  100 * (0.4 * {sq.avg_rank('mentions', 'wk')} + 0.4 * {sq.avg_rank('k_s', 'wk')}
         + 0.2 * {sq.avg_rank('k_e', 'wk')}) AS player_index
FROM ranked
"""

PLAYER_LEADERBOARD_SQL = f"""
WITH idx AS ({PLAYER_INDEX_SQL})
SELECT CAST(place AS INTEGER) AS place, player, player_index FROM (
  SELECT player, player_index, row_number() OVER (ORDER BY player_index DESC, player ASC) AS place FROM idx
) WHERE place <= 10
"""

SEARCH_PLAYERS_SQL = f"""
WITH idx AS ({PLAYER_INDEX_SQL})
SELECT player, mentions, player_index FROM idx WHERE regexp_matches(player, 'ter ', 'i')
"""

VALUE_VS_INDEX_SQL = f"""
WITH idx AS ({PLAYER_INDEX_SQL})
SELECT player_id, name, position, market_value_eur, goals, assists, performance_score, player_index
FROM players JOIN idx ON players.name = idx.player
WHERE market_value_eur IS NOT NULL AND player_index IS NOT NULL
"""
