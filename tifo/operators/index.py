"""The player popularity index.

Every topic (player or not) is ranked by three measures, each turned into an
average-tie percentile rank over all topics:

    player_index = 100 * (0.4 r(mentions) + 0.4 r(pos_sentiment) + 0.2 r(engagement))

mentions counts a topic's mention rows, pos_sentiment blends its mean
positive sentiment on the social and the news side, and engagement is the
topic's mention share of the post engagement pool.

The heavy part is one aggregation of the mention table by topic; everything
after it works on one row per topic.  The pool and the mention total are
single numbers, handed to the tasks as scalar subqueries instead of joins.
The same code computes the index per group (per week, per platform): the
group columns then join the per-group totals and partition the ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tifo.functions.numbers import blend_sentiment
from tifo.operators.mentions import SIDE_NEWS, SIDE_SOCIAL
from tifo.operators.ranking import with_approx_pct_ranks, with_pct_ranks
from tifo.session import ensure_checkpoint_dir

# Weights of the three ranked measures.
INDEX_WEIGHTS = (0.4, 0.4, 0.2)
# Means are rounded to this many decimals before ranking, so that values
# equal in exact arithmetic tie whatever order the sums were taken in.
RANK_DECIMALS = 9


def topic_stats(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per topic and side: mention rows and mean positive sentiment.

    A side without mentions, or without scores, has a mean of 0.  Null
    topics are left out.  One aggregation covers both sides.
    """
    social = F.col("side") == SIDE_SOCIAL
    news = F.col("side") == SIDE_NEWS
    return (
        mentions.where(F.col("topic").isNotNull())
        .groupBy(*by, "topic")
        .agg(
            F.count_if(social).alias("mentions_social"),
            F.count_if(news).alias("mentions_news"),
            F.coalesce(F.avg(F.when(social, F.col("pos_pct"))), F.lit(0.0)).alias("pos_social"),
            F.coalesce(F.avg(F.when(news, F.col("pos_pct"))), F.lit(0.0)).alias("pos_news"),
        )
    )


def _share_of_pool(stats: DataFrame, pool: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `engagement`: the topic's mention share of its group's pool.

    `pool` has one row per group with column `pool`; a group without posts
    (no pool row, or a null pool) or without mentions gets 0.
    """
    by = list(by)
    if by:
        totals = stats.groupBy(*by).agg(F.sum("mentions").alias("_total"))
        stats = stats.join(totals, by, "left").join(pool, by, "left")
    else:
        stats = stats.withColumn("_total", stats.agg(F.sum("mentions")).scalar())
        stats = stats.withColumn("pool", pool.select("pool").scalar())
    share = F.try_divide(F.col("mentions").cast("double"), F.col("_total")) * F.col("pool")
    return stats.withColumn("engagement", F.coalesce(share, F.lit(0.0)).cast("double")).drop("_total", "pool")


def engagement_pool(posts: DataFrame, engagement: Column, by: Sequence[str] = ()) -> DataFrame:
    """Total engagement of the posts, per group."""
    return posts.groupBy(*by).agg(F.sum(engagement).alias("pool"))


def rank_index(
    stats: DataFrame,
    by: Sequence[str] = (),
    weights: Sequence[float] = INDEX_WEIGHTS,
    approximate: bool = False,
) -> DataFrame:
    """Add `player_index` from the ranks of mentions, pos_sentiment and
    engagement within each `by` group."""
    keys = {
        "_r_mentions": F.col("mentions"),
        "_r_sentiment": F.round("pos_sentiment", RANK_DECIMALS),
        "_r_engagement": F.round("engagement", RANK_DECIMALS),
    }
    if approximate:
        out = with_approx_pct_ranks(stats, keys)
    else:
        out = with_pct_ranks(stats, keys, ["topic"], by)
    w_m, w_s, w_e = weights
    index = 100 * (w_m * F.col("_r_mentions") + w_s * F.col("_r_sentiment") + w_e * F.col("_r_engagement"))
    return out.withColumn("player_index", index).drop(*keys)


def index_from_stats(stats: DataFrame, pool: DataFrame, by: Sequence[str] = (), approximate: bool = False) -> DataFrame:
    """The index from per-topic side statistics (mentions_social,
    mentions_news, pos_social, pos_news) and the engagement pool (one row
    per group, column `pool`).  Topic mentions are social plus news rows;
    sentiment is the 2:1 blend of the positive sides."""
    by = list(by)
    stats = stats.withColumns(
        {
            "mentions": F.col("mentions_social") + F.col("mentions_news"),
            "pos_sentiment": blend_sentiment("pos_social", "pos_news"),
        }
    )
    # One row per topic (and group): small, and read by the mention total
    # and by every rank below.  Checkpointing it to the shared folder
    # computes the mention aggregation once, keeps the later plans short,
    # and lets a lost executor resume from the saved table instead of the
    # raw mentions.
    ensure_checkpoint_dir(stats.sparkSession)
    stats = _share_of_pool(stats.checkpoint(), pool, by)
    ranked = rank_index(stats, by, approximate=approximate)
    return ranked.select(
        *by,
        F.col("topic").alias("player"),
        "mentions_social",
        "mentions_news",
        "pos_social",
        "pos_news",
        "mentions",
        "pos_sentiment",
        "engagement",
        "player_index",
    )


def player_index(
    mentions: DataFrame,
    posts: DataFrame,
    by: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """The index over cleaned mentions and unified posts.

    `mentions` has side, topic and pos_pct (plus the `by` columns); `posts`
    has likes, num_comments and num_shares (plus the `by` columns); the
    pool is likes + comments + shares.
    """
    stats = topic_stats(mentions, by)
    pool = engagement_pool(posts, _post_engagement(True), by)
    return index_from_stats(stats, pool, by, approximate)


def player_index_simple(mentions: DataFrame, overview_posts: DataFrame) -> DataFrame:
    """The simpler index variant.

    mentions counts social rows only, sentiment is the plain mean of the two
    sides' positive means (a one-sided topic is halved), and the pool is
    likes + comments of the overview posts.
    """
    stats = topic_stats(mentions).withColumns(
        {"mentions": F.col("mentions_social"), "pos_sentiment": (F.col("pos_social") + F.col("pos_news")) / 2}
    )
    pool = engagement_pool(overview_posts, _post_engagement(False))
    ensure_checkpoint_dir(stats.sparkSession)
    stats = _share_of_pool(stats.checkpoint(), pool, ())
    ranked = rank_index(stats)
    return ranked.select(
        F.col("topic").alias("player"), "mentions", "pos_sentiment", "engagement", "player_index"
    )


def _post_engagement(with_shares: bool) -> Column:
    total = F.coalesce(F.col("likes"), F.lit(0)) + F.coalesce(F.col("num_comments"), F.lit(0))
    if with_shares:
        total = total + F.coalesce(F.col("num_shares"), F.lit(0))
    return total


def search_index(index: DataFrame, pattern: str, column: str = "player") -> DataFrame:
    """Index rows whose name matches a regular expression anywhere,
    case-insensitively with Unicode case folding.  Scores are unchanged:
    the search runs after ranking.  Null never matches."""
    return index.where(F.col(column).rlike("(?iu)" + pattern))


def leaderboard(index: DataFrame, n: int = 10) -> DataFrame:
    """The top n rows of the index as places 1..n, ties by player.

    A top-n sort keeps only n rows per task before the final merge.
    """
    top = index.orderBy(F.desc("player_index"), F.asc("player")).limit(n)
    # The window runs over the n kept rows only.
    w = Window.orderBy(F.desc("player_index"), F.asc("player"))
    return top.select(F.row_number().over(w).cast("int").alias("place"), "player", "player_index")
