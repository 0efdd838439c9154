"""What makes players popular: a score of four pillars, and what goes with the popularity index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.numbers import nan_to_null
from tifo.operators.distributions import pairwise_correlations
from tifo.operators.ranking import with_pct_ranks
from tifo.plans import index
from tifo.plans import sqltext as sq
from tifo.sources.tables import read_table

PILLARS = ("performance", "media", "fans", "engagement")
# Roster and index figures that are compared pair by pair, in this order.
METRICS = ("age", "market_value_eur", "goals", "assists", "performance_score", "mentions", "pos_sentiment", "player_index")


def _with_index(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Every roster row with figures of the index row whose topic is the player's exact name (null without one)."""
    figures = index.player_index(spark, data_dir).select(F.col("player").alias("name"), *columns)
    return read_table(spark, data_dir, "players").join(figures, "name", "left")


def player_popularity(spark: SparkSession, data_dir: str, weights: Sequence[float] = (1, 1, 1, 1)) -> DataFrame:
    """Players' percentile (0-100) in performance, media sentiment, fan sentiment and engagement, and their mean weighted by `weights`.

    Performance is the mean percentile of market value, goals and assists.
    Missing figures count as 0.
    """
    figures = {"market_value_eur": None, "goals": None, "assists": None, "pos_news": 9, "pos_social": 9, "engagement": None}
    # Means are rounded, so that equal ones tie however they were added up.
    ranks = {}
    for name, digits in figures.items():
        value = F.coalesce(nan_to_null(F.col(name).cast("double")), F.lit(0.0))
        ranks[f"_{name}"] = F.round(value, digits) if digits else value
    players = _with_index(spark, data_dir, ["pos_news", "pos_social", "engagement"])
    ranked = with_pct_ranks(players, ranks, ["player_id"])
    scores = {
        "performance": (F.col("_market_value_eur") + F.col("_goals") + F.col("_assists")) / 3,
        "media": F.col("_pos_news"),
        "fans": F.col("_pos_social"),
        "engagement": F.col("_engagement"),
    }
    scored = ranked.select("player_id", "name", *[(100 * c).alias(p) for p, c in scores.items()])
    return scored.withColumn("popularity", sum(w * F.col(p) for w, p in zip(weights, PILLARS, strict=True)) / float(sum(weights)))


def popularity_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations between players' age, value, output, mentions, sentiment and index, one row per pair."""
    players = _with_index(spark, data_dir, ["mentions", "pos_sentiment", "player_index"])
    return pairwise_correlations(players, METRICS).withColumnRenamed("rows", "players")


_JOINED = f"players LEFT JOIN ({index.PLAYER_INDEX_SQL}) i ON players.name = i.player"


def _value(x: str) -> str:
    return f"coalesce({sq.nan_null(f'CAST({x} AS DOUBLE)')}, 0)"


PLAYER_POPULARITY_SQL = f"""
WITH p AS (
  SELECT player_id, name, {_value('market_value_eur')} AS v, {_value('goals')} AS g, {_value('assists')} AS a,
         round({_value('pos_news')}, 9) AS n, round({_value('pos_social')}, 9) AS s, {_value('engagement')} AS e FROM {_JOINED}
),
r AS (
  SELECT player_id, name, 100 * ({sq.avg_rank('v')} + {sq.avg_rank('g')} + {sq.avg_rank('a')}) / 3 AS performance,
         100 * {sq.avg_rank('n')} AS media, 100 * {sq.avg_rank('s')} AS fans, 100 * {sq.avg_rank('e')} AS engagement FROM p
)
SELECT *, (performance + media + fans + engagement) / 4 AS popularity FROM r
"""

_PAIRS = [(a, b) for k, a in enumerate(METRICS) for b in METRICS[k + 1 :]]
POPULARITY_DRIVERS_SQL = f"WITH j AS (SELECT {', '.join(sq.nan_null(f'CAST({m} AS DOUBLE)') + f' AS {m}' for m in METRICS)} FROM {_JOINED})" + " UNION ALL ".join(
    f" SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS players, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation"
    f" FROM j WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _PAIRS
)
