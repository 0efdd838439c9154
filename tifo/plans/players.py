"""Roster reports: player lists, comparisons and output per position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.operators.shape import melt
from tifo.plans import common
from tifo.plans import sqltext as sq
from tifo.sources.tables import read_table


def player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct player names to pick from, compared exactly."""
    return read_table(spark, data_dir, "players").where(F.col("name").isNotNull()).select("name").distinct()


def compare_players(
    spark: SparkSession, data_dir: str, a: str = "Ruben Valkenier", b: str = "Íñigo ter Dijkink"
) -> DataFrame:
    """Two players side by side: value, performance, goals, assists, and the
    number and mean positivity of the mentions whose topic is their name."""
    names = [a, b]
    players = read_table(spark, data_dir, "players").where(F.col("name").isin(names))
    ments = common.mentions(spark, data_dir, keep=("topic", "pos_pct")).where(F.col("topic").isin(names))
    # At most two rows: one per chosen name.
    stats = ments.groupBy("topic").agg(F.count(F.lit(1)).alias("mentions"), F.avg("pos_pct").alias("pos_pct"))
    out = players.join(F.broadcast(stats), players.name == stats.topic, "left")
    return out.select(
        "player_id",
        "name",
        "market_value_eur",
        "performance_score",
        "goals",
        "assists",
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        "pos_pct",
    )


def output_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total goals and assists per position; nulls count as 0."""
    return (
        read_table(spark, data_dir, "players")
        .where(F.col("position").isNotNull())
        .groupBy("position")
        .agg(
            F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
            F.coalesce(F.sum("assists"), F.lit(0)).cast("bigint").alias("assists"),
        )
    )


PLAYER_NAMES_SQL = "SELECT DISTINCT name FROM players WHERE name IS NOT NULL"

OUTPUT_BY_POSITION_SQL = """
SELECT position, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals, CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists
FROM players WHERE position IS NOT NULL GROUP BY position
"""

COMPARE_PLAYERS_SQL = f"""
WITH {sq.MENTIONS_CTE},
s AS (
  SELECT topic, count(*) AS mentions, avg(pos_pct) AS pos_pct FROM mentions
  WHERE topic IN ('Ruben Valkenier', 'Íñigo ter Dijkink') GROUP BY topic
)
SELECT player_id, name, market_value_eur, performance_score, goals, assists,
       CAST(coalesce(s.mentions, 0) AS BIGINT) AS mentions, s.pos_pct
FROM players LEFT JOIN s ON players.name = s.topic
WHERE name IN ('Ruben Valkenier', 'Íñigo ter Dijkink')
"""


def compare_players_long(
    spark: SparkSession, data_dir: str, a: str = "Ruben Valkenier", b: str = "Íñigo ter Dijkink"
) -> DataFrame:
    """Goals and assists of the two compared players in long form:
    (player_id, name, variable, value), for side-by-side bar charts."""
    wide = compare_players(spark, data_dir, a, b)
    return melt(wide, ["player_id", "name"], ["goals", "assists"])
