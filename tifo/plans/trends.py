"""Trend reports: club form, platform sentiment swings, share of voice, reactions to matches, follower growth, rising topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tifo.functions.labels import canonical_club
from tifo.operators import competitors as comp
from tifo.operators.matches import leading_score
from tifo.operators.timelines import minute_number, monthly_levels, rise_over_trailing, totals_around
from tifo.plans import common
from tifo.plans import sqltext as sq
from tifo.plans.engagement import PROFILES_CTE, club_sql, profiles
from tifo.plans.matches import latest_matches
from tifo.sources.tables import read_table

# Points for a win, a draw and a loss.
POINTS = {"W": 3, "D": 1, "L": 0}


def season_form(spark: SparkSession, data_dir: str, club: str = "HVS", last: int = 5) -> DataFrame:
    """The club's form per competition after each played match: points and
    goal difference over the last `last` played matches, in date order.

    The window is partitioned by competition, so each competition's matches
    are ordered in their own task.
    """
    matches = latest_matches(read_table(spark, data_dir, "match_pages"), club)
    a, b = leading_score("result")
    played = matches.where(F.col("match_status").isin(*POINTS)).select(
        "competition_type",
        F.try_to_date("date", "dd-MM-yyyy").alias("match_date"),
        "match",
        "match_status",
        (a - b).alias("goal_diff"),
        F.when(F.col("match_status") == "W", POINTS["W"]).when(F.col("match_status") == "D", POINTS["D"]).otherwise(0).alias("points"),
    )
    w = (
        Window.partitionBy("competition_type")
        .orderBy("match_date", "match")
        .rowsBetween(-(last - 1), Window.currentRow)
    )
    return played.select(
        "competition_type",
        "match_date",
        "match",
        "match_status",
        F.sum("points").over(w).cast("bigint").alias("form_points"),
        F.sum("goal_diff").over(w).cast("bigint").alias("form_goal_diff"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("form_matches"),
    )


def platform_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean positivity per social platform with the change from the
    platform's previous week with mentions."""
    ments = common.mentions(spark, data_dir, news=False, keep=("date", "platform", "pos_pct"))
    weekly = (
        ments.where(F.col("date").isNotNull() & F.col("platform").isNotNull())
        .groupBy("platform", F.to_date(F.date_trunc("week", "date")).alias("week_start"))
        .agg(F.avg("pos_pct").alias("pos_pct"), F.count(F.lit(1)).alias("mentions"))
    )
    w = Window.partitionBy("platform").orderBy("week_start")
    return weekly.withColumn("pos_change", F.col("pos_pct") - F.lag("pos_pct").over(w))


def competitor_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's share of all competitor followers per platform (canonical
    clubs, numeric followers only)."""
    bench = comp.follower_benchmark(profiles(spark, data_dir))
    totals = bench.groupBy("platform").agg(F.sum("followers").alias("_total"))
    return bench.join(totals, "platform").select(
        "club",
        "platform",
        "followers",
        F.try_divide(F.col("followers").cast("double"), F.col("_total")).alias("share"),
    )


def match_day(date: str) -> Column:
    """The day of a match's dd-mm-yyyy date; null if it is none."""
    text = F.regexp_extract(date, r"^\d{2}-\d{2}-\d{4}$", 0)
    return F.regexp_replace(text, r"(\d+)-(\d+)-(\d+)", "$3-$2-$1").try_cast("date")


def match_reaction(spark: SparkSession, data_dir: str, hours: int = 48, club: str = "HVS") -> DataFrame:
    """Social mentions and their mean sentiment in the hours before and after the kick-off of each played match."""
    matches = latest_matches(read_table(spark, data_dir, "match_pages"), club).where(F.col("match_status").isin(*POINTS))
    clock = F.regexp_extract("time", r"^([01]\d|2[0-3]):([0-5]\d)$", 1).try_cast("int") * 60 + F.substring("time", 4, 2).try_cast("int")
    kick_off = F.date_diff(match_day("date"), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + clock
    matches = matches.select("date", "match", "competition_type", "match_status", kick_off.alias("_at")).where("_at is not null")
    scores = ["pos_pct", "neg_pct"]
    mentions = common.mentions(spark, data_dir, news=False, keep=("date", *scores)).where("date is not null")
    around = totals_around(matches, mentions.withColumn("_at", minute_number(F.col("date"))), "_at", hours * 60, scores)
    return around.select(
        *[c for c in matches.columns if c != "_at"],
        *[F.coalesce(f"n_{side}", F.lit(0)).alias(f"mentions_{side}") for side in ("before", "after")],
        *[F.try_divide(f"sum_{s}_{side}", f"n_{s}_{side}").alias(f"{s[:3]}_{side}") for s in scores for side in ("before", "after")],
    )


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's followers per platform at every month's end and their growth, from repeated profile snapshots."""
    snapshots = read_table(spark, data_dir, "follower_snapshots").where("followers is not null").dropDuplicates()
    owners = comp.unify_competitors(read_table(spark, data_dir, "competitor_profiles"))
    owners = owners.select("profile_id", F.coalesce(canonical_club("club"), F.lit("Unknown")).alias("club"), "platform").distinct()
    counted = snapshots.join(owners, "profile_id")
    levels = monthly_levels(counted, "profile_id", ["club", "platform"], "snapshot_date", "snapshot_id", "followers")
    return levels.withColumnsRenamed({"members": "profiles", "total": "followers"})


FOLLOWER_GROWTH_SQL = f"""
WITH {PROFILES_CTE},
o AS (SELECT profile_id, coalesce({club_sql('club')}, 'Unknown') AS club, platform FROM profiles WHERE profile_id IN (SELECT profile_id FROM competitor_profiles)),
s AS (SELECT DISTINCT club, platform, profile_id, snapshot_id, snapshot_date, followers FROM follower_snapshots JOIN o USING (profile_id) WHERE followers IS NOT NULL),
m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(snapshot_date)), date_trunc('month', max(snapshot_date)), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM s),
a AS (SELECT club, platform, profile_id, month_end, arg_max(followers, (snapshot_date, snapshot_id)) AS n FROM m JOIN s ON snapshot_date <= month_end GROUP BY 1, 2, 3, 4),
l AS (SELECT *, lag(n) OVER (PARTITION BY profile_id ORDER BY month_end) AS b FROM a)
SELECT club, platform, month_end, count(*) AS profiles, CAST(sum(n) AS BIGINT) AS followers, CAST(sum(n - b) AS BIGINT) AS growth
FROM l GROUP BY 1, 2, 3
"""


def topic_velocity(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """The topics of each day by how far their social mentions rose above their own mean of the days before."""
    mentions = common.mentions(spark, data_dir, news=False, keep=("date", "topic")).where("date is not null and topic is not null")
    daily = mentions.groupBy(F.to_date("date").alias("day"), "topic").agg(F.count(F.lit(1)).alias("mentions"))
    ranked = rise_over_trailing(daily, "topic", days).withColumn("trailing_mean", F.col("trailing") / days)
    return ranked.select("day", "place", "topic", "mentions", "trailing_mean", (F.col("mentions") - F.col("trailing_mean")).alias("rise"))


TOPIC_VELOCITY_SQL = f"""
WITH {sq.MENTIONS_CTE},
d AS (SELECT CAST(date AS DATE) AS day, topic, count(*) AS mentions FROM mentions WHERE side = 'social' AND date IS NOT NULL AND topic IS NOT NULL GROUP BY 1, 2),
t AS (SELECT a.day, a.topic, a.mentions, coalesce(sum(b.mentions), 0) AS n FROM d a LEFT JOIN d b ON a.topic = b.topic AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2, 3)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY mentions * 28 - n DESC, topic) AS place, topic, mentions, n / 28.0 AS trailing_mean, mentions - n / 28.0 AS rise FROM t
"""
