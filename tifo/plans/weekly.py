"""The club's weekly report: mentions, sentiment, topic and post of the week, engagement and results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.numbers import zero_if_null
from tifo.operators.posts import engagement
from tifo.operators.sentiment import overall_side_mean
from tifo.plans import common
from tifo.plans import sqltext as sq
from tifo.plans.matches import latest_matches
from tifo.plans.trends import match_day
from tifo.session import shared_dir
from tifo.sources import store
from tifo.sources.tables import read_table


def _week(time: Column | str) -> Column:
    return F.to_date(F.date_trunc("week", time)).alias("week_start")


def weekly_report(spark: SparkSession, data_dir: str, table_dir: str | None = None, club: str = "HVS") -> DataFrame:
    """One row per week (from Monday), without gaps, each week a partition of the written table.

    Topics and posts of the week are found among per-week totals, so no week's
    mentions meet in one task.
    """
    mentions = common.mentions(spark, data_dir, keep=("date", "topic", "pos_pct", "neg_pct")).where("date is not null")
    sides = [F.when(F.col("side") == side, F.col(s)) for s in ("pos_pct", "neg_pct") for side in ("social", "news")]
    names = [f"{s}_{side}" for s in ("pos", "neg") for side in ("social", "news")]
    sums = [f(c).alias(f"{k}_{n}") for c, n in zip(sides, names, strict=True) for k, f in (("sum", F.sum), ("n", F.count))]
    per_topic = mentions.groupBy(_week("date"), "topic").agg(F.count(F.lit(1)).alias("mentions"), *sums)
    means = {n: F.try_divide(F.sum(f"sum_{n}"), F.sum(f"n_{n}")) for n in names}
    talk = per_topic.groupBy("week_start").agg(
        F.sum("mentions").alias("mentions"),
        overall_side_mean(means["pos_social"], means["pos_news"]).alias("pos_pct"),
        overall_side_mean(means["neg_social"], means["neg_news"]).alias("neg_pct"),
        F.min_by("topic", F.when(F.col("topic").isNotNull(), F.struct(-F.col("mentions"), "topic"))).alias("top_topic"),
    )
    posts = common.posts(spark, data_dir, keep=["date_posted", "likes", "num_comments", "num_shares"]).where("date_posted is not null")
    posts = posts.select(_week("date_posted"), "post_id", engagement().alias("_sum")).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("_sum").alias("engagement"), F.min_by("post_id", F.struct(-F.col("_sum"), "post_id")).alias("top_post")
    )
    results = latest_matches(read_table(spark, data_dir, "match_pages"), club).withColumn("_day", match_day("date"))
    results = results.where(F.col("_day").isNotNull() & F.col("match_status").isin("W", "D", "L")).groupBy(_week("_day")).agg(
        *[F.count_if(F.col("match_status") == s).alias(n) for s, n in (("W", "won"), ("D", "drawn"), ("L", "lost"))]
    )
    parts = [talk, posts, results]
    ends = reduce(DataFrame.unionByName, [p.select("week_start") for p in parts]).agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    out = ends.where("a is not null").select(F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week_start"))
    for part in parts:
        out = out.join(part, "week_start", "left")
    counts = ("mentions", "posts", "engagement", "won", "drawn", "lost")
    columns = ("week_start", "mentions", "pos_pct", "neg_pct", "top_topic", "posts", "engagement", "top_post", "won", "drawn", "lost")
    out = out.select(*[zero_if_null(c).alias(c) if c in counts else c for c in columns])
    path = store.write_version(out, table_dir or shared_dir(spark, "tables", "weekly_report", store.new_part_name("run-")), partition_by="week_start")
    return spark.read.schema(out.schema).parquet(path).select(*columns)


# Without match results, which come from web pages.
WEEKLY_TALK_SQL = f"""
WITH {sq.MENTIONS_CTE}, {sq.POSTS_CTE},
m AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS mentions,
    {', '.join(f"CASE WHEN count({s}) > 0 THEN (coalesce(avg({s}) FILTER (side = 'social'), 0) + coalesce(avg({s}) FILTER (side = 'news'), 0)) / 2 END AS {s}" for s in ('pos_pct', 'neg_pct'))}
  FROM mentions WHERE date IS NOT NULL GROUP BY 1
),
t AS (
  SELECT week_start, topic AS top_topic FROM (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, topic, count(*) AS n FROM mentions WHERE date IS NOT NULL AND topic IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY n DESC, topic) = 1
),
e AS (SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week_start, post_id, coalesce(likes, 0) + coalesce(num_comments, 0) + coalesce(num_shares, 0) AS s FROM posts WHERE date_posted IS NOT NULL),
p AS (SELECT week_start, count(*) AS posts, CAST(sum(s) AS BIGINT) AS engagement FROM e GROUP BY 1),
b AS (SELECT week_start, post_id AS top_post FROM e QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY s DESC, post_id) = 1)
SELECT week_start, coalesce(mentions, 0) AS mentions, pos_pct, neg_pct, top_topic, coalesce(posts, 0) AS posts, coalesce(engagement, 0) AS engagement, top_post
FROM m FULL JOIN t USING (week_start) FULL JOIN p USING (week_start) FULL JOIN b USING (week_start)
"""
