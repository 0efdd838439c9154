"""Post, comment, competitor and engagement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.labels import CLUB_ALIASES, canonical_platform
from tifo.operators import competitors as comp
from tifo.operators import distributions as dist
from tifo.operators import engagement as eng
from tifo.operators.posts import POST_COLUMNS, unify_comments
from tifo.plans import common
from tifo.plans import sqltext as sq
from tifo.sources.tables import read_table


def unify_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified post table: one row per post of the four platform exports."""
    return common.posts(spark, data_dir).select(*POST_COLUMNS)


def unify_comments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified comment table: one row per comment with a common text and date."""
    return unify_comments(read_table(spark, data_dir, "post_comments"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All competitor profiles, flat and nested exports, as one table."""
    return comp.unify_competitors(
        read_table(spark, data_dir, "competitor_profiles"), read_table(spark, data_dir, "nested_profiles")
    )


def unify_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per competitor profile with its source dataset and platform."""
    return profiles(spark, data_dir).select(*comp.PROFILE_COLUMNS)


def own_followers(spark: SparkSession, data_dir: str, club: str = "HVS") -> DataFrame:
    """The club's own followers per platform."""
    return comp.own_followers(profiles(spark, data_dir), club)


def engagement_efficiency(spark: SparkSession, data_dir: str, club: str = "HVS") -> DataFrame:
    """Post engagement per own follower on each platform."""
    posts = common.posts(spark, data_dir, keep=["platform", "likes", "num_comments", "num_shares"])
    return eng.engagement_efficiency(posts, own_followers(spark, data_dir, club))


def follower_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total followers by canonical club and platform over all competitor profiles."""
    return comp.follower_benchmark(profiles(spark, data_dir))


def merge_competitor_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower sums per canonical club and source of the flat competitor export."""
    flat = read_table(spark, data_dir, "competitor_profiles").where(F.col("dataset") == "competitor_profiles")
    return comp.merge_followers(flat)


def overview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_exports").where(F.col("dataset") == "socials_overview")


def likes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes per source of the overview export, missing likes as 0."""
    return eng.likes_by_source(overview_posts(spark, data_dir))


def _overview_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    ov = overview_posts(spark, data_dir).select("post_id", "likes").dropDuplicates()
    return ov.select(F.coalesce(F.col("likes"), F.lit(0)).alias("likes"))


def likes_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the overview posts' likes (missing as 0)."""
    return dist.histogram(_overview_likes(spark, data_dir), "likes", bins)


def likes_density(spark: SparkSession, data_dir: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Kernel density of the overview posts' likes, scaled to the histogram."""
    return dist.kernel_density(_overview_likes(spark, data_dir), "likes", points, bins)


def approx_likes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate likes quantiles per platform of the unified posts."""
    return eng.likes_quantiles(common.posts(spark, data_dir, keep=["platform", "likes"]))


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtags per platform and day of posting."""
    posts = common.posts(spark, data_dir, keep=["platform", "date_posted", "hashtags"])
    return eng.distinct_hashtags_per_day(posts)


def content_type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes, comments and shares per platform and content type."""
    posts = common.posts(spark, data_dir, keep=["platform", "content_type", "likes", "num_comments", "num_shares"])
    return eng.content_type_engagement(posts)


def engagement_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement by weekday and hour of posting."""
    posts = common.posts(spark, data_dir, keep=["date_posted", "likes", "num_comments", "num_shares"])
    return eng.engagement_heatmap(posts)


def sponsorship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsor report rows with a canonical platform, best return first."""
    return read_table(spark, data_dir, "sponsor_metrics").select(
        "report_id",
        "sponsor",
        canonical_platform("platform").alias("platform"),
        "roi_pct",
        "reach",
        "engagement_rate",
        "mentions",
    ).orderBy(F.desc_nulls_last("roi_pct"), "report_id")


def reputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation report rows, best score first."""
    return read_table(spark, data_dir, "reputation_metrics").select(
        "report_id", "region", "source", "reputation_score", "pos_pct", "neg_pct", "mentions"
    ).orderBy(F.desc_nulls_last("reputation_score"), "report_id")


# Reference SQL of the reports above.
UNIFY_POSTS_SQL = f"WITH {sq.POSTS_CTE} SELECT * FROM posts"

UNIFY_COMMENTS_SQL = f"WITH {sq.COMMENTS_CTE} SELECT * FROM comments"

PROFILES_CTE = f"""
profiles AS (
  SELECT DISTINCT ON (profile_id) profile_id, dataset AS source_key, {sq.stripped_or_null('club')} AS club,
    CAST(NULL AS VARCHAR) AS profile_name,
    coalesce({sq.platform('source')}, {sq.platform('platform')}, {sq.dataset_platform('dataset')}) AS platform,
    {sq.plain_int('followers')} AS followers
  FROM competitor_profiles
  UNION ALL
  SELECT DISTINCT ON (profile_id) profile_id, dataset, NULL, profile_name, {sq.dataset_platform('dataset')},
    {sq.plain_int('followers')}
  FROM nested_profiles
)"""

UNIFY_COMPETITORS_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"

_OWN_CTE = """
own AS (
  SELECT platform, CAST(coalesce(sum(followers), 0) AS BIGINT) AS followers FROM profiles
  WHERE coalesce(upper(club) LIKE '%HVS%', false)
     OR NOT EXISTS (SELECT 1 FROM profiles WHERE upper(club) LIKE '%HVS%')
  GROUP BY platform
)"""

OWN_FOLLOWERS_SQL = f"WITH {PROFILES_CTE}, {_OWN_CTE} SELECT * FROM own"

ENGAGEMENT_EFFICIENCY_SQL = f"""
WITH {PROFILES_CTE}, {_OWN_CTE}, {sq.POSTS_CTE},
e AS (
  SELECT platform, CAST(sum(coalesce(likes, 0) + coalesce(num_comments, 0) + coalesce(num_shares, 0)) AS BIGINT)
         AS engagement
  FROM posts GROUP BY platform
)
SELECT e.platform, engagement, own.followers,
       CASE WHEN own.followers > 0 THEN 100.0 * engagement / own.followers END AS efficiency_pct
FROM e LEFT JOIN own USING (platform)
"""


def club_sql(x: str) -> str:
    up = f"upper({sq.stripped_or_null(x)})"
    whens = " ".join(f"WHEN {up} = '{k}' THEN '{v}'" for k, v in CLUB_ALIASES.items())
    return f"(CASE {whens} ELSE {up} END)"


FOLLOWER_BENCHMARK_SQL = f"""
WITH {PROFILES_CTE}
SELECT coalesce({club_sql('club')}, 'Unknown') AS club, platform, CAST(sum(followers) AS BIGINT) AS followers
FROM profiles WHERE followers IS NOT NULL GROUP BY 1, 2
"""

MERGE_COMPETITOR_FOLLOWERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT ON (profile_id) {club_sql('club')} AS club, {sq.platform('source')} AS source,
         coalesce({sq.plain_int('followers')}, 0) AS followers
  FROM competitor_profiles WHERE dataset = 'competitor_profiles'
)
SELECT club, source, CAST(sum(followers) AS BIGINT) AS followers FROM p
WHERE club IS NOT NULL AND source IS NOT NULL GROUP BY club, source
"""

LIKES_BY_SOURCE_SQL = f"""
WITH o AS (
  SELECT DISTINCT ON (post_id) {sq.platform('source')} AS source, likes FROM post_exports
  WHERE dataset = 'socials_overview'
)
SELECT source, avg(coalesce(likes, 0)) AS likes FROM o WHERE source IS NOT NULL GROUP BY source
"""

_OVERVIEW_LIKES = """
v AS (
  SELECT CAST(coalesce(likes, 0) AS DOUBLE) AS x FROM (
    SELECT DISTINCT ON (post_id) likes FROM post_exports WHERE dataset = 'socials_overview'
  )
)"""

LIKES_HISTOGRAM_SQL = f"""
WITH {_OVERVIEW_LIKES},
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(x) AS n FROM v
),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i)),
c AS (
  SELECT CAST(least(floor((x - lo) / ((hi - lo) / 20)) + 1, 20) AS INTEGER) AS bin, count(*) AS cnt
  FROM v, s GROUP BY 1
)
SELECT b.bin, lo + (b.bin - 1) * ((hi - lo) / 20) AS lower, lo + b.bin * ((hi - lo) / 20) AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM b CROSS JOIN s LEFT JOIN c USING (bin) WHERE n > 0
"""

LIKES_DENSITY_SQL = f"""
WITH {_OVERVIEW_LIKES},
s AS (SELECT min(x) AS lo, max(x) AS hi, count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point_no, lo + i * (hi - lo) / 199 AS gx FROM range(0, 200) t(i), s)
SELECT point_no, gx AS x,
       sum(exp(-pow(gx - x, 2) / (2 * h * h))) / (h * sqrt(2 * pi())) * (hi - lo) / 20 AS density
FROM g, v, s WHERE n >= 2 AND h > 0 GROUP BY point_no, gx, h, hi, lo
"""

CONTENT_TYPE_ENGAGEMENT_SQL = f"""
WITH {sq.POSTS_CTE}
SELECT platform, content_type, avg(likes) AS likes, avg(num_comments) AS num_comments, avg(num_shares) AS num_shares,
       avg(likes) + avg(num_comments) + avg(num_shares) AS avg_eng
FROM posts WHERE content_type IS NOT NULL GROUP BY platform, content_type
"""

ENGAGEMENT_HEATMAP_SQL = f"""
WITH {sq.POSTS_CTE},
p AS (
  SELECT dayname(date_posted) AS day, hour(date_posted) AS hr,
         coalesce(likes, 0) + coalesce(num_comments, 0) + coalesce(num_shares, 0) AS e
  FROM posts WHERE date_posted IS NOT NULL
)
SELECT day, {', '.join(f"coalesce(avg(e) FILTER (WHERE hr = {h}), 0) AS h{h:02d}" for h in range(24))}
FROM p GROUP BY day
"""

SPONSORSHIP_REPORT_SQL = f"""
SELECT report_id, sponsor, {sq.platform('platform')} AS platform, roi_pct, reach, engagement_rate, mentions
FROM sponsor_metrics
"""

REPUTATION_REPORT_SQL = """
SELECT report_id, region, source, reputation_score, pos_pct, neg_pct, mentions FROM reputation_metrics
"""
