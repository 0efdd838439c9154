"""Shared pieces of the reports' reference SQL.

Each report that can be stated in plain SQL has a module-level constant
`<REPORT>_SQL` beside its code.  The SQL is written for DuckDB over the
export tables registered as views under their own names, and serves as an
independent statement of what the report returns: the tests run both and
compare.  These helpers keep the cleaning rules identical across them.
"""

from __future__ import annotations

from tifo.functions.labels import DATASET_PLATFORMS, PLATFORM_SPELLINGS
from tifo.functions.text import WHITESPACE

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def stripped_or_null(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def platform(x: str) -> str:
    s = stripped_or_null(x)
    whens = " ".join(f"WHEN lower({s}) = '{k}' THEN '{v}'" for k, v in PLATFORM_SPELLINGS.items())
    return f"(CASE WHEN {s} IS NULL THEN NULL {whens} ELSE upper({s}[1]) || lower({s}[2:]) END)"


def dataset_platform(x: str) -> str:
    whens = " ".join(f"WHEN lower({x}) LIKE '%{k}%' THEN '{v}'" for k, v in DATASET_PLATFORMS)
    return f"(CASE {whens} ELSE 'Unknown' END)"


def plain_int(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


MENTIONS_CTE = f"""
social_m AS (
  SELECT DISTINCT ON (mention_id) 'social' AS side, mention_id, CAST(date AS TIMESTAMP) AS date,
         {stripped_or_null('topic')} AS topic, {platform('platform')} AS platform,
         {nan_null('pos_pct')} AS pos_pct, {nan_null('neg_pct')} AS neg_pct, {nan_null('neu_pct')} AS neu_pct,
         ingested_at
  FROM social_topics
),
news_m AS (
  SELECT DISTINCT ON (mention_id) 'news' AS side, mention_id, CAST(date AS TIMESTAMP) AS date,
         {stripped_or_null('topic')} AS topic, CAST(NULL AS VARCHAR) AS platform,
         {nan_null('pos_pct')} AS pos_pct, {nan_null('neg_pct')} AS neg_pct, {nan_null('neu_pct')} AS neu_pct,
         ingested_at
  FROM news_topics
),
mentions AS (SELECT * FROM social_m UNION ALL SELECT * FROM news_m)"""

POSTS_CTE = f"""
posts AS (
  SELECT DISTINCT ON (post_id) post_id, dataset, {dataset_platform('dataset')} AS platform, account, content_type,
    CASE WHEN dataset IN ('instagram_posts', 'facebook_posts') THEN date_posted ELSE date END AS date_posted,
    CASE WHEN dataset IN ('instagram_posts', 'facebook_posts') THEN likes
         ELSE coalesce(digg_count, 0) + coalesce(like_count, 0) END AS likes,
    CASE WHEN dataset IN ('instagram_posts', 'facebook_posts') THEN num_comments
         ELSE coalesce(comment_count, 0) END AS num_comments,
    CASE WHEN dataset = 'facebook_posts' THEN num_shares ELSE coalesce(share_count, 0) END AS num_shares,
    CASE WHEN dataset = 'facebook_posts' THEN views
         ELSE coalesce(play_count, 0) + coalesce(video_view_count, 0) END AS views,
    hashtags, caption
  FROM post_exports
  WHERE dataset IN ('facebook_posts', 'instagram_posts', 'tiktok_posts', 'youtube_posts')
)"""

COMMENTS_CTE = f"""
comments AS (
  SELECT DISTINCT ON (comment_id) comment_id, dataset, post_id, {dataset_platform('dataset')} AS platform,
    CASE WHEN {strip('t')} IN ('not available', 'N/A', 'nan', '') THEN NULL ELSE {strip('t')} END AS text,
    date_posted2 AS date_posted, likes
  FROM (
    SELECT *, CASE WHEN dataset IN ('instagram_comments', 'facebook_comments') THEN comment_text
                   ELSE content END AS t,
              CASE WHEN dataset = 'youtube_comments' THEN date ELSE date_posted END AS date_posted2
    FROM post_comments
  ) c0
)"""


def avg_rank(col: str, partition: str = "") -> str:
    """Average-tie percentile rank of `col` in SQL window terms."""
    part = f"PARTITION BY {partition}" if partition else ""
    sep = ", " if partition else ""
    return (
        f"((rank() OVER ({part} ORDER BY {col}) - 1 + (count(*) OVER (PARTITION BY {partition}{sep}{col}) + 1) / 2.0)"
        f" / count(*) OVER ({part}))"
    )
