"""Reading the export tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The export tables this library works on, one Parquet dataset each, with the
# column types it expects.  Reading with a declared schema skips the footer
# scan that schema inference runs over every file, and fails early when an
# export changes shape.
SCHEMAS = {
    "social_topics": "mention_id bigint, date timestamp_ntz, topic string, platform string, pos_pct double, "
    "neg_pct double, neu_pct double, ingested_at timestamp_ntz",
    "news_topics": "mention_id bigint, date timestamp_ntz, topic string, outlet string, pos_pct double, "
    "neg_pct double, neu_pct double, ingested_at timestamp_ntz",
    "post_exports": "post_id string, dataset string, account string, source string, content_type string, "
    "date_posted timestamp_ntz, date timestamp_ntz, create_time timestamp_ntz, likes bigint, like_count bigint, "
    "digg_count bigint, num_comments bigint, comment_count bigint, num_shares bigint, share_count bigint, "
    "views bigint, play_count bigint, video_view_count bigint, is_verified boolean, followers bigint, "
    "hashtags array<string>, caption string",
    "post_comments": "comment_id string, dataset string, post_id string, comment_text string, content string, "
    "date_posted timestamp_ntz, date timestamp_ntz, likes bigint",
    "competitor_profiles": "profile_id string, dataset string, club string, source string, platform string, "
    "followers string, snapshot_date date, top_videos string, top_posts_data string, discovery_input string",
    "follower_snapshots": "snapshot_id bigint, profile_id string, snapshot_date date, followers bigint",
    "nested_profiles": "profile_id string, dataset string, profile_name string, followers string, posts string",
    "players": "player_id bigint, name string, club string, position string, age bigint, market_value_eur double, "
    "goals bigint, assists bigint, performance_score double",
    "headlines": "headline_id string, dataset string, date timestamp_ntz, title string, url string, pos_pct double, "
    "neg_pct double",
    "match_pages": "page_id bigint, fetched_at timestamp_ntz, url string, html string",
    "export_lines": "file_name string, line_no bigint, line string",
    "sponsor_metrics": "report_id bigint, sponsor string, platform string, roi_pct double, reach bigint, "
    "engagement_rate double, mentions bigint, report_date date",
    "reputation_metrics": "report_id bigint, region string, source string, reputation_score double, pos_pct double, "
    "neg_pct double, mentions bigint, report_date date",
}

TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One export table of `data_dir` as a DataFrame.

    Parquet keeps the scan columnar: filters and column selections of the
    operators reach the reader.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
