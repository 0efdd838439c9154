"""Unified post and comment tables across the platform exports.

Each platform export names its counts differently (TikTok's `digg_count` is
Instagram's `likes`).  The exports arrive as one long table tagged with the
dataset they came from, so unifying is a per-row choice between a dataset's
own column and one derived from its platform's columns: a single narrow
projection, with one shuffle to drop repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tifo.functions.labels import platform_from_dataset
from tifo.functions.numbers import zero_if_null
from tifo.functions.text import clean_text

# The post exports that make up the unified post table.  The overview export
# is a different summary and is not part of it.
POST_DATASETS = ("facebook_posts", "instagram_posts", "tiktok_posts", "youtube_posts")

# Common columns each export carries itself.  Any other common column is
# derived from the export's own columns, with null addends counted as 0.
CARRIED_COLUMNS = {
    "instagram_posts": ("likes", "num_comments", "date_posted"),
    "facebook_posts": ("likes", "num_comments", "num_shares", "views", "date_posted"),
    "tiktok_posts": (),
    "youtube_posts": (),
    "socials_overview": ("likes", "num_comments", "num_shares", "date_posted"),
}

# How a common column is derived where the export does not carry it.
DERIVED_COLUMNS = {
    "likes": ("digg_count", "like_count"),
    "num_comments": ("comment_count",),
    "num_shares": ("share_count",),
    "views": ("play_count", "video_view_count"),
}

POST_COLUMNS = (
    "post_id",
    "dataset",
    "platform",
    "account",
    "content_type",
    "date_posted",
    "likes",
    "num_comments",
    "num_shares",
    "views",
    "hashtags",
    "caption",
)

# Comment exports whose text column is `comment_text`; the others use `content`.
COMMENT_TEXT_DATASETS = ("instagram_comments", "facebook_comments")
# Comment exports whose time column is `date`; the others use `date_posted`.
COMMENT_DATE_DATASETS = ("youtube_comments",)


def _carriers(column: str) -> list[str]:
    return [d for d, cols in CARRIED_COLUMNS.items() if column in cols]


def _common(df: DataFrame, column: str) -> Column:
    """A common count: the dataset's own column, else the sum of the columns
    it is derived from (null addends as 0)."""
    cols = df.columns
    parts = [zero_if_null(F.col(c).cast("bigint")) for c in DERIVED_COLUMNS[column] if c in cols]
    derived = F.lit(0).cast("bigint")
    for p in parts:
        derived = derived + p
    own = F.col(column).cast("bigint") if column in cols else F.lit(None).cast("bigint")
    return F.when(F.col("dataset").isin(_carriers(column)), own).otherwise(derived)


def _opt(df: DataFrame, name: str, dtype: str) -> Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def unify_posts(
    posts: DataFrame,
    datasets=POST_DATASETS,
    where: Column | None = None,
    keep: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """One post table with common engagement, view and date columns.

    Rows sharing a post_id are copies and count once.  `where`, a condition
    on the unified columns, is applied before copies are removed, which keeps
    the shuffle small; copies are identical, so the result is the same.
    `keep` names the columns a caller needs besides post_id; copies are
    removed by grouping on all kept columns (a hash aggregation), unless
    `dedupe` is off (a stream removes copies with its own state).
    """
    df = posts.where(F.col("dataset").isin(list(datasets)))
    date_posted = F.when(
        F.col("dataset").isin(_carriers("date_posted")), _opt(df, "date_posted", "timestamp_ntz")
    ).otherwise(_opt(df, "date", "timestamp_ntz"))
    out = df.select(
        F.col("post_id").cast("string").alias("post_id"),
        F.col("dataset"),
        platform_from_dataset("dataset").alias("platform"),
        _opt(df, "account", "string").alias("account"),
        _opt(df, "content_type", "string").alias("content_type"),
        date_posted.alias("date_posted"),
        _common(df, "likes").alias("likes"),
        _common(df, "num_comments").alias("num_comments"),
        _common(df, "num_shares").alias("num_shares"),
        _common(df, "views").alias("views"),
        _opt(df, "hashtags", "array<string>").alias("hashtags"),
        _opt(df, "caption", "string").alias("caption"),
    )
    if where is not None:
        out = out.where(where)
    if keep is not None:
        out = out.select("post_id", *[c for c in keep if c != "post_id"])
    return out.dropDuplicates() if dedupe else out


def engagement(likes="likes", comments="num_comments", shares: str | None = "num_shares") -> Column:
    """Likes + comments (+ shares), each missing value counted as 0."""
    total = zero_if_null(likes) + zero_if_null(comments)
    if shares is not None:
        total = total + zero_if_null(shares)
    return total


def unify_comments(comments: DataFrame, where: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """One comment table with a common text and date column.

    Text is stripped, and null when empty or a null token.  Rows sharing a
    comment_id are copies and count once.  `where` and `keep` work as in
    `unify_posts`.
    """
    df = comments
    text = F.when(
        F.col("dataset").isin(list(COMMENT_TEXT_DATASETS)), _opt(df, "comment_text", "string")
    ).otherwise(_opt(df, "content", "string"))
    date_posted = F.when(
        F.col("dataset").isin(list(COMMENT_DATE_DATASETS)), _opt(df, "date", "timestamp_ntz")
    ).otherwise(_opt(df, "date_posted", "timestamp_ntz"))
    out = df.select(
        F.col("comment_id").cast("string").alias("comment_id"),
        F.col("dataset"),
        _opt(df, "post_id", "string").alias("post_id"),
        platform_from_dataset("dataset").alias("platform"),
        clean_text(text).alias("text"),
        date_posted.alias("date_posted"),
        _opt(df, "likes", "bigint").alias("likes"),
    )
    if where is not None:
        out = out.where(where)
    if keep is not None:
        out = out.select("comment_id", *[c for c in keep if c != "comment_id"])
    return out.dropDuplicates()
