"""Competitor profiles: unification, follower sums and benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tifo.functions.labels import canonical_club, canonical_platform, platform_from_dataset
from tifo.functions.numbers import plain_int
from tifo.functions.text import stripped_or_null

PROFILE_COLUMNS = ("profile_id", "source_key", "club", "profile_name", "platform", "followers")


def _opt(df: DataFrame, name: str) -> F.Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def unify_competitors(*tables: DataFrame) -> DataFrame:
    """One profile table over all competitor exports.

    source_key is the row's dataset; club the stripped club text; platform
    the row's source, else its platform column, else the platform named by
    the dataset, in canonical spelling; followers the integer its text spells
    in plain digits.  Copies of a profile_id count once.
    """
    parts = []
    for t in tables:
        platform = F.coalesce(
            canonical_platform(_opt(t, "source")),
            canonical_platform(_opt(t, "platform")),
            platform_from_dataset("dataset"),
        )
        parts.append(
            t.select(
                F.col("profile_id").cast("string").alias("profile_id"),
                F.col("dataset").alias("source_key"),
                stripped_or_null(_opt(t, "club")).alias("club"),
                _opt(t, "profile_name").alias("profile_name"),
                platform.alias("platform"),
                plain_int(_opt(t, "followers")).alias("followers"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates()


def own_followers(profiles: DataFrame, club: str = "HVS") -> DataFrame:
    """The club's followers per platform.

    Own rows are those whose upper-cased club contains the club name; when no
    row matches, all rows are used.  Sums ignore unknown follower counts.
    """
    own = F.coalesce(F.upper("club").contains(club.upper()), F.lit(False))
    # Whether any row is the club's own: one flag for all tasks.
    any_own = profiles.agg(F.max(own.cast("int"))).scalar()
    used = profiles.withColumn("_any", F.coalesce(any_own, F.lit(0)) > 0).where(own | ~F.col("_any"))
    return used.groupBy("platform").agg(F.coalesce(F.sum("followers"), F.lit(0)).cast("bigint").alias("followers"))


def follower_benchmark(profiles: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Total followers per canonical club and platform; a missing club is
    'Unknown' and profiles without a follower count are dropped."""
    club = F.coalesce(canonical_club("club", aliases), F.lit("Unknown"))
    return (
        profiles.where(F.col("followers").isNotNull())
        .groupBy(club.alias("club"), "platform")
        .agg(F.sum("followers").cast("bigint").alias("followers"))
    )


def merge_followers(profiles: DataFrame, aliases: dict[str, str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Follower sums per canonical club and source of a flat competitor
    export: spelling variants of a club merge; unreadable counts add 0;
    rows without club or source are dropped.  Copies of a profile_id count
    once; a table without profile ids is taken as already free of copies.
    `by` columns (such as the source file) split the sums further."""
    by = list(by or [])
    ids = ["profile_id"] if "profile_id" in profiles.columns else []
    rows = profiles.select(
        *by,
        *ids,
        canonical_club("club", aliases).alias("club"),
        canonical_platform("source").alias("source"),
        F.coalesce(plain_int("followers"), F.lit(0)).alias("followers"),
    )
    if ids:
        rows = rows.dropDuplicates()
    return (
        rows.where(F.col("club").isNotNull() & F.col("source").isNotNull())
        .groupBy(*by, "club", "source")
        .agg(F.sum("followers").cast("bigint").alias("followers"))
    )
