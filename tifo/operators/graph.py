"""The profile-to-hashtag graph of competitor posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tifo.session import ensure_checkpoint_dir


def hashtag_edges(posts: DataFrame, profile_col: str = "profile_name") -> DataFrame:
    """Distinct (profile, tag) pairs of the posts' hashtag lists; case and
    white space matter, nulls are dropped."""
    return (
        posts.select(F.col(profile_col).alias("profile_name"), F.explode("hashtags").alias("tag"))
        .where(F.col("profile_name").isNotNull() & F.col("tag").isNotNull())
        .distinct()
    )


def node_degree(edges: DataFrame) -> DataFrame:
    """Number of distinct edges at every profile node and every tag node."""
    profiles = edges.groupBy(F.col("profile_name").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    tags = edges.groupBy(F.col("tag").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return profiles.select(F.lit("profile").alias("node_kind"), "node", "degree").unionByName(
        tags.select(F.lit("tag").alias("node_kind"), "node", "degree")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of any graph: (node, component), the component
    being the smallest node in it.

    `edges` has two columns of one type; nodes are its values.  Each round
    links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour ("large star" and "small star"), which leaves one star
    per component after about log(nodes) rounds, however long the paths are.
    Rounds are checkpointed to the shared checkpoint folder, so a lost
    executor only repeats the current one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    u, v = edges.columns
    links = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct().checkpoint()
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(smallest.withColumnRenamed("m", "v")).distinct().checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the bipartite profile-tag graph.

    Each node is named 'profile:<name>' or 'tag:<tag>'; its component is the
    smallest such name in it.
    """
    named = edges.select(F.concat(F.lit("profile:"), "profile_name").alias("p"), F.concat(F.lit("tag:"), "tag").alias("t"))
    nodes = components(named).select(F.col("node").alias("name"), F.col("component").alias("label"))
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, "label").select(
        F.when(F.col("name").startswith("profile:"), F.lit("profile")).otherwise(F.lit("tag")).alias("node_kind"),
        F.regexp_replace("name", "^(profile|tag):", "").alias("node"),
        F.col("label").alias("component"),
        "size",
    )
