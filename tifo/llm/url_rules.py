"""Allows or blocks web pages by their addresses.

A list of host-and-path rules decides first. For addresses that no listed rule
fits, Spark's FP-growth mines token combinations of addresses whose documents
are labelled bad; combinations with enough support and confidence block every
address that has all of their tokens. They are found by an inverted index from
each combination's rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.sources.tables import read_table

#: Host and path of an address prefix, with its verdict.
LISTED = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Share of labelled addresses that a combination must occur in; it also bounds how many tokens are mined.
MIN_SUPPORT = 0.002
#: Share of bad ones among the labelled addresses that have a combination.
MIN_CONFIDENCE = 0.6
#: Up to so many mined rules, or kinds of matched addresses, are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 100_000

_BAD = "=bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ://, in lower case (A-Z); empty for null and for addresses without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str] = LISTED) -> Column:
    """The longest listed rule that fits: its host or a subdomain of it, and the beginning of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens(url: Column) -> Column:
    """Different parts of an address, in order: host names, words of the path and names of query fields, without numbers."""
    words = F.filter(F.split(F.translate(path(url), _UPPER, _LOWER), "[^\\p{L}]+"), lambda w: w != "")
    fields = F.regexp_extract_all(url, F.lit("[?&]([^=&#]+)"), 1)
    marked = lambda sign, parts: F.transform(parts, lambda w: F.concat(F.lit(sign), w))
    both = F.concat(marked(".", F.filter(F.split(host(url), "\\."), lambda w: w != "")), marked("/", words), marked("?", fields))
    return F.coalesce(F.array_sort(F.array_distinct(both)), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame | None:
    """Rules (tokens, confidence, support) from addresses with `tokens` and a boolean `bad`; None where nothing can be mined."""
    total = labelled.agg(F.count("*").alias("n"), F.count_if("bad").alias("bad")).first()
    if not total.bad:
        return None
    # A rule's support counts bad addresses only, so its tokens are each in as many of them.
    each = labelled.where("bad").select(F.explode("tokens").alias("token")).groupBy("token").count()
    # Each address has few tokens, so only few tokens can be in a given share of all addresses.
    known = [r.token for r in each.where(F.col("count") >= min_support * total.n).select("token").collect()]
    if not known:
        return None
    baskets = labelled.select(F.concat(F.array_intersect("tokens", F.array(*map(F.lit, known))), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == _BAD)
    return found.select(F.col("antecedent").alias("needs"), "confidence", "support")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def judge_addresses(pages: DataFrame, labels: DataFrame, rules: dict[str, str] = LISTED) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to every row of pages (url).

    `labels` (doc_id, quality, toxic) marks documents; a page shows the document
    whose id is the first number in its path. Bad ones are of quality 0 or toxic.
    Columns of these names are replaced. Null addresses have no tokens and are allowed.
    """
    url = F.col("url")
    parts = pages.withColumns({"host": host(url), "path": path(url)}).withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("_tokens", tokens(url))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))).alias("bad"))
    number = F.expr("try_cast(nullif(regexp_extract(path, '/([0-9]+)', 1), '') as long)")
    labelled = parts.select(number.alias("_id"), F.col("_tokens").alias("tokens")).join(marks, "_id").select("tokens", "bad")
    mined = mine_rules(labelled)
    listed = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None).cast("string")
    if mined is None:
        return parts.withColumn("verdict", F.coalesce(listed, F.lit("allow"))).drop("_tokens")
    kinds = parts.where("rule is null").select("_tokens").distinct()
    often = kinds.select(F.explode("_tokens").alias("token")).groupBy("token").count()

    index = mined.select("needs", F.explode("needs").alias("token")).join(often, "token").groupBy("needs").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    hits = kinds.select("_tokens", F.explode("_tokens").alias("token")).join(_small(index), "token").where(F.size(F.array_except("needs", "_tokens")) == 0)
    blocked = hits.select("_tokens").distinct().withColumn("_blocked", F.lit("block"))
    return parts.join(_small(blocked), "_tokens", "left").withColumn("verdict", F.coalesce(listed, "_blocked", F.lit("allow"))).drop("_tokens", "_blocked")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, listed rule and verdict of every page."""
    judged = judge_addresses(read_table(spark, data_dir, "pages").select("page_id", "url"), read_table(spark, data_dir, "labels"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
