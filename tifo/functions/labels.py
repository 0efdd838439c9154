"""Canonical spellings for platforms and clubs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tifo.functions.text import col_of, stripped_or_null

# Canonical platform names, keyed by the lower-cased label spellings the
# exports use for them.
PLATFORM_SPELLINGS = {
    "instagram": "Instagram",
    "tiktok": "TikTok",
    "twitter": "Twitter/X",
    "x": "Twitter/X",
    "twitter/x": "Twitter/X",
    "facebook": "Facebook",
    "youtube": "YouTube",
}

# Platform named by a dataset (table or file) name: the first of these
# substrings that the lower-cased name contains.  Anything else is Unknown.
DATASET_PLATFORMS = (
    ("facebook", "Facebook"),
    ("instagram", "Instagram"),
    ("tiktok", "TikTok"),
    ("youtube", "YouTube"),
    ("twitter", "Twitter/X"),
)

# Default whole-value club aliases, applied after upper-casing.
CLUB_ALIASES = {
    "HVS HAVENSTAD": "HVS",
    "FC KORENBURG": "KORENBURG",
    "DELTA UNITED ZEEWOLDE": "DELTA UNITED",
    "SC NOORDHAVEN": "NOORDHAVEN",
    "FC ZUIDERVELD ZUIDERVELD": "ZUIDERVELD",
}


def title_case(c: Column | str) -> Column:
    """Title case as Python's str.title() gives it: a letter is upper-cased
    when the character before it is not a letter, lower-cased otherwise."""
    chars = F.split(col_of(c), "")

    def one(ch: Column, i: Column) -> Column:
        prev = F.get(chars, i - 1)
        starts = (i == 0) | ~prev.rlike("^\\p{L}$")
        return F.when(starts, F.upper(ch)).otherwise(F.lower(ch))

    return F.when(col_of(c).isNotNull(), F.array_join(F.transform(chars, one), ""))


def canonical_platform(c: Column | str) -> Column:
    """One spelling per platform: stripped, known labels mapped case-insensitively,
    other labels title-cased, empty or null as null."""
    s = stripped_or_null(c)
    low = F.lower(s)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    for spelling, name in PLATFORM_SPELLINGS.items():
        expr = expr.when(low == spelling, F.lit(name))
    return expr.otherwise(title_case(s))


def platform_from_dataset(c: Column | str) -> Column:
    """Platform named by a dataset name, else 'Unknown'."""
    low = F.lower(col_of(c))
    expr = None
    for needle, name in DATASET_PLATFORMS:
        cond = low.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Unknown"))


def canonical_club(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Upper-cased, stripped club name with whole-value aliases applied."""
    aliases = CLUB_ALIASES if aliases is None else aliases
    up = F.upper(stripped_or_null(c))
    if not aliases:
        return up
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, up), up)
