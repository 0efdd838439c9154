"""Generic cleaning of raw text tables.

The steps follow the cleaner of the exports, in its order: drop empty rows,
drop repeated rows, normalise column names, strip values and null the null
tokens, then promote numeric columns.  Repeated rows are dropped before
values are stripped, so rows that differ only in padding both survive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tifo.functions.text import CLEAN_NULL_TOKENS, clean_text

# Name parts that mark a column as a numeric candidate.
NUMERIC_NAME_PARTS = ("%", "rate", "count", "score")

# A number as text: optional sign, digits with an optional fraction, or a
# bare fraction, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every field is null."""
    return df.na.drop(how="all")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (nulls compare equal)."""
    return df.dropDuplicates()


def normalized_names(names: Sequence[str]) -> list[str]:
    """Stripped, lower-cased names with spaces as '_'; a repeated result gets
    a numeric suffix so that every column stays addressable."""
    out, seen = [], {}
    for n in names:
        base = re.sub(" ", "_", (n or "").strip().lower())
        k = seen.get(base, 0)
        seen[base] = k + 1
        out.append(base if k == 0 else f"{base}.{k}")
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*normalized_names(df.columns))


def trim_and_null(df: DataFrame, tokens=CLEAN_NULL_TOKENS) -> DataFrame:
    """Strip text columns and null the cleaner's null tokens, in one select."""
    return df.select(
        *[
            clean_text(F.col(f"`{c}`"), tokens).alias(c) if t == "string" else F.col(f"`{c}`")
            for c, t in df.dtypes
        ]
    )


def numeric_candidates(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if any(p in c for p in NUMERIC_NAME_PARTS)]


def promote_numeric(df: DataFrame) -> DataFrame:
    """Cast each candidate text column (name holding %, rate, count or score)
    to a number when every non-null value parses: bigint when all are
    integers, else double.  One aggregation checks all candidates."""
    cands = [c for c in numeric_candidates(df.columns) if dict(df.dtypes)[c] == "string"]
    if not cands:
        return df
    checks = []
    for i, c in enumerate(cands):
        v = F.col(f"`{c}`")
        checks.append(F.count_if(v.isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias(f"bad{i}"))
        checks.append(F.count_if(v.isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"frac{i}"))
    # One small row of counts for all candidate columns.
    stats = df.agg(*checks).first()
    cols = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        if c in cands and stats[f"bad{cands.index(c)}"] == 0:
            kind = "bigint" if stats[f"frac{cands.index(c)}"] == 0 else "double"
            cols.append(v.try_cast(kind).alias(c))
        else:
            cols.append(v)
    return df.select(*cols)


def numeric_decisions(df: DataFrame, by: str) -> dict:
    """Per value of `by` (such as the source file): the type each candidate
    column becomes, 'bigint', 'double' or None for text.  One aggregation,
    grouped by `by`, checks all candidates of all groups."""
    cands = [c for c in numeric_candidates(df.columns) if dict(df.dtypes)[c] == "string"]
    if not cands:
        return {}
    checks = []
    for i, c in enumerate(cands):
        v = F.col(f"`{c}`")
        checks.append(F.count_if(v.isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias(f"bad{i}"))
        checks.append(F.count_if(v.isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"frac{i}"))
    out = {}
    # One small row of counts per group.
    for row in df.groupBy(by).agg(*checks).collect():
        out[row[by]] = tuple(
            None if row[f"bad{i}"] else ("bigint" if row[f"frac{i}"] == 0 else "double") for i in range(len(cands))
        )
    return {"columns": cands, "groups": out}


def apply_numeric(df: DataFrame, columns: Sequence[str], kinds: Sequence[str | None]) -> DataFrame:
    """Cast the named text columns to the given kinds (None keeps text)."""
    kind_of = dict(zip(columns, kinds))
    return df.select(
        *[
            F.col(f"`{c}`").try_cast(kind_of[c]).alias(c) if kind_of.get(c) else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def clean_table(df: DataFrame, keep: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """The generic steps, in order: empty rows, repeated rows, column names,
    stripped values and null tokens, in one projection after one
    de-duplication.  `keep` columns (such as the source file) are carried
    along unchanged: they do not make a row non-empty, and rows with
    different `keep` values are never merged.  `names`, when given, are the
    raw names of the other columns (such as a file's header, which may
    repeat a name); they are normalised instead of the column names."""
    keep = list(keep)
    data = [c for c in df.columns if c not in keep]
    df = df.na.drop(how="all", subset=data).dropDuplicates()
    types = dict(df.dtypes)
    cols = []
    for c, name in zip(data, normalized_names(list(names) if names is not None else data)):
        v = F.col(f"`{c}`")
        cols.append((clean_text(v) if types[c] == "string" else v).alias(name))
    return df.select(*[F.col(f"`{k}`") for k in keep], *cols)


# Columns that hold times in the exports, and the text layouts tried, in
# order, after the ISO forms that a plain cast reads.
DATE_COLUMNS = ("date", "date_posted", "create_time", "Date", "post_date")
DATE_FORMATS = ("dd-MM-yyyy HH:mm:ss", "dd-MM-yyyy HH:mm", "dd-MM-yyyy", "dd/MM/yyyy HH:mm", "dd/MM/yyyy", "yyyy/MM/dd")


def parse_dates(df: DataFrame, cols: Sequence[str] = DATE_COLUMNS, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Read the listed time columns that exist as wall-clock timestamps
    (timestamp_ntz); text that fits no layout becomes null.

    Text is tried as an ISO timestamp first, then in each layout; parsed
    values are cast to timestamp_ntz, which keeps the wall clock in a UTC
    session.
    """
    types = dict(df.dtypes)
    out = {}
    for c in cols:
        if c not in types:
            continue
        v = F.col(f"`{c}`")
        if types[c] in ("timestamp", "timestamp_ntz", "date"):
            out[c] = v.cast("timestamp_ntz")
            continue
        s = v.cast("string")
        tries = [s.try_cast("timestamp_ntz")]
        tries += [F.try_to_timestamp(s, F.lit(f)).cast("timestamp_ntz") for f in formats]
        out[c] = F.coalesce(*tries)
    return df.withColumns(out) if out else df
