"""Text clean-up expressions shared by every cleaner.

All of them are native Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: the ASCII controls \t \n \v
# \f \r, the separators \x1c-\x1f, space, NEL, NBSP and the Unicode space
# separators.  Exports are stripped of exactly these, at both ends.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text that the cleaners treat as a missing value once a field is stripped.
CLEAN_NULL_TOKENS = ("not available", "N/A", "nan", "")

# Text that a delimited-file reader turns into a missing value before any
# stripping (the reader's default NA list, as used by the exports' cleaner).
READER_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode white space from both ends (null stays null)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def stripped_or_null(c: Column | str) -> Column:
    """Stripped text, or null when nothing is left."""
    return empty_to_null(strip_ws(c))


def clean_text(c: Column | str, tokens=CLEAN_NULL_TOKENS) -> Column:
    """Stripped text with the cleaner's null tokens (case-sensitive) as null."""
    s = strip_ws(c)
    return F.when(~s.isin(*tokens), s)


def reader_null(c: Column | str, tokens=READER_NULL_TOKENS) -> Column:
    """Null for a field that a delimited reader reads as missing."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def icase_regex(pattern: str) -> str:
    """Java regex that matches `pattern` anywhere, case-insensitively with
    Unicode case folding (so 'É' matches 'é')."""
    return "(?iu)" + pattern
