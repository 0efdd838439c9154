"""Numeric clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tifo.functions.text import col_of, strip_ws


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing in the exports; make it SQL NULL."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def plain_int(c: Column | str) -> Column:
    """The integer spelled in plain digits by the stripped text, else null
    ('12.3K', '1,234', 'not available' and overflowing numbers are null)."""
    s = strip_ws(c)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def safe_num(df_columns: list[str], name: str, default=0) -> Column:
    """Numeric value of a column that may hold junk or may be absent: the
    default stands in for junk, null, NaN and a missing column."""
    if name not in df_columns:
        return F.lit(default)
    v = F.col(name).cast("string").try_cast("double")
    return F.coalesce(nan_to_null(v), F.lit(default))


def blend_sentiment(social: Column | str, news: Column | str) -> Column:
    """Weighted blend of the two sides' positive sentiment, 2:1 for social.

    A side counts only when its mean is positive; with neither the result is 0.
    """
    s, n = col_of(social), col_of(news)
    weight = F.when(s > 0, 2).otherwise(0) + F.when(n > 0, 1).otherwise(0)
    return F.when(weight > 0, (2 * s + n) / weight).otherwise(F.lit(0.0))
