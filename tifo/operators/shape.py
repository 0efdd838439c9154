"""Small reshaping operators shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Reject a table that lacks any of `cols`; drop rows where they are null."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.na.drop(subset=list(cols))


def top_n(df: DataFrame, by: str, n: int, tie_break: Sequence[str] = (), place: str | None = None) -> DataFrame:
    """The n rows with the largest `by` (nulls last), ties by `tie_break`
    ascending.  A top-n sort keeps n rows per task before the final merge;
    `place` numbers the kept rows 1..n."""
    order = [F.desc_nulls_last(by), *[F.asc(c) for c in tie_break]]
    top = df.orderBy(*order).limit(n)
    if place is None:
        return top
    # The window runs over the n kept rows only.
    return top.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("int"))


def date_parts(df: DataFrame, col: str) -> DataFrame:
    """Add the full English weekday name, the hour (0-23), the calendar day
    and the month end of a timestamp column."""
    c = F.col(col)
    return df.withColumns(
        {
            f"{col}_weekday": F.date_format(c, "EEEE"),
            f"{col}_hour": F.hour(c),
            f"{col}_day": F.to_date(c),
            f"{col}_month_end": F.last_day(c),
        }
    )


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "variable", value: str = "value") -> DataFrame:
    """Long form: one row per id and value column."""
    return df.unpivot(list(ids), list(values), var, value)


def rlike_any_case(c: Column | str, pattern: str) -> Column:
    """A regular expression matched anywhere, case-insensitively with
    Unicode case folding; null never matches."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike("(?iu)" + pattern), F.lit(False))
