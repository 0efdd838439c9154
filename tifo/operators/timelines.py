"""Series over the calendar: what happens around an event, levels carried forward, trailing totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minute_number(time: Column) -> Column:
    """Whole minutes of wall-clock time since 1970, whatever the session's time zone."""
    day = F.date_diff(time.cast("date"), F.lit("1970-01-01").cast("date"))
    return day.cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)


def totals_around(events: DataFrame, points: DataFrame, at: str, minutes: int, values: list[str]) -> DataFrame:
    """For each event, counts and sums of what happened up to `minutes` before and after it.

    `events` and `points` have their time as a minute number in `at`; `events`
    keeps its columns and gets, for before and after, n_<side> and for each
    value sum_<value>_<side> and n_<value>_<side>.  before ends where the event
    begins, after begins there; a point near several events counts for each.

    Points are first added up per minute, which bounds them by the calendar.
    Both sides then meet in time buckets as wide as what an event looks at, so
    each event is in two of them and no event meets all points.
    """
    sums = [F.count(F.lit(1)).alias("n")] + [f(v).alias(f"{k}_{v}") for v in values for k, f in (("sum", F.sum), ("n", F.count))]
    per_minute = points.groupBy(F.col(at).alias("_minute")).agg(*sums)
    bucket = F.floor(F.col("_minute") / (2 * minutes))
    first, last = F.floor((F.col(at) - minutes) / (2 * minutes)), F.floor((F.col(at) + minutes - 1) / (2 * minutes))
    looks = events.select(at).distinct().withColumn("_bucket", F.explode(F.sequence(first, last)))
    met = looks.join(per_minute.withColumn("_bucket", bucket), "_bucket")
    met = met.where((F.col("_minute") >= F.col(at) - minutes) & (F.col("_minute") < F.col(at) + minutes))
    sides = {"before": F.col("_minute") < F.col(at), "after": F.col("_minute") >= F.col(at)}
    columns = ["n"] + [f"{k}_{v}" for v in values for k in ("sum", "n")]
    totals = met.groupBy(at).agg(*[F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}") for name, side in sides.items() for c in columns])
    return events.join(totals, at, "left")


def monthly_levels(snapshots: DataFrame, member: str, group: list[str], time: str, order: str, level: str) -> DataFrame:
    """The total level of each group's members at every month's end, from snapshots taken now and then.

    A member keeps the level of its latest snapshot (of several on one day, the
    one of highest `order`) until the next one, and doesn't count before its
    first.  Columns: the group's, month_end, members, total, and growth, the
    change over members that counted a month earlier too (null in the group's
    first month).  Every group has all months from its first snapshot to the
    last one of all groups.

    Only changes are gathered: how each snapshot month alters its group's
    figures.  Running totals over the months then carry the levels forward, so
    members are never copied from month to month.
    """
    monthly = snapshots.groupBy(*group, member, F.last_day(time).alias("month_end")).agg(F.max_by(level, F.struct(time, order)).alias("_level"))
    before = F.lag("_level").over(Window.partitionBy(*group, member).orderBy("month_end"))
    changes = monthly.withColumn("_before", before).groupBy(*group, "month_end").agg(
        F.count_if(F.col("_before").isNull()).alias("_new"),
        F.sum(F.when(F.col("_before").isNull(), F.col("_level"))).alias("_new_level"),
        F.sum(F.col("_level") - F.col("_before")).alias("_growth"),
    )
    last = monthly.agg(F.max("month_end")).scalar()
    months = changes.groupBy(*group).agg(F.min("month_end").alias("_first")).withColumn("_last", last)
    months = months.select(*group, "_first", F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))).alias("_month"))
    months = months.select(*group, "_first", F.last_day("_month").alias("month_end"))
    filled = months.join(changes, [*group, "month_end"], "left").na.fill(0, ["_new", "_new_level", "_growth"])
    so_far = Window.partitionBy(*group).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        *group,
        "month_end",
        F.sum("_new").over(so_far).alias("members"),
        F.sum(F.col("_new_level") + F.col("_growth")).over(so_far).alias("total"),
        F.when(F.col("month_end") > F.col("_first"), F.col("_growth")).alias("growth"),
    )


def rise_over_trailing(daily: DataFrame, key: str, days: int) -> DataFrame:
    """Adds `trailing`, the key's mentions in the `days` calendar days before each row's day, and `place`.

    `daily` has one row per key and day with mentions (day, mentions); missing
    days count as 0.  place numbers a day's keys from 1 by how far mentions are
    above the trailing mean, highest first, ties by key.  The comparison is in
    whole numbers, so equal fractions are ties.
    """
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy(key).orderBy(number).rangeBetween(-days, -1)
    rows = daily.withColumn("trailing", F.coalesce(F.sum("mentions").over(before), F.lit(0)))
    rise = F.col("mentions") * days - F.col("trailing")
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("day").orderBy(rise.desc(), key)).cast("long"))
