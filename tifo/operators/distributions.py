"""Histograms and smoothed densities of a numeric column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.numbers import nan_to_null

# exp(x) is exactly 0.0 in double precision for x below about -745.13, so a
# value adds nothing to a grid point further than sqrt(2 * 746) bandwidths
# away.  Skipping those pairs leaves every sum unchanged.
KERNEL_REACH = math.sqrt(2 * 746.0)


def histogram(values: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the minimum and the maximum.

    Bin i (1..bins) covers [lo + (i-1) w, lo + i w), the last also holds the
    maximum; with a single distinct value the range is widened by 0.5 on
    both sides.  Empty bins are kept; there are no rows without values.
    The bounds reach the tasks as scalar subqueries and the bin numbers come
    from `range`, so nothing but the per-bin counts is shuffled.
    """
    spark: SparkSession = values.sparkSession
    x = F.col(column).cast("double")
    stats = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"))
    lo_raw, hi_raw, n = stats.select("lo").scalar(), stats.select("hi").scalar(), stats.select("n").scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / bins
    counts = (
        values.where(x.isNotNull())
        .select(F.least(F.floor((x - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out.where(n > 0)


def kernel_density(values: DataFrame, column: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, scaled to
    histogram counts (times n and the bin width).

    Bandwidth is stddev * n^(-1/5) (Scott's rule).  Values are first counted
    per distinct value; each distinct value then adds its weighted kernel to
    the grid points within reach (beyond KERNEL_REACH bandwidths the kernel
    is exactly 0 in double precision), and the contributions are summed per
    grid point.  No rows when n < 2 or the bandwidth is 0.
    """
    spark: SparkSession = values.sparkSession
    x = F.col(column).cast("double")
    stats = values.agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"), F.stddev_samp(x).alias("sd")
    )
    lo, hi, n, sd = (stats.select(c).scalar() for c in ("lo", "hi", "n", "sd"))
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / (points - 1)
    weighted = values.where(x.isNotNull()).groupBy(x.alias("_x")).agg(F.count(F.lit(1)).alias("_c"))
    reach = KERNEL_REACH * h
    first = F.greatest(F.lit(0), F.ceil((F.col("_x") - reach - lo) / step)).cast("int")
    last = F.least(F.lit(points - 1), F.floor((F.col("_x") + reach - lo) / step)).cast("int")
    spread = F.when(step > 0, F.sequence(first, last)).otherwise(F.sequence(F.lit(0), F.lit(points - 1)))
    contrib = weighted.select("_x", "_c", F.explode(spread).alias("point_no")).select(
        "point_no",
        (F.col("_c") * F.exp(-F.pow((lo + F.col("point_no") * step) - F.col("_x"), 2) / (2 * h * h))).alias("_k"),
    )
    sums = contrib.groupBy("point_no").agg(F.sum("_k").alias("_s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point_no"))
    scale = (hi - lo) / bins / (h * math.sqrt(2 * math.pi))
    out = grid.join(sums, "point_no", "left").select(
        "point_no",
        (lo + F.col("point_no") * step).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) * scale).alias("density"),
    )
    return out.where((n >= 2) & (h > 0))


def pairwise_correlations(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pearson's correlation of every two metrics over the rows that have both (NaN is null).

    Columns: metric_a (the earlier one), metric_b, rows, and correlation, null
    if a metric has one value only.  Every row gives its values to all pairs, and
    each task adds them up to moments before anything is shuffled.
    """
    pairs = [(a, b) for k, a in enumerate(metrics) for b in metrics[k + 1 :]]
    values = df.select(*[nan_to_null(F.col(m).cast("double")).alias(m) for m in metrics])
    # A row without values keeps the pairs of an empty table.
    values = values.unionByName(df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(m) for m in metrics]))
    cells = [F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    rows = values.select(F.inline(F.array(*cells))).select("metric_a", "metric_b", F.when(both, F.col("a")).alias("a"), F.when(both, F.col("b")).alias("b"))
    ratio = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return rows.groupBy("metric_a", "metric_b").agg(
        F.count("a").alias("rows"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation")
    )
