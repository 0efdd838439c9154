"""Average-tie percentile ranks, exact and approximate.

The popularity index ranks every topic by three measures.  Its rank is the
ascending average rank over the number of non-null values:

    r(v) = (rows with a smaller value + (rows with an equal value + 1) / 2) / n

so 10, 20, 20, 40 rank .25, .625, .625, 1.  This is neither `percent_rank`
nor `cume_dist`, and a bare `Window.orderBy` would pull the whole table into
one task.  Instead the exact rank is built from distributed pieces:

1. rows are counted per distinct value, with map-side partial counts, so a
   value that very many rows share is one row from here on;
2. each group's distinct values are split into buckets at approximate
   quantiles of their own;
3. inside each bucket, a running total over the values gives the rows below;
   each bucket's offset is a running total over the per-bucket counts;
4. the ranks are joined back to the rows by value (adaptive execution splits
   the rows of a value that many share).

The approximate rank skips all this: it reads a value's rank off a
fine grid of approximate quantiles, so it costs one aggregation and a
narrow projection, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets the distinct values of one measure and group are split into for the exact rank.
DEFAULT_BUCKETS = 64
# Quantile grid of the approximate rank and the accuracy of its sketch: the
# rank error stays below about 1/400 + 1/100000, inside the 0.005 allowed.
APPROX_GRID = 400
APPROX_ACCURACY = 100_000


def with_pct_ranks(
    df: DataFrame,
    ranks: dict[str, Column],
    key: Sequence[str],
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add one exact average-tie percentile rank column per entry of `ranks`
    (output name -> numeric value to rank), within each `by` group.  `key`
    (with `by`) identifies a row of `df`.  A null value gets a null rank.

    All measures are ranked in one pass over a long form of the rows
    (group, measure, value), and the ranks are pivoted back to one row per key.
    """
    by, key = list(by), list(key)
    names = list(ranks)
    qs = [i / buckets for i in range(1, buckets)]
    cells = F.array(
        *[F.struct(F.lit(i).alias("_m"), c.cast("double").alias("_v")) for i, c in enumerate(ranks.values())]
    )
    long = df.select(*by, *key, F.inline(cells))
    group = [*by, "_m"]
    values = long.where(F.col("_v").isNotNull()).groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_ties"))
    bounds = values.groupBy(*group).agg(F.percentile_approx("_v", qs, 10_000).alias("_bounds"))
    # Without groups there is one row per measure: a bounded side, safe to broadcast.
    values = values.join(bounds if by else F.broadcast(bounds), group)
    values = values.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")
    sizes = values.groupBy(*group, "_bucket").agg(F.sum("_ties").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("_n"),
    )
    smaller = Window.partitionBy(*group, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("_below", F.coalesce(F.sum("_ties").over(smaller), F.lit(0)))
    values = values.join(offsets if by else F.broadcast(offsets), [*group, "_bucket"])
    rank = (F.col("_offset") + F.col("_below") + (F.col("_ties") + 1) / 2) / F.col("_n")
    long = long.join(values.select(*group, "_v", rank.alias("_r")), [*group, "_v"], "left")
    wide = long.groupBy(*by, *key).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_r"))).alias(n) for i, n in enumerate(names)]
    )
    return df.join(wide, [*by, *key], "left")


def with_pct_rank(
    df: DataFrame, value: str, out: str, key: Sequence[str], by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add `out`, the exact average-tie percentile rank of `value` within
    each `by` group (`key` identifies a row); a null value gets a null rank."""
    return with_pct_ranks(df, {out: F.col(value)}, key, by, buckets)


def with_approx_pct_ranks(
    df: DataFrame,
    ranks: dict[str, Column],
    grid: int = APPROX_GRID,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Add approximate average-tie percentile ranks, one column per entry of
    `ranks` (output name -> numeric value to rank), over the whole table.

    The exact rank is (F(v-) + F(v)) / 2 + 1 / (2n), with F the share of
    values below (v-) or at most (v) the value.  The quantile x_q at q = i /
    grid lies below v exactly when q <= F(v-), so the number of grid
    quantiles below v, over grid, is F(v-) to within 1/grid; likewise for
    F(v) with the quantiles at most v.  The error is thus at most about
    1/grid + 1/accuracy, and equal values get equal ranks.  n is exact.

    One aggregation sketches every measure; its result (a few thousand
    numbers) reaches the tasks as a scalar subquery, and each rank is then a
    narrow projection: no shuffle of the rows, no join.
    """
    names = list(ranks)
    keyed = df.withColumns({f"_key{i}": c.cast("double") for i, c in enumerate(ranks.values())})
    qs = [i / grid for i in range(1, grid)]
    sketch = keyed.agg(
        F.struct(
            *[F.percentile_approx(f"_key{i}", qs, accuracy).alias(f"q{i}") for i in range(len(names))],
            *[F.count(f"_key{i}").alias(f"n{i}") for i in range(len(names))],
        ).alias("s")
    ).scalar()
    keyed = keyed.withColumn("_sketch", sketch)
    cols = {}
    for i, name in enumerate(names):
        v = F.col(f"_key{i}")
        q = F.col(f"_sketch.q{i}")
        lt = F.size(F.filter(q, lambda x: x < v))
        le = F.size(F.filter(q, lambda x: x <= v))
        est = (lt + le) / (2.0 * grid) + 1.0 / (2.0 * F.col(f"_sketch.n{i}"))
        cols[name] = F.when(v.isNotNull(), F.least(F.lit(1.0), est))
    return keyed.withColumns(cols).drop("_sketch", *[f"_key{i}" for i in range(len(names))])
