"""Daily forecasts of many keyed series at once.

Each series (one key, one value per calendar day) is fitted with an additive
model in the spirit of Taylor and Letham's "Forecasting at Scale" (2018):

    y(t) = k t + m + sum_j delta_j (t - c_j)_+  +  weekly(t)  +  yearly(t)

a piecewise-linear trend with up to 25 potential changepoints c_j spread
over the first 80% of the history, weekly Fourier terms (order 3) when the
history spans two weeks and yearly ones (order 10) when it spans two years.
The fit is a ridge regression: the changepoint deltas carry a strong
penalty (a sparse, smooth trend), the seasonal terms a weak one, the base
slope and offset none, so an exactly linear series is reproduced exactly.
The 80% interval comes from the prediction variance of the fit.

Spark does the data work (daily series by key, future dates, the output
table); one series is fitted per group with NumPy inside `applyInPandas`.
A group holds one row per day of its series, so its size is bounded by the
calendar span, not by the number of mentions or posts.
"""

from __future__ import annotations

import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fit runs in the executors' Python workers; ship this module's
# functions by value so that workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
INTERVAL_WIDTH = 0.8
# Ridge penalties on the scaled series: changepoint deltas and seasonality.
CHANGEPOINT_PENALTY = 10.0
SEASONALITY_PENALTY = 0.01


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        x = 2.0 * np.pi * k * days / period
        cols.append(np.sin(x))
        cols.append(np.cos(x))
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


def _design(days: np.ndarray, t0: float, span: float, cps: np.ndarray, weekly: bool, yearly: bool):
    t = (days - t0) / span
    cols = [np.ones_like(t), t]
    penalties = [0.0, 0.0]
    for c in cps:
        cols.append(np.maximum(t - c, 0.0))
        penalties.append(CHANGEPOINT_PENALTY)
    x = np.column_stack(cols)
    if weekly:
        w = _fourier(days, 7.0, WEEKLY_ORDER)
        x = np.hstack([x, w])
        penalties += [SEASONALITY_PENALTY] * w.shape[1]
    if yearly:
        yr = _fourier(days, 365.25, YEARLY_ORDER)
        x = np.hstack([x, yr])
        penalties += [SEASONALITY_PENALTY] * yr.shape[1]
    return x, np.array(penalties)


def fit_series(ds: pd.Series, y: pd.Series, periods: int) -> pd.DataFrame:
    """Fit one daily series and predict its history days and `periods`
    days after the last one.  Returns ds, yhat, yhat_lower, yhat_upper."""
    ds = pd.to_datetime(ds).dt.normalize()
    order = np.argsort(ds.values)
    ds = ds.iloc[order].reset_index(drop=True)
    yv = y.iloc[order].to_numpy(dtype=float)
    base = ds.iloc[0]
    days = ((ds - base).dt.days).to_numpy(dtype=float)
    span_days = days[-1] - days[0]
    span = span_days if span_days > 0 else 1.0
    scale = float(np.max(np.abs(yv))) or 1.0
    ys = yv / scale

    n = len(days)
    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = np.unique(days[idx] / span)
    else:
        cps = np.array([])
    weekly = span_days >= 14
    yearly = span_days >= 730

    x, pen = _design(days, 0.0, span, cps, weekly, yearly)
    gram = x.T @ x + np.diag(pen)
    coef = np.linalg.lstsq(gram, x.T @ ys, rcond=None)[0]
    fitted = x @ coef
    resid = ys - fitted
    cov = np.linalg.pinv(gram)
    # Residual degrees of freedom of a ridge fit: n minus the trace of its
    # hat matrix.
    used = float(np.einsum("ij,jk,ik->", x, cov, x))
    sigma2 = float(resid @ resid) / max(n - used, 1.0)

    future_days = days[-1] + np.arange(1, periods + 1, dtype=float)
    all_days = np.concatenate([days, future_days])
    xa, _ = _design(all_days, 0.0, span, cps, weekly, yearly)
    yhat = xa @ coef
    lever = np.einsum("ij,jk,ik->i", xa, cov, xa)
    # Trend uncertainty grows with the distance past the last history day.
    ahead = np.maximum(all_days - days[-1], 0.0) / span
    sd = np.sqrt(sigma2 * (1.0 + np.maximum(lever, 0.0)) + sigma2 * ahead)
    z = NormalDist().inv_cdf(0.5 + INTERVAL_WIDTH / 2)
    out_ds = pd.concat([ds, pd.Series(base + pd.to_timedelta(future_days, unit="D"))], ignore_index=True)
    return pd.DataFrame(
        {
            "ds": out_ds.dt.date,
            "yhat": yhat * scale,
            "yhat_lower": (yhat - z * sd) * scale,
            "yhat_upper": (yhat + z * sd) * scale,
        }
    )


def daily_series(df: DataFrame, key: str, time_col: str, value: str | None = None) -> DataFrame:
    """(key, ds, y): per key and calendar day, the row count (or the sum of
    `value`); only days with rows; null keys and times dropped."""
    y = F.count(F.lit(1)) if value is None else F.sum(value)
    return (
        df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, F.to_date(time_col).alias("ds"))
        .agg(y.cast("double").alias("y"))
    )


def future_frame(series: DataFrame, key: str, periods: int = 30) -> DataFrame:
    """Each key's history days (is_future false) and the `periods` days
    after its last one (is_future true)."""
    last = series.groupBy(key).agg(F.max("ds").alias("_last"))
    future = last.select(
        key,
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"),
    ).withColumn("is_future", F.lit(True))
    history = series.select(key, "ds", F.lit(False).alias("is_future"))
    return history.unionByName(future)


def forecast(series: DataFrame, key: str, periods: int = 30, min_days: int = 2) -> DataFrame:
    """Fit every key's series and forecast `periods` days ahead.

    Keys with fewer than `min_days` history days are skipped.  One row per
    history day and future day: key, ds, yhat, yhat_lower, yhat_upper.
    """
    counts = series.groupBy(key).agg(F.count(F.lit(1)).alias("_days"))
    kept = series.join(counts.where(F.col("_days") >= min_days), key, "left_semi")
    # Series are small in bytes but costly to fit, so adaptive execution
    # would pack them into a few tasks.  An explicit partition count by key
    # keeps the fits spread over the cluster (and is the grouping the fit
    # needs, so it adds no shuffle).
    kept = kept.repartition(int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    key_type = dict(series.dtypes)[key]
    schema = f"{key} {key_type}, ds date, yhat double, yhat_lower double, yhat_upper double"

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_series(pdf["ds"], pdf["y"], periods)
        out.insert(0, key, pdf[key].iloc[0])
        return out

    return kept.groupBy(key).applyInPandas(fit_group, schema)


def backtest_series(ds: pd.Series, y: pd.Series, horizon: int) -> dict[str, float]:
    """Forecasts the days later than the last one minus `horizon` from the earlier ones, and compares."""
    ds = pd.to_datetime(ds)
    test = ds > ds.max() - pd.Timedelta(days=horizon)
    known, actual = y[~test].astype(float), y[test].astype(float)
    # Series can have gaps, so the test days can lie further ahead than the horizon.
    ahead = (ds.max() - ds[~test].max()).days
    out = fit_series(ds[~test], known, ahead).iloc[-ahead:]
    out.index = pd.to_datetime(out["ds"])
    out = out.loc[ds[test]]
    values = actual.to_numpy()
    return {
        "test_days": len(values),
        "actual": values.sum(),
        "naive_error": np.abs(values - known.mean()).mean(),
        "forecast_error": np.abs(values - out["yhat"].to_numpy()).mean(),
        "coverage": ((out["yhat_lower"].to_numpy() <= values) & (values <= out["yhat_upper"].to_numpy())).mean(),
    }


def backtest(series: DataFrame, key: str, horizon: int = 30, min_days: int = 2) -> DataFrame:
    """How well every key's last days are forecast from its earlier ones.

    Keys with fewer than `min_days` earlier days are skipped.  One row per key:
    test_days, actual (the sum over them), naive_error (of the earlier days'
    mean), forecast_error, and coverage, the share within the forecast's band.
    """
    last = series.groupBy(key).agg(F.max("ds").alias("_last"))
    earlier = F.count_if(F.col("ds") <= F.date_sub("_last", horizon))
    kept = series.join(last, key).groupBy(key).agg(earlier.alias("_days")).where(F.col("_days") >= min_days)
    tested = series.join(kept, key, "left_semi").repartition(int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)

    def test_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{key: pdf[key].iloc[0], **backtest_series(pdf["ds"], pdf["y"], horizon)}])

    kind = dict(series.dtypes)[key]
    return tested.groupBy(key).applyInPandas(
        test_group, f"{key} {kind}, test_days bigint, actual double, naive_error double, forecast_error double, coverage double"
    )
