"""Forecasts: the laws every forecast must keep, on series the test builds."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tifo.operators import forecast as fc


def _series(spark, rows):
    return spark.createDataFrame(rows, "key string, ds date, y double")


def test_linear_series_is_reproduced(spark):
    start = dt.date(2024, 1, 1)
    rows = [("lin", start + dt.timedelta(days=i), 10.0 + 2.5 * i) for i in range(120)]
    out = fc.forecast(_series(spark, rows), "key", periods=30).orderBy("ds").collect()
    assert len(out) == 150
    for r in out:
        i = (r.ds - start).days
        want = 10.0 + 2.5 * i
        assert abs(r.yhat - want) <= 0.01 * abs(want)
        assert r.yhat_lower <= r.yhat <= r.yhat_upper


def test_weekly_pattern_and_coverage(spark):
    rnd = random.Random(7)
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(200):
        d = start + dt.timedelta(days=i)
        y = 50 + 0.1 * i + 8 * math.sin(2 * math.pi * i / 7) + rnd.gauss(0, 2)
        rows.append(("wk", d, y))
    hist = pd.DataFrame(rows, columns=["key", "ds", "y"])
    out = fc.forecast(_series(spark, rows), "key", periods=14).toPandas()
    merged = hist.merge(out, on=["key", "ds"])
    inside = ((merged.y >= merged.yhat_lower) & (merged.y <= merged.yhat_upper)).mean()
    assert 0.7 <= inside <= 0.9
    resid = merged.y - merged.yhat
    assert resid.std() < 3.0
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()


def test_short_series_skipped_and_future_frame(spark):
    rows = [("one", dt.date(2024, 1, 1), 3.0), ("two", dt.date(2024, 1, 1), 1.0), ("two", dt.date(2024, 1, 5), 2.0)]
    s = _series(spark, rows)
    out = fc.forecast(s, "key", periods=7)
    assert {r.key for r in out.select("key").distinct().collect()} == {"two"}
    assert out.count() == 9
    ff = fc.future_frame(s, "key", periods=7)
    assert ff.where("key = 'one'").count() == 8
    assert ff.where("key = 'two' AND is_future").agg(F.min("ds")).first()[0] == dt.date(2024, 1, 6)


def test_fit_series_matches_numpy_linear():
    ds = pd.Series(pd.date_range("2024-01-01", periods=30, freq="D"))
    y = pd.Series(np.arange(30, dtype=float) * 3 + 1)
    out = fit_out = fc.fit_series(ds, y, 5)
    assert len(fit_out) == 35
    assert np.allclose(out.yhat.to_numpy()[:30], y.to_numpy(), rtol=1e-6)


def test_backtest_of_known_series(spark):
    start = dt.date(2024, 1, 1)
    rng = random.Random(1)
    rows = [("lin", start + dt.timedelta(days=i), 10.0 + 2.5 * i) for i in range(0, 150, 3)]
    noisy = [("noisy", start + dt.timedelta(days=i), 20 + rng.gauss(0, 3)) for i in range(200)]
    # A gap of half a year before the last day, a single earlier day, and one day in all.
    gap = [("gap", start, 4.0), ("gap", start + dt.timedelta(days=1), 4.0), ("gap", start + dt.timedelta(days=180), 10.0)]
    short = [("short", start, 1.0), ("short", start + dt.timedelta(days=40), 2.0), ("one", start, 1.0)]
    out = {r.key: r for r in fc.backtest(_series(spark, rows + noisy + gap + short), "key", 30).collect()}
    assert set(out) == {"lin", "noisy", "gap"}
    tested = [y for _, d, y in rows if d > rows[-1][1] - dt.timedelta(days=30)]
    earlier = [y for _, _, y in rows[: -len(tested)]]
    assert (out["lin"].test_days, out["lin"].actual) == (10, sum(tested))
    assert out["lin"].naive_error == np.mean([abs(y - np.mean(earlier)) for y in tested])
    assert out["lin"].forecast_error <= 0.01 * np.mean(tested)
    assert out["noisy"].coverage >= 0.6 and out["noisy"].forecast_error < 5
    assert (out["gap"].test_days, out["gap"].naive_error) == (1, 6.0)


def test_later_days_never_reach_the_forecast():
    days = pd.Series(pd.date_range("2024-01-01", periods=60))
    y = pd.Series(np.arange(60.0) % 7 + 3)
    first = fc.backtest_series(days, y, 10)
    moved = fc.backtest_series(days, y.where(days <= days.max() - pd.Timedelta(days=10), y + 1000), 10)
    assert abs(moved["forecast_error"] - first["forecast_error"]) <= 1000 and moved["forecast_error"] > 990
