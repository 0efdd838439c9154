"""Delimited files on disk: reading, sniffing, catalogs, writing, freshness."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tifo.operators.shape import date_parts, require_columns, top_n
from tifo.plans import players
from tifo.sources import files


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_read_delimited_pads_skips_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="tifo-files-")
    # A made-up three-column export with a short row, a long row, a quoted
    # field holding the delimiter, a doubled quote and a line break, and
    # null tokens.
    text = 'A;B;C\n4;5\n6;7;8;9\n"x;y";"say ""hi""\nthere";NA\n1;;3\n'
    path = _write(folder, "export.csv", text)
    got = [tuple(r) for r in files.read_delimited(spark, path, ";").collect()]
    want = []
    for rec in list(csv.reader(open(path, encoding="utf-8", newline=""), delimiter=";"))[1:]:
        if len(rec) > 3:
            continue
        rec = rec + [None] * (3 - len(rec))
        want.append(tuple(None if v in ("", "NA") else v for v in rec))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_sniff_files(spark):
    folder = tempfile.mkdtemp(prefix="tifo-files-")
    _write(folder, "a.csv", "x;y;z\n1;2;3\n")
    _write(folder, "b.csv", 'x,"y;z"\n1,2\n')
    _write(folder, "c.csv", "x|y\n1|2\n")
    got = {os.path.basename(r.file_name): r.delimiter for r in files.read_sniffed(spark, folder).collect()}
    assert got == {"a.csv": ";", "b.csv": ",", "c.csv": "|"}


def test_catalog_first_non_empty_write_and_freshness(spark):
    folder = tempfile.mkdtemp(prefix="tifo-files-")
    _write(folder, "google_headlines.csv", "date,title\n")
    _write(folder, "eventregistry_headlines.csv", "date,title\n2025-01-01,Win\n")
    cat = files.load_catalog(spark, folder, ".csv")
    assert set(cat) == {"google_headlines", "eventregistry_headlines"}
    chosen = files.first_non_empty(cat, ["missing", "google_headlines", "eventregistry_headlines"])
    assert chosen.count() == 1
    out = os.path.join(tempfile.mkdtemp(prefix="tifo-files-"), "out")
    df = spark.createDataFrame([(1, ["a", "b"])], "id int, tags array<string>")
    files.write_table(df, out, "csv")
    back = spark.read.option("header", True).csv(out).collect()
    assert back[0].tags == '["a","b"]'
    label = files.files_freshness(spark, folder).first().label
    assert label.startswith("Last updated: ") and len(label) == len("Last updated: 2025-01-01 00:00")
    assert files.files_freshness(spark, os.path.join(folder, "nope")).first().label == "No data folder"
    empty = tempfile.mkdtemp(prefix="tifo-files-")
    assert files.files_freshness(spark, empty).first().label == "No data files found"


def test_shape_helpers(spark, sf001):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0), (4, 7.0)], "id int, v double")
    assert [r.id for r in top_n(df, "v", 2, ["id"], place="place").orderBy("place").collect()] == [3, 4]
    with pytest.raises(ValueError):
        require_columns(df, ["id", "w"])
    assert require_columns(df, ["v"]).count() == 3
    t = spark.createDataFrame([(dt.datetime(2024, 2, 5, 13, 0),)], "ts timestamp_ntz")
    r = date_parts(t, "ts").first()
    assert (r.ts_weekday, r.ts_hour, r.ts_month_end) == ("Monday", 13, dt.date(2024, 2, 29))
    long = players.compare_players_long(spark, sf001)
    assert set(long.columns) == {"player_id", "name", "variable", "value"}
    assert long.count() == 2 * players.compare_players(spark, sf001).count()
    assert long.where(F.col("variable").isin("goals", "assists")).count() == long.count()


def test_trend_reports(spark, sf001):
    from tifo.plans import trends

    form = trends.season_form(spark, sf001).collect()
    assert form and all(1 <= r.form_matches <= 5 and 0 <= r.form_points <= 15 for r in form)
    trend = trends.platform_sentiment_trend(spark, sf001).collect()
    assert all(r.week_start.weekday() == 0 for r in trend)
    shares = trends.competitor_share_of_voice(spark, sf001).toPandas()
    assert (shares.groupby("platform")["share"].sum().round(9) == 1.0).all()
