"""Types of cleaned exports against cases worked out by hand. The export lines are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tifo.plans import exports, typed_catalog

LINES = {
    "a/headlines.csv": [
        " Date ,Post ID,Hashtags,Whole,Big,Part,Flag,Text,Nothing,Score",
        "2025-01-02,1,\"['x', 'Y']\",45,9223372036854775807,1,true,1,,1",
        "2025-01-02T03:04:05+02:00,2,\"[\"\"z\"\"]\",45.0,1,1.5,FALSE,x,nan,2.5",
        "2025-01-02 03:04,3,junk,-0,2,1e3,True,2025-01-01,NA,",
        "02-01-2025,4,[],1e2,,-.5,,true,N/A,3",
        "2025,5,,,3,,,,,4",
    ],
    "b/headlines.csv": [" Date ,Post ID,Hashtags,Whole,Big,Part,Flag,Text,Nothing,Score", ",x,,x,9223372036854775808,,yes,,,"],
    "c/headlines.csv": ["Date,Goals"],
}


def test_types_of_every_column(spark):
    rows = [(name, k, line) for name, lines in LINES.items() for k, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    base = tempfile.mkdtemp(prefix="tifo-typed-")
    exports.clean_export_files(spark, lines.orderBy(F.rand(3)), f"{base}/cleaned")
    got = {(r.file_name[0], r.column_name): (r.column_type, r.rows, r.filled) for r in typed_catalog.load_typed_tables(spark, f"{base}/cleaned", f"{base}/typed").collect()}
    assert got == {
        ("a", "date"): ("timestamp_ntz", 5, 3),
        ("a", "post_id"): ("string", 5, 5),
        ("a", "hashtags"): ("array<string>", 5, 3),
        ("a", "whole"): ("bigint", 5, 4),
        ("a", "big"): ("bigint", 5, 4),
        ("a", "part"): ("double", 5, 4),
        ("a", "flag"): ("boolean", 5, 3),
        ("a", "text"): ("string", 5, 4),
        ("a", "nothing"): ("string", 5, 0),
        ("a", "score"): ("double", 5, 4),
        ("b", "date"): ("timestamp_ntz", 1, 0),
        ("b", "post_id"): ("string", 1, 1),
        ("b", "hashtags"): ("array<string>", 1, 0),
        ("b", "whole"): ("string", 1, 1),
        ("b", "big"): ("double", 1, 1),
        ("b", "part"): ("string", 1, 0),
        ("b", "flag"): ("string", 1, 1),
        ("b", "text"): ("string", 1, 0),
        ("b", "nothing"): ("string", 1, 0),
        ("b", "score"): ("string", 1, 0),
        ("c", "date"): ("timestamp_ntz", 0, 0),
        ("c", "goals"): ("string", 0, 0),
    }
    second = typed_catalog.typed_table(spark, f"{base}/typed", "a/headlines.csv").where("post_id = '2'").first()
    assert (second.date, second.hashtags, second.whole, second.flag, second.part) == (dt.datetime(2025, 1, 2, 3, 4, 5), ["z"], 45, False, 1.5)
    assert typed_catalog.typed_table(spark, f"{base}/typed", "c/headlines.csv").dtypes == [("date", "timestamp_ntz"), ("goals", "string")]


def test_unreadable_table_counts_as_empty(spark):
    rows = [("a/players_export.csv", 0, "Name,Goals"), ("a/players_export.csv", 1, "Jan,3")]
    base = tempfile.mkdtemp(prefix="tifo-typed-")
    exports.clean_export_files(spark, spark.createDataFrame(rows, "file_name string, line_no long, line string"), base)
    [path] = [r.path for r in exports.read_catalog(spark, base).collect()]
    for folder, _, names in os.walk(path.removeprefix("file:")):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as f:
                    f.write(b"broken")
    with pytest.warns(UserWarning, match="cannot read"):
        out = typed_catalog.load_typed_tables(spark, base, f"{base}/typed").collect()
    assert sorted((r.column_name, r.rows, r.filled) for r in out) == [("goals", 0, 0), ("name", 0, 0)]


def test_tables_have_one_part_per_file(spark):
    """However many tasks share the rows, so that many exports don't make a part for each task and file."""
    rows = [(f"{k}/players_export.csv", n, f"Player {n},{n}" if n else "Name,Goals") for k in range(6) for n in range(40)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    base, coalesce = tempfile.mkdtemp(prefix="tifo-typed-"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        exports.clean_export_files(spark, lines, f"{base}/cleaned")
        typed_catalog.load_typed_tables(spark, f"{base}/cleaned", f"{base}/typed")
    finally:
        spark.conf.unset(coalesce)
    parts = [len([n for n in names if n.endswith(".parquet")]) for folder, _, names in os.walk(base) if os.path.basename(folder).startswith("_file=")]
    assert parts == [1] * 12
