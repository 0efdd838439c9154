"""Delimited files on a shared file system: reading, sniffing, catalogs,
writing and freshness.

These readers work on export files as they land (CSV with a header), next to
the Parquet tables the reports read.  All of them are Spark reads over whole
folders, so many files are read in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.text import READER_NULL_TOKENS
from tifo.operators.delimited import CANDIDATE_DELIMITERS, count_outside_quotes
from tifo.plans.catalog import csv_ready
from tifo.sources.store import filesystem

OVERFLOW = "_overflow"


def read_delimited(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """A delimited file with a header, every field as text.

    Double-quoted fields may hold the delimiter, doubled quotes and line
    breaks (`multi_line`; a file read that way is not split across tasks, so
    leave it off for large files without embedded line breaks).  Rows with
    more fields than the header are skipped, shorter rows are padded with
    nulls, and the reader's null tokens become null.
    """
    opts = {"header": True, "sep": sep, "quote": '"', "escape": '"', "multiLine": multi_line}
    header = spark.read.options(**opts).csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header) + f", `{OVERFLOW}` string"
    df = spark.read.options(**opts, mode="PERMISSIVE", enforceSchema=True, nullValue="\u0000").schema(schema).csv(path)
    df = df.where(F.col(OVERFLOW).isNull()).drop(OVERFLOW)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*READER_NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in header])


def read_sniffed(spark: SparkSession, paths: list[str] | str, candidates=CANDIDATE_DELIMITERS) -> DataFrame:
    """Each file's delimiter, found from its first line: the candidate most
    frequent outside quotes, ties to the earlier one, ',' if none occurs.
    One text scan of all files; the first line of each is picked by its
    position in the file."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    # Lines of a file's first block keep their order inside the block's
    # task, so the smallest position there is the first line.
    first = lines.where(F.col("_start") == 0).groupBy("file_name").agg(F.min_by("value", "_pos").alias("line"))
    counts = [count_outside_quotes(F.col("line"), d) for d in candidates]
    best, best_n = F.lit(candidates[0]), counts[0]
    for d, c in zip(candidates[1:], counts[1:]):
        best = F.when(c > best_n, F.lit(d)).otherwise(best)
        best_n = F.greatest(best_n, c)
    return first.select("file_name", best.alias("delimiter"))


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Files of a folder whose names end in `suffix` (no recursion)."""
    fs, root = filesystem(spark, folder)
    if not fs.exists(root):
        return []
    return sorted(
        s.getPath().toString() for s in fs.listStatus(root) if s.getPath().getName().endswith(suffix)
    )


def load_catalog(spark: SparkSession, folder: str, suffix: str = ".parquet", sep: str = ",") -> dict[str, DataFrame]:
    """Tables of a folder by file stem: Parquet datasets, or CSV files read
    as text with `read_delimited`.  A file that cannot be read is left out
    with a warning instead of stopping the others."""
    out = {}
    for path in list_files(spark, folder, suffix):
        stem = os.path.basename(path)[: -len(suffix)]
        try:
            out[stem] = spark.read.parquet(path) if suffix == ".parquet" else read_delimited(spark, path, sep)
        except Exception as exc:  # an unreadable file does not stop the catalog
            print(f"warning: cannot read {path}: {str(exc).splitlines()[0]}")
    return out


def first_non_empty(tables: dict[str, DataFrame], keys: list[str]) -> DataFrame | None:
    """The first listed table that exists and has rows."""
    for k in keys:
        df = tables.get(k)
        if df is not None and not df.isEmpty():
            return df
    return None


def write_table(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a table as UTF-8 CSV files with a header (nested values as JSON
    text) or as Parquet, into a new folder `path` (which must not exist)."""
    if fmt == "csv":
        csv_ready(df).write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def files_freshness(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """A one-row label of how recent a folder's files are: 'Last updated:
    YYYY-MM-DD HH:MM' from the newest modification time, 'No data folder'
    or 'No data files found'."""
    fs, root = filesystem(spark, folder)
    if not fs.exists(root):
        return spark.createDataFrame([("No data folder",)], "label string")
    if not list_files(spark, folder, glob.lstrip("*")):
        return spark.createDataFrame([("No data files found",)], "label string")
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("modificationTime")
    newest = files.agg(F.max("modificationTime").alias("t"))
    return newest.select(F.concat(F.lit("Last updated: "), F.date_format("t", "yyyy-MM-dd HH:mm")).alias("label"))
