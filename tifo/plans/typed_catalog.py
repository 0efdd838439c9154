"""Cleaned exports as typed tables: types are inferred from all values of a file.

The cleaner leaves most columns as text.  Here every column of every file gets
the narrowest type that all its values fit: what a column's values allow is
counted per file in one aggregation, which merges partial counts, so neither
the order of rows nor their number per task matters.
"""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.functions.text import READER_NULL_TOKENS
from tifo.operators.cleaning import DATE_COLUMNS, NUMBER_PATTERN
from tifo.operators.nested import parse_hashtags
from tifo.plans import exports
from tifo.plans.catalog import csv_ready
from tifo.session import shared_dir
from tifo.sources import store
from tifo.sources.tables import read_table

PATHS_SCHEMA = "file_name string, path string, schema string"
TYPES_SCHEMA = "file_name string, column_name string, column_type string, rows bigint, filled bigint"

# An ISO date or date-time; the time zone stands in the last group.
_ISO = r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)\s*(Z|UTC|[+-]\d{2}(?::?\d{2})?)?$"


def iso_wall_clock(text: Column) -> Column:
    """The wall-clock time of an ISO date or date-time, its zone dropped; null for other text."""
    return F.when(text.rlike(_ISO), F.regexp_extract(text, _ISO, 1).try_cast("timestamp_ntz"))


def _whole(text: Column) -> Column:
    """The value of a number without fraction (45 and 45.0 alike) that fits 64 bits, else null."""
    exact = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _truth(text: Column) -> Column:
    return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")


_READERS = {"bigint": _whole, "double": _number, "boolean": _truth}


def _fixed_type(column: str) -> str | None:
    """The type that a column's name settles."""
    if column == "hashtags":
        return "array<string>"
    if column in DATE_COLUMNS:
        return "timestamp_ntz"
    return "string" if column == "id" or column.endswith("_id") else None


def as_text(table: DataFrame) -> DataFrame:
    """All columns as the text that a CSV file holds, with the reader's null tokens as null."""
    ready = csv_ready(table)
    texts = {c: F.col(f"`{c}`").cast("string") for c in ready.columns}
    return ready.select(*[F.when(~t.isin(*READER_NULL_TOKENS), t).alias(c) for c, t in texts.items()])


def typed_tables(cleaned: DataFrame) -> tuple[list[tuple], dict[tuple, list[str]], DataFrame]:
    """Types the text columns of files that share their columns; `_file` names a row's file.

    Returns rows of (file, column, type, rows, filled), the files by the types
    of their columns, and the table with dates and hashtags read.
    """
    columns = [c for c in cleaned.columns if c != "_file"]
    table = parse_hashtags(cleaned) if "hashtags" in columns else cleaned
    table = table.select("_file", *[(iso_wall_clock(F.col(f"`{c}`")) if _fixed_type(c) == "timestamp_ntz" else F.col(f"`{c}`")).alias(c) for c in columns])
    counts = [F.count(F.lit(1)).alias("rows")]
    for k, c in enumerate(columns):
        counts.append(F.count(f"`{c}`").alias(f"filled{k}"))
        if not _fixed_type(c):
            counts += [F.count(read(F.col(f"`{c}`"))).alias(f"{kind}{k}") for kind, read in _READERS.items()]
    found, files = [], {}
    # One row of counts per file.
    for r in table.groupBy("_file").agg(*counts).collect():
        types = []
        for k, c in enumerate(columns):
            filled = r[f"filled{k}"]
            fits = [] if _fixed_type(c) or not filled else [kind for kind in _READERS if r[f"{kind}{k}"] == filled]
            types.append(_fixed_type(c) or (fits or ["string"])[0])
            found.append((r["_file"], c, types[-1], r["rows"], filled))
        files.setdefault(tuple(types), []).append(r["_file"])
    return found, files, table


def load_typed_tables(spark: SparkSession, cleaned_dir: str, out_dir: str) -> DataFrame:
    """Writes one typed table per file that `clean_export_files` cleaned into
    `cleaned_dir`, and returns every column's type, rows and filled values.

    Files of one kind whose columns get the same types are written in one job,
    each to its own partition of `_file` in the new folder `out_dir`.  A kind that cannot be read counts as
    empty, with a warning.
    """
    out_dir, catalog = out_dir.rstrip("/"), exports.read_catalog(spark, cleaned_dir).where("status = 'ok'")
    kinds = {}
    for r in sorted(catalog.select("path", "schema", "dataset", "file_name").collect()):
        kinds.setdefault((r.path, r.schema, r.dataset), []).append(r.file_name)

    def load_kind(kind: tuple) -> tuple[list[tuple], list[tuple]]:
        (path, schema, dataset), names = kind
        empty, paths = exports.empty_cleaned(spark, schema), []
        try:
            rows, files, table = typed_tables(as_text(exports.read_cleaned(spark, path, schema)))
        except Exception as exc:  # an unreadable table does not stop the others
            warnings.warn(f"cannot read {path}: {str(exc).splitlines()[0]}", stacklevel=2)
            rows, files, table = typed_tables(as_text(empty))
        columns = [c for c in empty.columns if c != "_file"]
        for name in sorted(set(names) - {r[0] for r in rows}):  # files without rows
            types = tuple(_fixed_type(c) or "string" for c in columns)
            rows += [(name, c, t, 0, 0) for c, t in zip(columns, types, strict=True)]
            files.setdefault(types, []).append(name)
        sizes = {name: n for name, _, _, n, _ in rows}
        for types, members in files.items():
            read = {c: _READERS.get(t, lambda v: v)(F.col(f"`{c}`")).alias(c) for c, t in zip(columns, types, strict=True)}
            part = table.where(F.col("_file").isin(members)).select("_file", *read.values())
            written = exports.write_by_file(part, f"{out_dir}/{dataset}", {name: sizes.get(name, 0) for name in members})
            paths += [(name, written, part.schema.json()) for name in members]
        return rows, paths

    # Kinds are independent, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=exports.KIND_THREADS) as pool:
        loaded = list(pool.map(load_kind, kinds.items()))
    found, paths = ([row for kind in loaded for row in kind[k]] for k in (0, 1))
    spark.createDataFrame(paths, PATHS_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/_catalog")
    return spark.createDataFrame(found, TYPES_SCHEMA)


def typed_table(spark: SparkSession, out_dir: str, file_name: str) -> DataFrame:
    """The typed table of one export file written by `load_typed_tables`."""
    paths = spark.read.schema(PATHS_SCHEMA).parquet(f"{out_dir.rstrip('/')}/_catalog")
    row = paths.where(F.col("file_name") == file_name).first()
    return exports.read_cleaned(spark, row.path, row.schema).where(F.col("_file") == file_name).drop("_file")


def load_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the raw exports, loads them back as typed tables and reports every column's type and filled values."""
    base = out_dir or shared_dir(spark, "tables", "load_catalog", store.new_part_name("run-"))
    exports.clean_exports(spark, data_dir, f"{base}/cleaned")
    return load_typed_tables(spark, f"{base}/cleaned", f"{base}/typed")
