"""Raw CSV exports: reading, dialect sniffing and cleaning."""

from __future__ import annotations

import json
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tifo.operators import cleaning
from tifo.operators import competitors as comp
from tifo.operators import delimited as dl
from tifo.operators import nested as nst
from tifo.session import shared_dir
from tifo.sources import store
from tifo.sources.tables import read_table


def parse_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every raw export file as text fields, one row per data
    record a delimited-file reader keeps."""
    rows = dl.parse_rows(read_table(spark, data_dir, "export_lines"))
    return rows.where("fits").select("file_name", "record_no", "header", "fields")


def sniff_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's delimiter, header width and number of data lines."""
    return dl.sniff(read_table(spark, data_dir, "export_lines"))


STATUS_COLUMNS = ("file_name", "dataset", "rows", "columns", "status")
# One row per cleaned file: its status, and where its rows lie and their schema.
CATALOG_SCHEMA = "file_name string, dataset string, rows bigint, columns int, status string, path string, schema string"
# Export kinds cleaned at the same time.
KIND_THREADS = 4
# Rows of one file that a task writes, about.
SHARE_ROWS = 1 << 20
# Files that a task writes at most, about.
FILES_PER_TASK = 200


def _file_key(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9._-]", "_", name)


def _dataset(name: str) -> str:
    return re.sub(r"\.csv$", "", name.rsplit("/", 1)[-1])


def _cleaned_parts(records: DataFrame, files: list[str], header: list[str], dataset: str) -> list[tuple]:
    """The cleaned tables of export files of one kind (sharing `header`),
    with the source file in column `_file`, as (files, DataFrame) parts.

    Files whose numeric columns get the same types share one part; each
    part is written in one job, partitioned by file.
    """
    raw = records.select(
        F.col("file_name").alias("_file"), *[F.get("fields", i).alias(f"_c{i}") for i in range(len(header))]
    )
    table = cleaning.clean_table(raw, keep=["_file"], names=header)
    if dataset == "competitor_followers":
        return [(files, comp.merge_followers(table, by=["_file"]))]
    if dataset == "twitter_competitor_profiles":
        return [(files, nst.flatten_twitter_posts(table.withColumnRenamed("id", "profile_id"), carry=["_file"]))]
    ordered = ["_file", *sorted(c for c in table.columns if c != "_file")]
    decided = cleaning.numeric_decisions(table, "_file")
    if not decided:
        return [(files, table.select(*ordered))]
    groups = {}
    for f, kinds in decided["groups"].items():
        groups.setdefault(kinds, []).append(f)
    parts = [
        (fs, cleaning.apply_numeric(table.where(F.col("_file").isin(fs)), decided["columns"], kinds).select(*ordered))
        for kinds, fs in groups.items()
    ]
    # Files without records still get a (empty) table and a status.
    empty = [f for f in files if f not in decided["groups"]]
    if empty:
        if parts:
            parts[0] = (parts[0][0] + empty, parts[0][1])
        else:
            parts = [(empty, table.select(*ordered))]
    return parts


def write_by_file(table: DataFrame, table_dir: str, rows: dict[str, int]) -> str:
    """Writes the next version of a table with one folder per `_file`; returns its path.

    `rows` is about how many rows each file has.  Creating a file takes much
    longer than writing a short one, so the files are spread over all cores,
    however small they are; each is written by one task, and long ones by several.
    """
    parts = {f: n // SHARE_ROWS + 1 for f, n in rows.items()}
    share = F.lit(0).cast("bigint")
    row_hash = F.xxhash64(F.struct(*[F.col(f"`{c}`") for c in table.columns]).cast("string"))
    for k in sorted(set(parts.values()) - {1}):
        share = F.when(F.col("_file").isin([f for f, n in parts.items() if n == k]), F.pmod(row_hash, F.lit(k))).otherwise(share)
    total = sum(parts.values())
    tasks = max(min(total, 4 * table.sparkSession.sparkContext.defaultParallelism), total // FILES_PER_TASK, 1)
    return store.write_version(table.repartition(tasks, "_file", share), table_dir, partition_by="_file")


def _clean_kind(spark, parsed, files, header, dataset, out_dir, sizes) -> list[tuple]:
    """Clean and write the files of one kind, of `sizes` records: their catalog rows."""
    found = []
    for covered, part in _cleaned_parts(parsed.where(F.col("file_name").isin(files)), files, header, dataset):
        path = write_by_file(part, f"{out_dir}/{_file_key(dataset)}", {f: sizes[f] for f in covered})
        written = spark.read.schema(part.schema).parquet(path)
        counts = {r["_file"]: r["n"] for r in written.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()}
        width = len(part.columns) - 1
        found += [(f, dataset, counts.get(f, 0), width, "ok", path, part.schema.json()) for f in covered]
    return found


def read_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The files cleaned so far under `out_dir` (CATALOG_SCHEMA)."""
    path = f"{out_dir.rstrip('/')}/_catalog"
    fs, root = store.filesystem(spark, path)
    if not fs.exists(root):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def clean_export_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean every export file of `lines` into its own typed table under
    `out_dir`, and return the status of each file.

    The lines are parsed once, into records partitioned by dataset.  Files of
    one kind (same name and header) are cleaned together in one job and written
    partitioned by file, so each file's table is its own partition folder.
    Rows are added to the catalog after the tables; a rerun skips files that
    it lists, so it redoes only unfinished files.  When a kind fails, its files
    are retried one by one, so a file that fails is reported as 'failed' with 0
    rows and stops no other.
    """
    out_dir = out_dir.rstrip("/")
    parsed_dir = f"{out_dir}/_records"
    parsed = store.read_current(spark, parsed_dir)
    if parsed is None:
        dataset = F.regexp_replace(dl.base_name("file_name"), r"\.csv$", "")
        rows = dl.parse_rows(lines, headers=True).where("fits").drop("fits").withColumn("_dataset", dataset)
        store.write_version(rows, parsed_dir, partition_by="_dataset")
        parsed = store.read_current(spark, parsed_dir)
    done = read_catalog(spark, out_dir).select("file_name")
    # One row per file: the file list and headers are metadata, not data.
    left = parsed.where("record_no = -1").select("file_name", "header").join(done, "file_name", "left_anti")
    sizes = dict(parsed.groupBy("file_name").count().collect())
    kinds = {}
    for r in sorted(left.collect()):
        kinds.setdefault((_dataset(r.file_name), tuple(r.header)), []).append(r.file_name)

    def run_kind(kind):
        (dataset, header), files = kind
        records = parsed.where((F.col("_dataset") == dataset) & (F.col("record_no") >= 0))
        try:
            return _clean_kind(spark, records, files, list(header), dataset, out_dir, sizes)
        except Exception:  # retry the kind file by file to isolate the failure
            found = []
            for f in files:
                try:
                    found += _clean_kind(spark, records, [f], list(header), dataset, out_dir, sizes)
                except Exception:  # this file fails; the others go on
                    found.append((f, dataset, 0, 0, "failed", None, None))
            return found

    # Kinds are independent: their jobs are submitted side by side so that
    # small kinds do not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=KIND_THREADS) as pool:
        for found in pool.map(run_kind, kinds.items()):
            spark.createDataFrame(found, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/_catalog")
    return read_catalog(spark, out_dir).select(*STATUS_COLUMNS)


def cleaned_table(spark: SparkSession, out_dir: str, file_name: str) -> DataFrame:
    """The cleaned table of one export file written by `clean_export_files`."""
    row = read_catalog(spark, out_dir).where(F.col("file_name") == file_name).first()
    return read_cleaned(spark, row.path, row.schema).where(F.col("_file") == file_name).drop("_file")


def read_cleaned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The cleaned files of one kind, with the source file in `_file`."""
    return spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)


def empty_cleaned(spark: SparkSession, schema: str) -> DataFrame:
    """No rows, with the columns of a kind's cleaned files."""
    return spark.createDataFrame([], StructType.fromJson(json.loads(schema)))


def clean_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every raw export file into a typed table; one status row per file.

    Tables go to `out_dir`, where a run that stopped is taken up again, or to
    a new folder under the shared checkpoint location."""
    out_dir = out_dir or shared_dir(spark, "tables", "clean_exports", store.new_part_name("run-"))
    return clean_export_files(spark, read_table(spark, data_dir, "export_lines"), out_dir)


def _outside_quotes_count(ch: str) -> str:
    bare = """regexp_replace(line, '"([^"]|"")*"', '', 'g')"""
    return f"(length({bare}) - length(replace({bare}, '{ch}', '')))"


# Delimiter sniffing, stated in SQL.
SNIFF_DELIMITERS_SQL = f"""
WITH h AS (
  SELECT file_name, {_outside_quotes_count(',')} AS c1, {_outside_quotes_count(';')} AS c2,
         {_outside_quotes_count(chr(9))} AS c3, {_outside_quotes_count('|')} AS c4
  FROM export_lines WHERE line_no = 0
),
d AS (
  SELECT file_name,
    CASE WHEN c4 > greatest(c1, c2, c3) THEN '|'
         WHEN c3 > greatest(c1, c2) THEN chr(9)
         WHEN c2 > c1 THEN ';' ELSE ',' END AS delimiter,
    c1, c2, c3, c4
  FROM h
)
SELECT l.file_name, d.delimiter,
  CAST(CASE d.delimiter WHEN ',' THEN c1 WHEN ';' THEN c2 WHEN '|' THEN c4 ELSE c3 END + 1 AS INTEGER) AS header_fields,
  l.data_lines
FROM (SELECT file_name, count(*) FILTER (WHERE line_no <> 0) AS data_lines FROM export_lines GROUP BY 1) l
LEFT JOIN d USING (file_name)
"""
