"""Data-quality and freshness reports, and CSV report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tifo.plans import engagement, index, matches, sentiment
from tifo.session import shared_dir
from tifo.sources import store
from tifo.sources.tables import SCHEMAS, TABLES, read_table

# Timed feeds and the column that holds each row's arrival time.
FEEDS = (("social_topics", "ingested_at"), ("news_topics", "ingested_at"), ("match_pages", "fetched_at"))


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and missing values per column of one table, in one scan.

    A value is missing when null, or NaN in a floating column; lists and
    structs only when null themselves.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, (c, t) in enumerate(df.dtypes):
        v = F.col(f"`{c}`")
        missing = v.isNull() | F.isnan(v) if t in ("double", "float") else v.isNull()
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
        names.append(c)
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _n{i}" for i, c in enumerate(names))
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(names)}, {pairs}) AS (column_name, nulls)",
        "_rows AS rows",
    ).select("table_name", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values per column of every export table, as read."""
    out = None
    for name in TABLES:
        part = profile_nulls(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest arrival time of each timed feed with a display label."""
    out = None
    for feed, col in FEEDS:
        part = read_table(spark, data_dir, feed).agg(F.max(col).cast("timestamp_ntz").alias("last_updated"))
        part = part.select(F.lit(feed).alias("feed"), "last_updated")
        out = part if out is None else out.unionByName(part)
    label = F.when(
        F.col("last_updated").isNotNull(),
        F.concat(F.lit("Last updated: "), F.date_format("last_updated", "yyyy-MM-dd HH:mm")),
    ).otherwise(F.lit("No data files found"))
    return out.withColumn("label", label)


def csv_ready(df: DataFrame) -> DataFrame:
    """Lists, maps and structs as JSON text, so that the CSV writer takes them."""
    cols = []
    for c, t in df.dtypes:
        nested = t.startswith(("array", "struct", "map"))
        cols.append(F.to_json(F.col(f"`{c}`")).alias(c) if nested else F.col(f"`{c}`"))
    return df.select(*cols)


def write_csv_report(df: DataFrame, report_dir: str) -> tuple[str, int, int]:
    """Write a report as UTF-8 CSV files with a header line, no row index and
    nulls as empty fields, as a new version of the report folder; a rerun
    replaces the report whole (readers take the newest committed version).
    Returns the version's path and the number of data rows written (counted
    while writing) and of columns."""
    obs = Observation()
    ready = csv_ready(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    path = store.write_version(ready, report_dir, fmt="csv", header=True, encoding="UTF-8", emptyValue='""')
    return path, int(obs.get["rows"]), len(df.columns)


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the index and report tables as CSV downloads, one folder of CSV
    files per report, and list what was written."""
    out_dir = out_dir or shared_dir(spark, "reports", store.new_part_name("run-"))
    reports = {
        "player_index": index.player_index(spark, data_dir),
        "negative_alerts": sentiment.negative_alerts(spark, data_dir),
        "sponsorship_report": engagement.sponsorship_report(spark, data_dir),
        "reputation_report": engagement.reputation_report(spark, data_dir),
        "matches": matches.latest_matches(read_table(spark, data_dir, "match_pages")).select(
            "day", "date", "time", "match", "competition_type", "result", "match_status"
        ),
    }
    written = []
    for name, df in reports.items():
        _, rows, cols = write_csv_report(df, f"{out_dir.rstrip('/')}/{name}")
        written.append((name, rows, cols))
    return spark.createDataFrame(written, "report string, rows bigint, columns int")


# Feed freshness, stated in SQL.
DATA_FRESHNESS_SQL = """
WITH f AS (
  SELECT 'social_topics' AS feed, max(ingested_at) AS last_updated FROM social_topics
  UNION ALL SELECT 'news_topics', max(ingested_at) FROM news_topics
  UNION ALL SELECT 'match_pages', max(fetched_at) FROM match_pages
)
SELECT feed, last_updated,
       CASE WHEN last_updated IS NULL THEN 'No data files found'
            ELSE 'Last updated: ' || strftime(last_updated, '%Y-%m-%d %H:%M') END AS label
FROM f
"""


def _null_profile_sql() -> str:
    parts = []
    for name, ddl in SCHEMAS.items():
        for col_def in ddl.split(", "):
            col, typ = col_def.split(" ", 1)
            missing = f"{col} IS NULL OR isnan({col})" if typ in ("double", "float") else f"{col} IS NULL"
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {missing}) AS nulls FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


# Row and missing-value counts of every column, stated in SQL.
NULL_PROFILE_SQL = _null_profile_sql()
