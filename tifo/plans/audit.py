"""Checks of the raw tables before reports run: how many rows break each, and which."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tifo.functions.text import stripped_or_null
from tifo.operators.mentions import SCORES
from tifo.plans import sqltext as sq
from tifo.plans.written import write_table
from tifo.sources.tables import read_table


def failing_rows(table: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    """Rows that break a check, with the check's name and how many copies of the row break it.

    `checks` gives each check's condition for a broken row.  Besides these, all
    but one of the rows that share a `key` break 'repeated'.  Equal rows are
    counted first, so a row copied very often costs no more than any other.
    Columns: check_name, copies and row (the row as JSON text).
    """
    columns = table.columns
    counted = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = F.row_number().over(Window.partitionBy(key).orderBy(*[c for c in columns if c != key])) == 1
    counted = counted.withColumn("_repeated", F.col("_copies") - first.cast("int"))
    broken = [F.struct(F.lit(name).alias("check_name"), F.when(rule, F.col("_copies")).otherwise(0).alias("copies")) for name, rule in checks.items()]
    broken.append(F.struct(F.lit("repeated").alias("check_name"), F.col("_repeated").alias("copies")))
    rows = counted.select(F.to_json(F.struct(*columns)).alias("row"), F.inline(F.array(*broken)))
    return rows.where("copies > 0").select("check_name", "copies", "row")


def _with_owner(table: DataFrame, key: str, owners: DataFrame) -> DataFrame:
    """Adds whether a row's key is among the owners' keys."""
    known = owners.select(key).where(F.col(key).isNotNull()).distinct().withColumn("has_owner", F.lit(True))
    return table.join(known, key, "left").withColumn("has_owner", F.coalesce("has_owner", F.lit(False)))


def data_quality(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rows checked and failed per raw table and check; the failing rows are written for repair.

    Mentions need a date and a topic ('required'), scores from 0 to 100
    ('score') and an arrival after their date ('arrival'); comments need their
    post and follower snapshots their profile ('orphan'); ids stand once
    ('repeated').
    """
    score = reduce(Column.__or__, [F.coalesce(F.isnan(s) | ~F.col(s).between(0, 100), F.lit(False)) for s in SCORES])
    mention = {
        "required": F.col("date").isNull() | stripped_or_null("topic").isNull(),
        "score": score,
        "arrival": F.coalesce(F.col("ingested_at") < F.col("date"), F.lit(False)),
    }
    orphan = {"orphan": ~F.col("has_owner")}
    tables = {name: read_table(spark, data_dir, name) for name in ("social_topics", "news_topics", "post_comments", "follower_snapshots")}
    checks = {
        "social_topics": (tables["social_topics"], "mention_id", mention),
        "news_topics": (tables["news_topics"], "mention_id", mention),
        "post_comments": (_with_owner(tables["post_comments"], "post_id", read_table(spark, data_dir, "post_exports")), "comment_id", orphan),
        "follower_snapshots": (_with_owner(tables["follower_snapshots"], "profile_id", read_table(spark, data_dir, "competitor_profiles")), "snapshot_id", orphan),
    }
    failing = [failing_rows(*args).select(F.lit(name).alias("table_name"), "*") for name, args in checks.items()]
    failed = write_table(reduce(DataFrame.unionByName, failing), table_dir, "data_quality").groupBy("table_name", "check_name").agg(F.sum("copies").alias("failed"))
    names = [
        t.agg(F.count(F.lit(1)).alias("checked")).select(F.lit(name).alias("table_name"), "checked", F.explode(F.array(*[F.lit(c) for c in [*checks[name][2], "repeated"]])).alias("check_name"))
        for name, t in tables.items()
    ]
    out = reduce(DataFrame.unionByName, names).join(failed, ["table_name", "check_name"], "left")
    return out.select("table_name", "check_name", "checked", F.coalesce("failed", F.lit(0)).alias("failed"))


_OUT_OF_RANGE = " OR ".join(f"coalesce(isnan({s}) OR {s} < 0 OR {s} > 100, false)" for s in SCORES)
DATA_QUALITY_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, unnest(['required', 'score', 'arrival', 'repeated']) AS check_name, count(*) AS checked, "
        f"unnest([count(*) FILTER (date IS NULL OR {sq.stripped_or_null('topic')} IS NULL), count(*) FILTER ({_OUT_OF_RANGE}), "
        f"count(*) FILTER (ingested_at < date), count(*) - count(DISTINCT mention_id)]) AS failed FROM {t}"
        for t in ("social_topics", "news_topics")
    ]
    + [
        f"SELECT '{t}', unnest(['orphan', 'repeated']), count(*), unnest([count(*) FILTER ({k} IS NULL OR {k} NOT IN (SELECT {k} FROM {o})), count(*) - count(DISTINCT {i})]) FROM {t}"
        for t, k, o, i in (("post_comments", "post_id", "post_exports", "comment_id"), ("follower_snapshots", "profile_id", "competitor_profiles", "snapshot_id"))
    ]
)
