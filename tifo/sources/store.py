"""Versioned Parquet tables on a shared file system.

A table is a folder of immutable parts.  Writers never change a part in
place: each write goes to a new part folder, and Spark's commit protocol
marks a finished part with `_SUCCESS`.  Readers only see committed parts, so
a write that stops halfway leaves the table as it was.

* Snapshot tables (the match table) hold one part per version; the newest
  committed version is the table.
* Append tables (the cleaned mention table) hold one part per load; the
  table is the union of the committed loads.

Folder listing goes through the Hadoop FileSystem of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def filesystem(spark: SparkSession, path: str):
    """The session's Hadoop FileSystem for `path`, and the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_parts(spark: SparkSession, table_dir: str, prefix: str) -> list[str]:
    """Sub-folders of `table_dir` named with `prefix` that hold Spark's
    `_SUCCESS` commit marker, in name order."""
    fs, root = filesystem(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    parts = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                parts.append(status.getPath().toString())
    return sorted(parts)


def new_part_name(prefix: str) -> str:
    """A new part folder name: `prefix`, the time in milliseconds, a random tail."""
    # Time first, so names sort in write order; a random tail keeps two
    # writers of the same millisecond apart.
    return f"{prefix}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame, table_dir: str, partition_by: str | None = None, fmt: str = "parquet", **options
) -> str:
    """Write `df` as the table's next version; returns the version's path.

    The previous version stays readable until this write has committed, and
    is never deleted: the newest committed version replaces it for readers.
    """
    path = f"{table_dir.rstrip('/')}/{new_part_name('version-')}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    parts = committed_parts(spark, table_dir, "version-")
    return parts[-1] if parts else None


def read_current(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version of a snapshot table, or None."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def append_part(df: DataFrame, table_dir: str) -> str:
    """Add one committed load to an append table; returns its path."""
    path = f"{table_dir.rstrip('/')}/{new_part_name('load-')}"
    df.write.mode("errorifexists").parquet(path)
    return path


# Loads after which an append table's readers get a compacted snapshot.
COMPACT_EVERY = 64


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _cover_list(snapshot: str) -> str:
    """Where the names of the loads that a snapshot covers are written."""
    folder, _, name = snapshot.rstrip("/").rpartition("/")
    return f"{folder}/covers-{name}"


def _covered(spark: SparkSession, snapshot: str) -> set[str]:
    return {r.load for r in spark.read.schema("load string").parquet(_cover_list(snapshot)).collect()}


def _current_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """The newest committed snapshot (if any) and every committed load it
    does not cover, however late it was committed."""
    loads = committed_parts(spark, table_dir, "load-")
    snaps = committed_parts(spark, table_dir, "snapshot-")
    if not snaps:
        return loads
    covered = _covered(spark, snaps[-1])
    return [snaps[-1], *[p for p in loads if _name(p) not in covered]]


def read_parts(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """An append table: its newest compacted snapshot plus the committed
    loads after it (empty if none)."""
    parts = _current_parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], schema)
    # Each part is its own root (it may be partitioned inside), so the parts
    # are read one by one and unioned.
    out = None
    for p in parts:
        part = spark.read.schema(schema).option("basePath", p).parquet(p)
        out = part if out is None else out.unionByName(part)
    return out


def compact(
    spark: SparkSession, table_dir: str, schema: str, partition_by: str | None = None, every: int = COMPACT_EVERY
) -> str | None:
    """Write the table's current rows as one snapshot once `every` loads have
    piled up since the last one, so that readers union few parts.  Loads are
    kept (nothing is deleted); the names of the loads it covers are written
    beside it first, and it only counts once committed.  Returns the snapshot's path, if
    written."""
    parts = _current_parts(spark, table_dir)
    pending = [p for p in parts if _name(p).startswith("load-")]
    if len(pending) < every:
        return None
    df = read_parts(spark, table_dir, schema)
    path = f"{table_dir.rstrip('/')}/{new_part_name('snapshot-')}"
    covered = {_name(p) for p in pending}
    if len(parts) > len(pending):
        covered |= _covered(spark, parts[0])
    spark.createDataFrame([(name,) for name in sorted(covered)], "load string").coalesce(1).write.parquet(_cover_list(path))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path
