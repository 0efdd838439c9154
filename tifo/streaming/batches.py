"""Exactly-once micro-batch output to shared folders.

Streaming jobs here write from `foreachBatch`.  A micro-batch may run again
after a failure (its output committed, its checkpoint not yet), so every
write is named by the batch id: a part `load-<batch>-<random>` committed by
Spark's commit protocol (`_SUCCESS`).  Before writing batch b, a job checks
for a committed part of b and, finding one, writes nothing.  Re-running a
batch therefore changes nothing, and a part left half-written by a stopped
attempt is never read.  Tables read whole are compacted into snapshots as
parts pile up (see `sources.store.compact`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tifo.sources import store


def _batch_of(path: str) -> int:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return int(name.split("-")[1])


class BatchStore:
    """A folder of committed per-batch parts with a fixed schema."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.schema = schema

    def _parts(self) -> list[str]:
        return store.committed_parts(self.spark, self.table_dir, "load-")

    def part(self, batch_id: int) -> str | None:
        """The committed part of a batch, if any."""
        for p in self._parts():
            if _batch_of(p) == batch_id:
                return p
        return None

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = None
        for p in parts:
            df = self.spark.read.schema(self.schema).option("basePath", p).parquet(p)
            out = df if out is None else out.unionByName(df)
        return out

    def read_all(self) -> DataFrame:
        """Every committed row: the newest snapshot plus later parts."""
        return store.read_parts(self.spark, self.table_dir, self.schema)

    def latest(self) -> DataFrame | None:
        parts = self._parts()
        return self._read(parts[-1:]) if parts else None

    def write(self, batch_id: int, df: DataFrame, partition_by: str | None = None, compact: bool = True) -> str:
        """Commit a batch's part unless one is already committed; then, for
        tables read whole, compact once enough parts have piled up."""
        existing = self.part(batch_id)
        if existing:
            return existing
        path = f"{self.table_dir}/load-{batch_id:015d}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        if compact:
            store.compact(self.spark, self.table_dir, self.schema, partition_by)
        return path
