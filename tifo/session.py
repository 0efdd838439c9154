"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock timestamps are read and written in
# UTC, and adaptive execution re-plans joins, skew and partition counts.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python workers fit many small models side by side; one BLAS thread
    # each keeps them from oversubscribing the executor's cores.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "tifo", **conf) -> SparkSession:
    """Create or get a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint location: spark.checkpoint.dir, else
    the checkpoint folder the SparkContext was given.

    A single-machine session (master local) with neither gets a new folder
    of its own: there the local disk is shared by its only executor.  On a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tifo-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Jobs that cut lineage or keep state write there, so any executor can read
    it back after another one is lost.
    """
    return os.path.join(checkpoint_base(spark).rstrip("/"), "tifo", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under spark.checkpoint.dir.

    The folder is the cluster's shared checkpoint location, read from the
    session; the SparkContext is pointed at it when it has no folder yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_base(spark))
    return sc.getCheckpointDir()
