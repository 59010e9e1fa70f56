"""Spark session helpers.

All jobs compute instants independently of the session time zone, but the session is
pinned to UTC so that displayed timestamps and date casts read the way feeds mean them.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "threatlake",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  checkpoint: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns joins with a
    small runtime side into broadcast joins and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local runs and tests).
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint:
        # Shared folder for checkpoints and written intermediate tables; on a cluster the
        # deployment sets it, so only local runs and tests pass one here.
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  When it is unset (local runs
    and tests) a fresh folder is created and registered for this session only.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    # Unset: a local run.  The static setting cannot change at runtime, so register a
    # fresh folder with the context for this session only.
    path = tempfile.mkdtemp(prefix="threatlake-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(path)
    return path


# Version of the stored layout under the default store; bump it when stored tables change
# shape so a new layout never reads folders written by an older one.
STORE_LAYOUT = "v4"


def default_store(spark: SparkSession, root: str, name: str) -> str:
    """A stable folder for one job and one landing root under the shared checkpoint folder."""
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/threatlake/{STORE_LAYOUT}/{name}/{digest}"
