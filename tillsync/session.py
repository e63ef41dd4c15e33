"""Spark session settings and the shared state folder.

Jobs that write run state (outbox, attempt log, cursors, quarantine, stream
checkpoints) keep it under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Only when that setting is missing on a local master
(tests, laptops) does :func:`state_root` create a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock for ISO dates and day/month
# buckets, adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast conversion).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tillsync", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and run state.

    Uses the cluster's ``spark.checkpoint.dir``. A local master without that
    setting gets a fresh private folder, registered as the checkpoint folder
    so that ``DataFrame.checkpoint`` works as well.
    """
    existing = _configured_checkpoint_dir(spark)
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    folder = tempfile.mkdtemp(prefix="tillsync-state-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the state root for one invocation."""
    return f"{state_root(spark)}/{kind}/{uuid.uuid4().hex}"
