"""Session settings and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# re-plans joins from runtime sizes (broadcasts only sides measured small),
# coalesces tiny shuffle partitions and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of tables the jobs materialise are removed once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cellwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder on their own, so callers (tests, local runs) must set
    it explicitly when it is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and staged tables")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def written(table, purpose: str, path: str | None = None):
    """The table, written to the new folder ``path``, by default one under the
    shared checkpoint folder, and read back from there."""
    path = path or scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's RDD checkpoint folder at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df):
    """Persist ``df`` and cut its logical plan where a shared checkpoint folder
    is configured (reliable checkpoint: survives executor loss); otherwise
    keep it persisted with its lineage."""
    spark = df.sparkSession
    try:
        ensure_checkpoint_dir(spark)
    except RuntimeError:
        from pyspark.storagelevel import StorageLevel
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)
