"""Session settings and shared storage locations.

Jobs read the checkpoint folder and the output folder from the session's
settings; on a cluster they point at shared storage. ``local_session`` is for
laptops and tests only.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "defectlens.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "defectlens") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Aggregates over wide string keys are CPU-heavy per byte; smaller
        # coalesced partitions keep every local core busy on small inputs.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder. When neither is set,
    a folder inside the session's warehouse (``spark.sql.warehouse.dir``, the
    shared table storage of a cluster) is taken and set on the session, so
    ``DataFrame.checkpoint()`` and streaming checkpoints land in shared storage.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return ensure_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/_defectlens_checkpoints")


def output_dir(spark: SparkSession) -> str:
    """Folder for result tables: ``defectlens.output.dir``, else a folder beside the checkpoints."""
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "defectlens-tables")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set the checkpoint folder to ``fallback`` only when the session has none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
