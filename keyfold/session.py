"""Session settings and shared storage locations.

Jobs that cut lineage or keep versions write under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; the jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "keyfold", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for.

    AQE re-plans joins at runtime from measured sizes (a side is broadcast only
    when it is measured to be small) and splits skewed partitions of hot keys.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
        )
    return value


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of a job."""
    root = checkpoint_dir(spark)
    return os.path.join(root, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a fresh folder of the shared work space: what reads them later doesn't compute them again."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
