"""Reading the stored tables.

Tables are Parquet, one per name under a folder.  Reads are lazy: Catalyst
prunes nested fields and pushes the entity-kind filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
