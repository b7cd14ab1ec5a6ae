"""Intermediate tables, size-checked broadcasts and fixed-size filters shared by the operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from keyfold.session import work_path

#: Most rows of a few numbers each that a join sends to every executor; larger tables are shuffled.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame) -> DataFrame:
    """The same rows as a table in the shared checkpoint folder: later steps read it instead of computing it again, also after executors are lost."""
    spark = df.sparkSession
    path = work_path(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if it is counted to have at most ``rows`` rows; Spark shuffles it otherwise."""
    return F.broadcast(table) if table.count() <= rows else table


def text_key(text: str = "text") -> F.Column:
    """A hash that, beside the id, tells documents apart whose ids repeat."""
    return F.xxhash64(F.col(text))


def bit_filter(table: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bit for each value of a long column, by its lowest ``bits`` bits.

    It has a fixed size of 2^bits bits however many rows the table has: values
    that are in the table always pass, few others do while the table is small.
    """
    value = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        table.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(value, 6).alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("mask"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["mask"].to_numpy()
    return out.view(np.uint64)


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit in a filter of ``bit_filter``."""
    low = values.astype(np.uint64, copy=False) & np.uint64(len(bits) * 64 - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) > 0
