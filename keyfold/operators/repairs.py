"""Repairing a table from its change log: undoing a faulty job, and exporting what no export covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.dates import day_of, midnight_of, wall_clock_literal
from keyfold.operators.history import valid_windows

_VERSION = "struct(write_ts, seq)"


def undo_changes(log: DataFrame, keys: Sequence[str], start, end) -> DataFrame:
    """What brings back the rows changed at ``start <= write_ts < end``.

    One row per key whose row differs before and after: ``earlier`` is the row it had at
    ``start``.  ``action`` is ``restore`` to put that row back, ``remove`` if there was none, or
    ``conflict`` if the key was written again since, which no undo may lose.
    """
    since = log.where(F.col("write_ts") >= wall_clock_literal(start))
    since = since.withColumn("_in", F.col("write_ts") < wall_clock_literal(end))
    per_key = since.groupBy(*keys).agg(
        F.expr(f"min_by(OldImage, {_VERSION}) FILTER (WHERE _in)").alias("earlier"),
        F.expr(f"max_by(NewImage, {_VERSION}) FILTER (WHERE _in)").alias("_left"),
        F.bool_or("_in").alias("_touched"),
        F.bool_or(~F.col("_in")).alias("_later"),
    )
    action = F.when(F.col("_later"), "conflict").when(F.col("earlier").isNull(), "remove").otherwise("restore")
    return per_key.where(F.col("_touched") & ~F.col("earlier").eqNullSafe(F.col("_left"))).select(
        *keys, action.alias("action"), "earlier"
    )


def apply_undo(table: DataFrame, undo: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table with all of ``undo`` but its conflicts applied."""
    settled = undo.where(F.col("action") != "conflict")
    kept = table.join(settled.select(*keys), list(keys), "left_anti")
    return kept.unionByName(settled.where(F.col("action") == "restore").select("earlier.*").select(*table.columns))


def export_gaps(runs: DataFrame, table_name: str) -> DataFrame:
    """The stretches between the first and the last export window that no window covers, cut at every midnight.

    Runs number a few per day, so their windows are put in order in one place.
    """
    windows = valid_windows(runs, table_name).select("window_start", "window_end").distinct()
    before = Window.orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = windows.withColumn("covered", F.max("window_end").over(before)).where(F.col("covered") < F.col("window_start"))
    days = F.explode(F.sequence(day_of("covered"), day_of("window_start"))).alias("gap_day")
    cut = gaps.select("covered", "window_start", days)
    return cut.select(
        F.greatest("covered", midnight_of("gap_day")).alias("gap_start"),
        F.least("window_start", midnight_of(F.date_add("gap_day", 1))).alias("gap_end"),
        "gap_day",
    ).where(F.col("gap_start") < F.col("gap_end"))


def missed_changes(log: DataFrame, gaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per gap and key changed in it: first old image, last new image; none if both are NULL."""
    changes = log.withColumn("gap_day", day_of("write_ts"))
    inside = changes.join(gaps, "gap_day").where("write_ts >= gap_start AND write_ts < gap_end")
    netted = inside.groupBy("gap_start", "gap_end", *keys).agg(
        F.expr(f"min_by(OldImage, {_VERSION})").alias("OldImage"), F.expr(f"max_by(NewImage, {_VERSION})").alias("NewImage")
    )
    return netted.where(F.col("OldImage").isNotNull() | F.col("NewImage").isNotNull())
