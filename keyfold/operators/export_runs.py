"""Following the export job's runs to the markers of the exports they started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.dates import day_of

RUN = ["table_name", "export_type", "run_ts"]


def marker_key() -> Column:
    """The key of the object that completes an export."""
    return F.concat("table_name", F.lit("/AWSDynamoDB/"), "export_id", F.lit("/manifest-files.json"))


def export_lag_per_run(runs: DataFrame, starts: DataFrame, objects: DataFrame) -> DataFrame:
    """Time from each run to the marker of every export it started.

    One row per run and export; a run that started none has one row without an
    export, and an export without a marker has no lag.  Only marker objects are joined, not the whole listing.
    """
    markers = objects.where(F.col("key").endswith("/manifest-files.json")).select(
        "bucket", F.col("key").alias("marker"), F.col("last_modified").cast("timestamp_ntz").alias("marker_ts")
    )
    started = starts.select(*RUN, "bucket", "export_id", marker_key().alias("marker")).distinct()
    micros = F.timestamp_diff("MICROSECOND", F.col("run_ts"), F.col("marker_ts"))
    followed = runs.select(*RUN).distinct().join(started, RUN, "left").join(markers, ["bucket", "marker"], "left")
    return followed.select(
        *RUN,
        day_of("run_ts").alias("day"),
        "bucket",
        "export_id",
        "marker_ts",
        (micros.cast("double") / 1_000_000).alias("lag_seconds"),
    )
