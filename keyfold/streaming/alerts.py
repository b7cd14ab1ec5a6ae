"""Alerts for exports that don't finish in time for the day's reports.

Export starts and bucket objects are read as one stream.  Each micro-batch stores what it
brought in folders named by its id and raises the alerts that have become due; a replayed batch
rewrites its own folders, so an alert is raised once, also across restarts.

Watermarks would drop a marker that is listed late, and then the alert would be wrong for good.
Here an alert whose marker turns out to have been in time is withdrawn when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.dates import midnight_of
from keyfold.operators.export_runs import marker_key

START = ["bucket", "export_id", "table_name", "export_type", "run_ts"]
_STARTS = "bucket string, export_id string, table_name string, export_type string, run_ts timestamp_ntz"
_SCHEMAS = {
    "starts": _STARTS,
    "markers": "bucket string, key string, last_modified timestamp_ntz",
    "clocks": "clock timestamp_ntz",
    "alerts": f"{_STARTS}, deadline timestamp_ntz",
}


def watch_exports(starts: DataFrame, objects: DataFrame, root: str) -> None:
    """Read both streams to the end of their input and store alerts under ``root``."""
    spark = starts.sparkSession
    begun = starts.select(*START, F.lit(None).cast("string").alias("key"), F.col("run_ts").alias("clock"))
    listed = objects.select(
        "bucket",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(START[1:], ["string"] * 3 + ["timestamp_ntz"])],
        "key",
        F.col("last_modified").cast("timestamp_ntz").alias("clock"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        marker = F.col("key").endswith("/manifest-files.json")
        brought = {
            "starts": batch.where(F.col("key").isNull()).select(*START),
            "markers": batch.where(marker).select("bucket", "key", F.col("clock").alias("last_modified")),
            "clocks": batch.agg(F.max("clock").alias("clock")),
        }
        for name, rows in brought.items():
            rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        batch.unpersist()
        now = _stored(spark, root, "clocks").agg(F.max("clock").alias("now"))
        due = unfinished(_stored(spark, root, "starts"), _stored(spark, root, "markers"))
        due = due.join(F.broadcast(now), F.col("deadline") <= F.col("now")).drop("now")
        if batch_id:
            # The first batch has none before it; later ones leave out what an earlier one raised.
            due = due.join(_stored(spark, root, "alerts").where(F.col("batch") < batch_id), START[:3], "left_anti")
        due.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")

    begun.unionByName(listed).writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(handle).trigger(
        availableNow=True
    ).start().awaitTermination()


def unfinished(starts: DataFrame, markers: DataFrame) -> DataFrame:
    """Started exports without a marker written before the day of their run ended, with that deadline."""
    deadline = midnight_of(F.date_add(F.col("run_ts").cast("date"), 1))
    begun = starts.select(*START).distinct().withColumn("deadline", deadline).withColumn("key", marker_key())
    done = markers.select("bucket", "key", "last_modified").withColumnRenamed("bucket", "_bucket").withColumnRenamed("key", "_key")
    in_time = (F.col("bucket") == F.col("_bucket")) & (F.col("key") == F.col("_key")) & (F.col("last_modified") < F.col("deadline"))
    return begun.join(done, in_time, "left_anti").drop("key")


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far, without those whose marker was in time after all."""
    alerts = _stored(spark, root, "alerts").drop("batch")
    return unfinished(alerts, _stored(spark, root, "markers"))


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(f"{_SCHEMAS[name]}, batch int").parquet(f"{root}/{name}")
