"""Export refresh streams against a direct recomputation per marker."""

from __future__ import annotations

from pyspark.sql import functions as F
from keyfold.streaming import refresh


def test_several_tasks_write_the_reports_of_many_exports(spark, scratch_dir):
    markers = spark.range(700).select(F.lit("b").alias("bucket"), F.col("id").cast("string").alias("export_id"), F.lit("Item").alias("table_name"))
    refresh._write_reports(refresh._report_rows(markers, "item_count", None, []), scratch_dir, 0)
    written = spark.read.text(f"{scratch_dir}/reports_json").select("export_id", F.col("_metadata.file_name").substr(1, 10).alias("task"))
    assert written.select("export_id").distinct().count() == 700 and written.select("task").distinct().count() == 4
