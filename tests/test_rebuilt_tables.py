"""Tables rebuilt from incremental exports, and the change table, against plain Python versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from keyfold.plans import operator_jobs


def test_change_table_holds_a_record_once_when_its_marker_comes_late(spark, sf0001, scratch_dir):
    objects, lines = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("export_objects", "export_lines"))
    is_marker = F.col("key").endswith("manifest-files.json")
    lines.write.parquet(f"{scratch_dir}/export_lines.parquet")
    objects.where(~is_marker).write.parquet(f"{scratch_dir}/export_objects.parquet")
    early = operator_jobs.ensure_change_table(spark, scratch_dir)
    assert early.where("export_id is not null").count() == 0
    count = early.count()
    objects.where(is_marker).write.mode("append").parquet(f"{scratch_dir}/export_objects.parquet")
    late = operator_jobs.ensure_change_table(spark, scratch_dir)
    assert late.where("export_id is not null").count() > 0
    assert late.count() == count == late.select("bucket", "key", "line_no").distinct().count()
