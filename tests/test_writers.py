"""Optional outputs of the jobs: versioned tables, relational split, JSON folders, quarantine."""

from __future__ import annotations

import json
import os

from keyfold.plans import result_jobs, snapshot_reports


def test_split_tables_and_json_folders(spark, sf001, scratch_dir):
    split = snapshot_reports.split_single_table(spark, sf001, out_root=os.path.join(scratch_dir, "split"))
    for table, entity in (("customers", "customer"), ("orders", "order"), ("order_lines", "order_line")):
        stored = spark.read.parquet(os.path.join(scratch_dir, "split", table))
        assert stored.count() == split.where(f"entity = '{entity}'").count()
    rendered = result_jobs.daily_earnings_json(spark, sf001, out_root=os.path.join(scratch_dir, "json"), run_id="r1")
    written = [json.loads(r.value) for r in spark.read.text(os.path.join(scratch_dir, "json", "r1")).collect()]
    assert sorted(map(json.dumps, written)) == sorted(json.dumps(json.loads(r.json)) for r in rendered.collect())
