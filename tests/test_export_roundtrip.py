"""Writing exports and reading them back, and reports that must agree."""

from __future__ import annotations

import os

from builders import customer, line, log_df, order, ts
from keyfold.operators import changes, reports
from keyfold.operators.entities import new_images
from keyfold.plans import export_jobs
from oracle import canon

FIELDS = [
    "PK", "SK", "customerId", "date", "ENTITY_TYPE", "orderId", "email", "name",
    "itemId", "itemName", "price", "quantity",
]


def _rows(df):
    return sorted((tuple(canon(r[c]) for c in FIELDS) for r in df.collect()), key=repr)


def test_change_based_reports_equal_snapshot_reports_on_insert_only_log(spark):
    made = [
        customer("c1", "Ada"),
        order("o1", "c1", "2024-03-01T10:00:00.000Z"),
        line("o1", "i1", "Pen", 10, 2),
        line("o1", "i2", "Book", 5.5, 4),
        customer("c2", "Bo"),
        order("o2", "c2", "2024-03-01T11:00:00.000Z"),
        line("o2", "i1", "Pen", 10, 9),
    ]
    records = [(ts("2024-03-01 12:00:00"), n, None, r) for n, r in enumerate(made)]
    log = log_df(spark, records + records)
    images = new_images(log)
    state = changes.state_as_of(log, ["PK", "SK"])
    day = "2024-03-01"
    assert reports.daily_earnings(images, day, distinct=True).collect() == reports.daily_earnings(state, day).collect()
    assert reports.top_order(images, day, distinct=True).collect() == reports.top_order(state, day).collect()


def test_records_are_stored_once_when_their_marker_arrives_later(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "export_lines.parquet"))
    tables, store = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "changes")
    lines.where("key not like '%manifest-files.json'").write.parquet(f"{tables}/early/export_lines.parquet")
    export_jobs.ingest_incremental_export(spark, f"{tables}/early", store)
    assert spark.read.parquet(f"{store}/rows").where("export_id is not null").count() == 0
    decoded = export_jobs.ingest_incremental_export(spark, sf0001, store).where("not rejected")
    stored = spark.read.parquet(f"{store}/rows")
    fields = ["bucket", "key", "line_no", "export_id"]
    assert stored.where("export_id is not null").count() > 0
    assert sorted(map(repr, stored.select(fields).collect())) == sorted(map(repr, decoded.select(fields).collect()))
