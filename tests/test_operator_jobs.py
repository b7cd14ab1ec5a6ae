"""Jobs without reference SQL, checked by brute force or exact round trips."""

from __future__ import annotations

import datetime as dt
import glob
from keyfold.plans import job
from oracle import canon

FIELDS = [
    "PK", "SK", "customerId", "date", "ENTITY_TYPE", "orderId", "email", "name",
    "itemId", "itemName", "price", "quantity",
]


def _rows(df, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_rejected_export_windows_by_brute_force(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/export_runs.parquet").collect()
    want = set()
    for r in runs:
        if r["export_type"] != "INCREMENTAL_EXPORT":
            continue
        start = dt.datetime.combine(r["run_ts"].date(), dt.time())
        if r["earliest_restorable"] is not None and r["earliest_restorable"] > start:
            start = r["earliest_restorable"]
        if not (start < r["run_ts"] and r["run_ts"] - start <= dt.timedelta(hours=24)):
            want.add((r["table_name"], r["run_ts"]))
    got = {(r["table_name"], r["run_ts"]) for r in job("rejected_export_windows")(spark, sf001).collect()}
    assert got == want
