"""Attributes of exported records, comparisons of full exports, and alerts, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from keyfold.plans import export_jobs
from keyfold.streaming import alerts

LINES = "bucket string, key string, line_no int, line string"
FULL, CHANGES = "Item/AWSDynamoDB/1-a/data/f.ion.gz", "CustomerOrder/AWSDynamoDB/data/f.ion.gz"


def test_missed_changes_are_exported_once(spark, sf0001, scratch_dir):
    first = export_jobs.export_missed_changes(spark, sf0001, out_root=scratch_dir)
    folder = f"{scratch_dir}/CustomerOrder/AWSDynamoDB"
    files, markers = sorted(os.listdir(f"{folder}/data")), [d for d in os.listdir(folder) if d != "data"]
    assert first.count() > 0 and len(markers) >= first.select("gap_start").distinct().count()
    export_jobs.export_missed_changes(spark, sf0001, out_root=scratch_dir)
    assert sorted(os.listdir(f"{folder}/data")) == files
    written = spark.read.text(f"{folder}/data").count()
    assert written == first.count()
