"""Redacting and undoing changes: the laws that hold for any history."""

from __future__ import annotations

from keyfold.operators import changes
from keyfold.operators.privacy import redact_deleted_customers
from keyfold.operators.repairs import apply_undo, undo_changes
from oracle import canon

KEYS = ["PK", "SK"]


def rows_of(df) -> list:
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def test_redacting_twice_changes_nothing_and_keeps_every_key(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/order_log.parquet")
    once = redact_deleted_customers(log).cache()
    assert rows_of(once) == rows_of(redact_deleted_customers(once))
    assert once.count() == log.select("seq").distinct().count()
    for at in ("2025-10-20T00:00:00", "2025-11-15T12:00:00", None):
        before, after = (changes.state_as_of(table, KEYS, at).select(*KEYS) for table in (log, once))
        assert rows_of(before) == rows_of(after)
