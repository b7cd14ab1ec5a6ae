"""Jobs over the Item catalog's write requests and snapshot.

Write requests (PUT, UPDATE, DELETE) apply per item in ``(write_ts, seq)``
order; retries share a ``seq``.  From them the jobs derive change records,
the resulting table, counts, price history and a merge into the snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.dates import as_instant
from keyfold.operators import changes, reports
from keyfold.operators.analytics import approx_distinct
from keyfold.operators.asof import asof_last
from keyfold.operators.entities import snapshot_rows
from keyfold.schemas import ORDER_ITEM
from keyfold.session import work_path
from keyfold.sources.tables import load
from keyfold.streaming import versions

# Default window of the net-change job.
NET_WINDOW = (_dt.datetime(2025, 11, 10), _dt.datetime(2025, 11, 20))


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "item_writes")


def capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records with the item image before and after each write."""
    return changes.capture_item_changes(_writes(spark, tables_dir))


def apply_item_writes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The Item table after every write request.

    ``out_root`` is a fresh folder in the shared work space unless given: the table is written as a new version, made visible in one step.
    """
    table = changes.apply_item_writes(_writes(spark, tables_dir))
    out_root = out_root or work_path(spark, "apply_item_writes")
    return spark.read.parquet(versions.publish_next(table, out_root))


def live_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of items present after all writes."""
    return reports.count_non_null(changes.apply_item_writes(_writes(spark, tables_dir)), "itemId")


def item_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-based catalog count: items that ever had an insert record."""
    return reports.insert_item_count(capture_changes(spark, tables_dir))


def approx_item_count_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change-based catalog count from one theta sketch.

    The sketch is exact up to about 16,000 ids and within about 1% above that,
    and takes one pass over the change records.
    """
    records = capture_changes(spark, tables_dir)
    inserts = reports.exclude_old_image_rows(
        records.select(
            F.col("NewImage.itemId").alias("new_id"), F.col("OldImage.itemId").alias("old_id")
        )
    )
    return inserts.agg(approx_distinct("new_id").alias("total_items"))


def net_item_changes_in_window(
    spark: SparkSession, tables_dir: str, start=NET_WINDOW[0], end=NET_WINDOW[1]
) -> DataFrame:
    """One netted record per item changed in ``[start, end)``."""
    start, end = as_instant(start), as_instant(end)
    if not start < end:
        raise ValueError("the window must start before it ends")
    return changes.net_changes(capture_changes(spark, tables_dir), ["item_id"], start, end).select(
        "item_id", "OldImage", "NewImage"
    )


def merge_changes_into(snapshot_items: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert change records into a catalog table: the last record per item decides."""
    last = records.groupBy("item_id").agg(
        F.max_by("NewImage", changes.version_order()).alias("image")
    )
    kept = snapshot_items.join(
        last.select(F.col("item_id").alias("itemId")), "itemId", "left_anti"
    )
    upserts = last.where(F.col("image").isNotNull()).select("image.*")
    return kept.select(*upserts.columns).unionByName(upserts)


def merge_item_changes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The item snapshot with every item's changes merged in.

    Merging is idempotent (the last record per item decides), so merging the
    same batch again changes nothing.  ``out_root`` is a fresh folder in the shared work space unless given: the merged table is
    written as a new version, made visible in one step.
    """
    items = snapshot_rows(load(spark, tables_dir, "item_snapshot")).where(
        F.col("itemId").isNotNull()
    )
    merged = merge_changes_into(items, capture_changes(spark, tables_dir))
    out_root = out_root or work_path(spark, "merge_item_changes")
    return spark.read.parquet(versions.publish_next(merged, out_root))


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's price as validity intervals."""
    return changes.validity_intervals(
        capture_changes(spark, tables_dir),
        ["item_id"],
        [F.col("NewImage.price").alias("price")],
    ).select("item_id", "seq", "price", "valid_from", "valid_to")


def price_drift_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new order line's copied price against the catalog price in force then."""
    log = load(spark, tables_dir, "order_log")
    lines = changes.dedupe_changes(
        log.where(F.col("OldImage").isNull() & (F.col("NewImage.ENTITY_TYPE") == ORDER_ITEM)).select(
            "seq",
            "write_ts",
            F.col("NewImage.orderId").alias("orderId"),
            F.col("NewImage.itemId").alias("itemId"),
            F.col("NewImage.price").alias("line_price"),
        )
    )
    writes = _writes(spark, tables_dir)
    found = asof_last(
        lines,
        writes,
        key="itemId",
        left_ts="write_ts",
        right_ts="write_ts",
        right_order=["seq"],
        value=F.struct(F.col("op").alias("op"), F.col("price").alias("price")),
        out="catalog",
        right_key="item_id",
    )
    catalog_price = F.when(F.col("catalog.op") != F.lit("DELETE"), F.col("catalog.price"))
    return found.select(
        "seq",
        "orderId",
        "itemId",
        "line_price",
        catalog_price.cast("decimal(10,2)").alias("catalog_price"),
        (F.col("line_price") - catalog_price).cast("decimal(11,2)").alias("diff"),
    )
