"""Jobs over the CustomerOrder change log: rebuilt state, change-based reports, history.

The change-based reports (``*_incremental``) read the distinct new images of
all change records exactly as the shop's export reports define them: a line
whose quantity changed counts once per version and deletes are not applied.
The ``current_*`` jobs answer the same questions on the state rebuilt from the
log, and ``earnings_parity_per_day`` shows how far the two drift apart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.dates import as_date, as_instant, day_of
from keyfold.operators import changes, history, privacy, repairs, reports
from keyfold.operators.asof import running_max_before
from keyfold.operators.entities import new_images, snapshot_rows
from keyfold.schemas import CUSTOMER_ORDER, ORDER_ITEM
from keyfold.session import work_path
from keyfold.sources import catalog
from keyfold.sources.tables import load
from keyfold.streaming import versions

# Day the daily reports cover when the caller names none.
REPORT_DAY = _dt.date(2025, 11, 20)
# Instant and day of the time-travel report when the caller names none.
AS_OF = _dt.datetime(2025, 11, 15, 12, 0, 0)
AS_OF_DAY = _dt.date(2025, 11, 14)
# Cut-off of the log compaction when the caller names none.
COMPACT_CUTOFF = _dt.datetime(2025, 11, 1, 0, 0, 0)
# Window of the undo when the caller names none.
UNDO_WINDOW = (_dt.datetime(2025, 11, 15), _dt.datetime(2025, 11, 16))
# How much newer an already stored change must be for a record to count as late.
LATE_AFTER = _dt.timedelta(hours=1)
# Rows per storage bucket when scanning a key's history in storage order.
LATE_BUCKET_ROWS = 1 << 20

KEYS = list(CUSTOMER_ORDER.keys)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "order_log")


def current_state(log: DataFrame, at=None) -> DataFrame:
    """CustomerOrder rows live at ``at`` (all of the log when None), without base."""
    return changes.state_as_of(log, KEYS, at)


def daily_earnings_incremental(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The day's earnings over distinct new images of all change records."""
    return reports.daily_earnings(new_images(_log(spark, tables_dir)), as_date(day), distinct=True)


def top_order_incremental(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The day's top order over distinct new images of all change records."""
    return reports.top_order(new_images(_log(spark, tables_dir)), as_date(day), distinct=True)


def state_as_of(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """CustomerOrder at ``at``: the snapshot as base plus the log's last versions."""
    base = snapshot_rows(load(spark, tables_dir, "order_snapshot"))
    return changes.state_as_of(_log(spark, tables_dir), KEYS, as_instant(at), base=base)


def daily_earnings_as_of(
    spark: SparkSession, tables_dir: str, at=AS_OF, day=AS_OF_DAY
) -> DataFrame:
    """A day's earnings as they stood at instant ``at`` (time travel over the log)."""
    return reports.daily_earnings(current_state(_log(spark, tables_dir), at), as_date(day))


def current_daily_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings of every day on the current state rebuilt from the log."""
    return reports.daily_earnings(current_state(_log(spark, tables_dir)), None)


def current_top_order_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top order of every day on the current state rebuilt from the log."""
    return reports.top_order_per_day(current_state(_log(spark, tables_dir)))


def earnings_parity_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, change-based earnings against earnings on the current state."""
    log = _log(spark, tables_dir)
    change_based = reports.daily_earnings(new_images(log), None, distinct=True).withColumnRenamed(
        "total", "change_based"
    )
    current = reports.daily_earnings(current_state(log), None).withColumnRenamed(
        "total", "current"
    )
    both = change_based.join(current, "order_date", "full_outer")
    return both.select(
        "order_date",
        "change_based",
        "current",
        (F.col("change_based") - F.col("current")).cast("decimal(32,2)").alias("difference"),
    )


def reconcile_snapshot_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the snapshot and the state rebuilt from the log differ."""
    snap = snapshot_rows(load(spark, tables_dir, "order_snapshot"))
    rebuilt = current_state(_log(spark, tables_dir))
    fields = [f.name for f in CUSTOMER_ORDER.row.fields]
    left = snap.select(F.struct(*fields).alias("s"), *[F.col(k).alias(f"_s{k}") for k in KEYS])
    right = rebuilt.select(F.struct(*fields).alias("r"), *[F.col(k).alias(f"_r{k}") for k in KEYS])
    cond = [F.col(f"_s{k}") == F.col(f"_r{k}") for k in KEYS]
    joined = left.join(right, cond, "full_outer")
    status = (
        F.when(F.col("r").isNull(), "only_snapshot")
        .when(F.col("s").isNull(), "only_log")
        .when(~F.col("s").eqNullSafe(F.col("r")), "different")
    )
    return joined.select(
        *[F.coalesce(F.col(f"_s{k}"), F.col(f"_r{k}")).alias(k) for k in KEYS],
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def compact_change_log(
    spark: SparkSession, tables_dir: str, cutoff=COMPACT_CUTOFF, out_root: str | None = None
) -> DataFrame:
    """The log with each key's history up to the cut-off folded into one record.

    ``out_root`` is a fresh folder in the shared work space unless given: the compacted log is written as a new version; the old
    log stays readable until the new version is complete.
    """
    compacted = changes.compact_change_log(_log(spark, tables_dir), KEYS, cutoff)
    out_root = out_root or work_path(spark, "compact_change_log")
    return spark.read.parquet(versions.publish_next(compacted, out_root))


def redact_deleted_customers(
    spark: SparkSession, tables_dir: str, name: str = "redacted_order_log", out_root: str | None = None
) -> DataFrame:
    """The change log without names and e-mails of customers that no longer exist.

    View ``name`` shows it from one statement on, and no version that the view showed before stays readable.
    ``out_root`` is a fresh folder in the shared work space unless given; name the same folder each time to keep one log up to date.
    """
    redacted = privacy.redact_deleted_customers(_log(spark, tables_dir))
    return catalog.replace_everywhere(redacted, name, out_root or work_path(spark, "redacted_log"))


def undo_changes_in_window(
    spark: SparkSession, tables_dir: str, start=UNDO_WINDOW[0], end=UNDO_WINDOW[1], out_root: str | None = None
) -> DataFrame:
    """What brings back the CustomerOrder rows that were changed or deleted between two instants.

    ``out_root`` is a fresh folder in the shared work space unless given: the table with the undo applied is written there as a
    new version; keys written again since are left as they are.
    """
    log = _log(spark, tables_dir)
    path = work_path(spark, "undo")
    repairs.undo_changes(log, KEYS, start, end).write.parquet(path)
    undo = spark.read.parquet(path)
    repaired = repairs.apply_undo(current_state(log), undo, KEYS)
    versions.publish_next(repaired, out_root or work_path(spark, "undo_changes_in_window"))
    return undo


def change_kind() -> F.Column:
    return (
        F.when(F.col("OldImage").isNull(), "insert")
        .when(F.col("NewImage").isNull(), "delete")
        .otherwise("update")
    )


def change_counts(log: DataFrame) -> DataFrame:
    """Inserts, updates and deletes per UTC day and entity kind, each seq once."""
    return (
        log.select(
            day_of("write_ts").alias("day"),
            F.coalesce("NewImage.ENTITY_TYPE", "OldImage.ENTITY_TYPE").alias("entity_type"),
            change_kind().alias("kind"),
            "seq",
        )
        .groupBy("day", "entity_type", "kind")
        .agg(F.count_distinct("seq").alias("changes"))
    )


def change_counts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes per day and entity kind in the log."""
    return change_counts(_log(spark, tables_dir))


def duplicate_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records delivered more than once, with their number of copies."""
    return (
        _log(spark, tables_dir)
        .groupBy("seq")
        .agg(F.first("PK").alias("PK"), F.first("SK").alias("SK"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_change_records(spark: SparkSession, tables_dir: str, late_after=LATE_AFTER) -> DataFrame:
    """Change records stored after a change of the same key at least ``late_after`` newer.

    Storage order is the order rows were appended: file modification time, file
    and row index inside the file (Parquet's exact row position).  For each
    record, the newest write time stored before it for its key is a running
    maximum over that order.  A late record is one a consumer applying the log
    in arrival order receives after it has already applied a newer version of
    the key.  Each change (seq) is reported once.
    """
    log = _log(spark, tables_dir).select(
        "*",
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    keyed = log.withColumn("_key", F.struct(*KEYS)).withColumn(
        "_position", F.struct("_mtime", "_file", "_row")
    )
    position = F.col("_position")
    bucket = F.struct("_mtime", "_file", F.floor(F.col("_row") / LATE_BUCKET_ROWS))
    seen = running_max_before(keyed, "_key", position, bucket, "write_ts", "newest_stored_before")
    late = seen.where(
        F.col("newest_stored_before")
        >= F.col("write_ts") + F.make_dt_interval(secs=F.lit(late_after.total_seconds()))
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("write_ts"), F.col("newest_stored_before"))
    record = F.struct(
        *KEYS,
        "write_ts",
        "newest_stored_before",
        (micros.cast("double") / 3_600_000_000).alias("hours_late"),
    )
    first_late = late.groupBy("seq").agg(F.min_by(record, F.col("_position")).alias("r"))
    return first_late.select("seq", "r.*")


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's name and e-mail as validity intervals."""
    log = _log(spark, tables_dir).where(
        (F.col("PK") == F.col("SK")) & F.col("PK").startswith("CUSTOMER#")
    )
    customers = changes.dedupe_changes(
        log.select("PK", "write_ts", "seq", "NewImage.name", "NewImage.email", F.col("NewImage").isNotNull().alias("_new"))
    ).select(
        F.expr("substring(PK, 10)").alias("customer_id"),
        "write_ts",
        "seq",
        F.when(F.col("_new"), F.struct("name", "email")).alias("NewImage"),
    )
    return changes.validity_intervals(
        customers,
        ["customer_id"],
        [F.col("NewImage.name").alias("name"), F.col("NewImage.email").alias("email")],
    )


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's customer and order date as validity intervals, from the change log.

    Order changes are rows whose SK starts with ``ORDER#``; the order id is SK
    without that prefix.  Each change with a NewImage starts a version valid
    until the order's next change; a delete ends the version before it.
    """
    log = _log(spark, tables_dir).where(F.col("SK").startswith("ORDER#"))
    orders = changes.dedupe_changes(
        log.select("SK", "write_ts", "seq", "NewImage.customerId", "NewImage.date", F.col("NewImage").isNotNull().alias("_new"))
    ).select(
        F.expr("substring(SK, 7)").alias("order_id"),
        "write_ts",
        "seq",
        F.when(F.col("_new"), F.struct("customerId", "date")).alias("NewImage"),
    )
    return changes.validity_intervals(
        orders,
        ["order_id"],
        [
            F.col("NewImage.customerId").alias("customer_id"),
            F.col("NewImage.date").alias("date"),
        ],
    )


def repeat_line_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that several distinct versions make count more than once."""
    versions = (
        new_images(_log(spark, tables_dir))
        .where(F.col("ENTITY_TYPE") == ORDER_ITEM)
        .select("orderId", "itemId", "itemName", "price", "quantity")
        .distinct()
    )
    return (
        versions.groupBy("orderId", "itemId")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set(F.col("quantity").cast("bigint"))).alias("quantities"),
        )
        .where(F.col("versions") >= 2)
    )


def daily_table_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live keys per day and entity kind at the end of every day."""
    return history.daily_table_size(_log(spark, tables_dir), KEYS)


def export_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window each incremental export run covers."""
    return history.export_windows(load(spark, tables_dir, "export_runs"))


def unexported_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per day that no incremental export window covers."""
    return history.unexported_changes(
        _log(spark, tables_dir), load(spark, tables_dir, "export_runs")
    )


def state_after_each_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table size by kind after replaying each incremental export in run order."""
    runs = load(spark, tables_dir, "export_runs")
    records = history.incremental_export_records(_log(spark, tables_dir), runs, KEYS)
    return history.state_after_each_export(records, runs, KEYS)
