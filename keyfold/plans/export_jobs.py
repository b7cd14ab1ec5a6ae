"""Jobs over the export buckets: discovery, decoding, validation and export writing."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.dates import EPOCH
from keyfold.operators import changes, export_runs, exported_state, history, repairs
from keyfold.schemas import CUSTOMER_ORDER, KNOWN_TABLES
from keyfold.session import stored, work_path
from keyfold.sources import attributes, catalog, export_files, exports
from keyfold.sources.tables import load


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "export_objects")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "export_lines")


def discover_exports(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Completed exports found from their marker objects.

    In strict mode the whole listing is refused, before anything changes, when
    a marker names an unknown table.
    """
    found = exports.discover_exports(_objects(spark, tables_dir))
    return exports.validate_markers(found) if strict else found


def latest_full_exports(spark: SparkSession, tables_dir: str, rows_root: str | None = None) -> DataFrame:
    """The full export each bucket's table should show now.

    Each table's view is repointed to its winning export in one step.  ``rows_root`` names decoded
    exports stored by table, bucket and export id; without it the winners' lines are decoded and stored first.
    """
    winners = stored(exports.latest_full_exports(_objects(spark, tables_dir)), "latest_full_exports")
    if rows_root is None:
        rows_root = f"{work_path(spark, 'latest_rows')}/rows"
        folder = F.concat_ws("/", "table_name", F.lit("AWSDynamoDB"), "export_id")
        shown = winners.select("bucket", folder.alias("_folder"))
        lines = _lines(spark, tables_dir).withColumn("_folder", F.substring_index("key", "/", 3))
        decoded = exports.decode_full_export(lines.join(shown, ["bucket", "_folder"], "left_semi").drop("_folder"))
        by = ["table_name", "bucket", "export_id"]
        decoded.where(~F.col("rejected")).drop("rejected").hint("rebalance", *by).write.partitionBy(*by).parquet(rows_root)
    catalog.repoint_views(spark, winners, rows_root)
    return winners


def export_volume_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports, data files and bytes per table and day."""
    return exports.export_volume_per_day(_objects(spark, tables_dir))


def validate_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems between markers, the listing and the files' line counts."""
    return exports.validate_manifests(_objects(spark, tables_dir), _lines(spark, tables_dir))


def ingest_full_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Decoded rows of every full-export data line, rejected lines flagged.

    ``out_root`` is a fresh folder in the shared work space unless given: valid rows are stored as a table per source table and
    export id, and rejected lines go to a quarantine with their location.
    """
    decoded = stored(exports.decode_full_export(_lines(spark, tables_dir)), "decoded_full_exports")
    out_root = out_root or work_path(spark, "ingest_full_export")
    exports.store_decoded(decoded, out_root, ["table_name", "export_id"])
    return decoded


def ingest_incremental_export(
    spark: SparkSession, tables_dir: str, out_root: str | None = None
) -> DataFrame:
    """Decoded change records of the shared incremental folders, rejected lines flagged.

    ``out_root`` is a fresh folder in the shared work space unless given: the records are stored in the change table partitioned
    by table, bucket and data file, with rejected lines in a quarantine.  A rerun over the same files replaces, never
    duplicates, their rows, also when the marker that gives them their export id arrived in between.
    """
    lines = _lines(spark, tables_dir)
    decoded = stored(exports.decode_incremental_export(lines, exports.manifest_entries(lines)), "decoded_changes")
    out_root = out_root or work_path(spark, "ingest_incremental_export")
    file = F.substring_index("key", "/", -1)
    exports.store_decoded(decoded.withColumn("data_file", file), out_root, ["table_name", "bucket", "data_file"])
    return decoded


def export_id_for(ts_col: str, table: str) -> F.Column:
    """A deterministic export id ``<14-digit epoch ms>-<8 hex>`` for a run clock."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    millis = F.timestamp_diff("MILLISECOND", epoch, F.col(ts_col))
    digest = F.substring(F.sha2(F.concat_ws("|", F.lit(table), F.col(ts_col).cast("string")), 256), 1, 8)
    return F.concat(F.lpad(millis.cast("string"), 14, "0"), F.lit("-"), digest)


def daily_export_full(
    spark: SparkSession,
    tables_dir: str,
    at=None,
    export_id: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """CustomerOrder as it stood at ``at`` (the whole log when None), as exported rows.

    ``out_root`` is a fresh folder in the shared work space unless given: the rows are also written as a full export with its
    marker; an existing export is never overwritten.
    """
    rows = stored(changes.state_as_of(load(spark, tables_dir, "order_log"), list(CUSTOMER_ORDER.keys), at), "state_to_export")
    out_root = out_root or work_path(spark, "daily_export_full")
    export_id = export_id or f"{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"
    export_files.write_full_export(
        rows, out_root, CUSTOMER_ORDER.name, export_id, [f.name for f in CUSTOMER_ORDER.row.fields]
    )
    return rows


def daily_export_incremental(
    spark: SparkSession, tables_dir: str, out_root: str | None = None
) -> DataFrame:
    """Netted change records of every valid incremental CustomerOrder run.

    ``out_root`` is a fresh folder in the shared work space unless given: all runs' records are appended to the shared data folder
    in one job and each run's marker is written after its files.  A run without changes gets a marker that lists no file.
    """
    runs = load(spark, tables_dir, "export_runs")
    records = history.incremental_export_records(
        load(spark, tables_dir, "order_log"), runs, list(CUSTOMER_ORDER.keys)
    )
    out = stored(records.select("run_ts", "window_start", "PK", "SK", "OldImage", "NewImage"), "changes_to_export")
    out_root = out_root or work_path(spark, "daily_export_incremental")
    export_id = export_id_for("run_ts", CUSTOMER_ORDER.name).alias("export_id")
    export_files.write_incremental_exports(
        out.select("*", export_id),
        out_root,
        CUSTOMER_ORDER.name,
        list(CUSTOMER_ORDER.keys),
        history.valid_windows(runs, CUSTOMER_ORDER.name).select(export_id),
    )
    return out


def rejected_export_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental runs whose window is empty or longer than 24 hours."""
    return history.export_windows(load(spark, tables_dir, "export_runs")).where(~F.col("valid"))


def export_lag_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each export run to the completion marker of every export it started."""
    runs, starts = load(spark, tables_dir, "export_runs"), load(spark, tables_dir, "export_starts")
    return export_runs.export_lag_per_run(runs, starts, _objects(spark, tables_dir))


def tables_from_incremental_exports(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The CustomerOrder and Item rows that each bucket's incremental exports add up to.

    They are stored under ``out_root``, a folder in the shared work space unless given, and shown as views that end in
    ``_rebuilt``, one for each bucket and table.
    """
    rows = exported_state.tables_from_incremental_exports(_objects(spark, tables_dir), _lines(spark, tables_dir))
    rows = stored(rows, "rebuilt_rows")
    fields = {name: [f.name for f in table.row.fields] for name, table in KNOWN_TABLES.items()}
    catalog.publish_tables(rows, out_root or work_path(spark, "rebuilt_tables"), "rebuilt", fields)
    return rows


def changes_between_full_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added, changed and deleted between each full export and the one before it."""
    return exported_state.changes_between_full_exports(_objects(spark, tables_dir), _lines(spark, tables_dir))


def exported_attributes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every attribute of every exported record, declared or not, with its value as JSON.

    ``out_root`` is a fresh folder in the shared work space unless given: the records are stored there with a map of all
    their attributes, and the places of lines that hold no record in a quarantine.
    """
    images = stored(attributes.exported_images(_lines(spark, tables_dir)), "exported_images")
    attributes.store_images(images, out_root or work_path(spark, "exported_attributes"))
    return attributes.exported_attributes(images)


def export_missed_changes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Netted CustomerOrder changes that no daily incremental export covers, written as exports of their own.

    ``out_root`` is a fresh folder in the shared work space unless given.  Each gap between the export windows has an export
    id of its own, so a second run over the same folder exports no gap again.
    """
    gaps = repairs.export_gaps(load(spark, tables_dir, "export_runs"), CUSTOMER_ORDER.name)
    keys = list(CUSTOMER_ORDER.keys)
    missed = stored(repairs.missed_changes(load(spark, tables_dir, "order_log"), gaps, keys), "missed_changes")
    export_id = export_id_for("gap_start", f"{CUSTOMER_ORDER.name} gap").alias("export_id")
    out_root = out_root or work_path(spark, "export_missed_changes")
    export_files.write_incremental_exports(missed.select("*", export_id), out_root, CUSTOMER_ORDER.name, keys, gaps.select(export_id))
    return missed
