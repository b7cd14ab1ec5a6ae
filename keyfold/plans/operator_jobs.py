"""The building blocks of the reports and exports, each run over the stored tables.

Every job applies one operator to the shop's tables so that it can be run,
timed and checked on its own: views and joins of the single-table design,
aggregates and orderings of the reports, column expressions, set-at-a-time
writes against the catalog, and the export scans and writers.
"""

from __future__ import annotations

import hashlib
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import dates, lines, names
from keyfold.operators import changes, entities, reports
from keyfold.operators.entities import new_images, snapshot_rows
from keyfold.schemas import CUSTOMER_ORDER, ITEM
from keyfold.session import checkpoint_dir, stored, work_path
from keyfold.sources import catalog, export_files, exports, results
from keyfold.sources.tables import load

# Day and window the operator jobs use when the caller names none.
REPORT_DAY = _dt.date(2025, 11, 20)
WINDOW = (_dt.datetime(2025, 11, 20), _dt.datetime(2025, 11, 20, 20))


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_rows(load(spark, tables_dir, "order_snapshot"))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_rows(load(spark, tables_dir, "item_snapshot")).where(F.col("itemId").isNotNull())


# -- scans and sinks -------------------------------------------------------------------


def scan_full_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every full export in the ``Item`` envelope, with their table and export."""
    decoded = exports.decode_full_export(load(spark, tables_dir, "export_lines")).where(~F.col("rejected"))
    return decoded.select(
        "table_name", "export_id", F.struct(*exports.ROW_FIELDS).alias("Item")
    )


def scan_incremental_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change record ever exported in the ``Record`` envelope, repeats included."""
    decoded = exports.decode_incremental_export(load(spark, tables_dir, "export_lines")).where(
        ~F.col("rejected")
    )
    new = F.when(F.col("kind") != "delete", F.struct(*exports.ROW_FIELDS))
    old = F.when(
        F.col("kind") != "insert",
        F.struct(
            F.col("old_PK").alias("PK"), F.col("old_SK").alias("SK"), F.col("old_itemId").alias("itemId")
        ),
    )
    return decoded.select(
        "table_name", F.struct(new.alias("NewImage"), old.alias("OldImage")).alias("Record")
    )


def replace_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CustomerOrder rows seen through a view repointed to the newest full export."""
    objects = load(spark, tables_dir, "export_objects")
    newest = exports.latest_full_exports(objects).where(F.col("table_name") == CUSTOMER_ORDER.name)
    decoded = exports.decode_full_export(load(spark, tables_dir, "export_lines")).where(~F.col("rejected"))
    rows = decoded.join(newest.select("bucket", "export_id"), ["bucket", "export_id"], "left_semi")
    path = work_path(spark, "snapshots", CUSTOMER_ORDER.name)
    rows.select("bucket", *[f.name for f in CUSTOMER_ORDER.row.fields]).write.parquet(path)
    return catalog.replace_snapshot_view(spark, "customer_order_snapshot", path)


def ensure_change_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental change table, created only if absent, with new partitions visible.

    Records are partitioned by table, bucket and data file.  A rerun replaces the partitions of
    the files it reads, so a record is there once, also if the marker that names its export came in between.
    """
    lines = load(spark, tables_dir, "export_lines")
    markers = exports.discover_exports(load(spark, tables_dir, "export_objects")).where(F.col("known"))
    decoded = exports.decode_incremental_export(lines, exports.manifest_entries(lines, markers))
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:12]
    root = f"{checkpoint_dir(spark)}/change_tables/{source}"
    by = ["table_name", "bucket", "data_file"]
    records = decoded.where(~F.col("rejected")).drop("rejected").withColumn("data_file", F.substring_index("key", "/", -1))
    records.hint("rebalance", *by).write.partitionBy(*by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    return catalog.ensure_change_table(spark, f"shop_changes_{source}", root, by).select(*decoded.drop("rejected").columns)


def export_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a full export of the current CustomerOrder state and read its lines back."""
    root = work_path(spark, "exports")
    rows = changes.state_as_of(load(spark, tables_dir, "order_log"), list(CUSTOMER_ORDER.keys))
    export_files.write_full_export(
        rows, root, CUSTOMER_ORDER.name, "00000000000000-full", [f.name for f in CUSTOMER_ORDER.row.fields]
    )
    return export_files.read_export_lines(spark, root, "export")


def export_incremental(spark: SparkSession, tables_dir: str, start=WINDOW[0], end=WINDOW[1]) -> DataFrame:
    """Write the netted CustomerOrder changes of one window as an incremental export, and return its records.

    A record has its key's first old image and last new image.  A window without changes gets a marker that lists no file.
    """
    keys = list(CUSTOMER_ORDER.keys)
    records = stored(changes.net_changes(load(spark, tables_dir, "order_log"), keys, start, end), "window_changes")
    export_id = F.lit("00000000000000-window").alias("export_id")
    export_files.write_incremental_exports(
        records.select("*", export_id), work_path(spark, "exports"), CUSTOMER_ORDER.name, keys, spark.range(1).select(export_id)
    )
    return records


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the all-days earnings report as JSON objects and read the lines back."""
    report = reports.sort_by_day(reports.daily_earnings(_rows(spark, tables_dir), None))
    path = work_path(spark, "reports")
    results.write_json_lines(results.report_json(report), path)
    return spark.read.text(path).withColumnRenamed("value", "json")


# -- keyed-table writes ----------------------------------------------------------------


def explode_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every submitted order; empty or NULL lists give none."""
    requests = load(spark, tables_dir, "order_requests")
    return entities.explode_order_items(requests.select(F.col("placed_order.items").alias("items")))


def encode_single_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the submitted orders put, stacked into the single-table design."""
    requests = load(spark, tables_dir, "order_requests")
    customers = requests.select("customer.*")
    orders = requests.select(
        F.col("placed_order.orderId").alias("orderId"),
        F.col("customer.customerId").alias("customerId"),
        F.col("placed_order.date").alias("date"),
    )
    order_lines = entities.explode_order_items(requests.select(F.col("placed_order.items").alias("items")))
    return entities.encode_single_table(customers, orders, order_lines)


def _last_writes(spark: SparkSession, tables_dir: str, op: str) -> DataFrame:
    writes = load(spark, tables_dir, "item_writes").where(F.col("op") == op)
    last = writes.groupBy("item_id").agg(
        F.max_by(changes.item_image(), changes.version_order()).alias("row")
    )
    return last.select("row.*")


def put_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Item snapshot with each item's last PUT request put (insert or replace)."""
    return changes.put_rows(_items(spark, tables_dir), _last_writes(spark, tables_dir, "PUT"), ITEM.keys)


def update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Item snapshot with each item's last UPDATE request applied (missing items created)."""
    return changes.update_rows(
        _items(spark, tables_dir),
        _last_writes(spark, tables_dir, "UPDATE"),
        ITEM.keys,
        ["category", "name", "price"],
    )


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Item snapshot without the items any DELETE request names."""
    deletes = load(spark, tables_dir, "item_writes").where(F.col("op") == "DELETE")
    return changes.delete_rows(
        _items(spark, tables_dir), deletes.select(F.col("item_id").alias("itemId")), ITEM.keys
    )


# -- projections, filters, joins -----------------------------------------------------------


def unwrap_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new images of all change records as flat rows (a NULL image gives NULL fields)."""
    return entities.unwrap_image(load(spark, tables_dir, "order_log"), "NewImage")


def customer_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the snapshot."""
    return entities.customer_view(_rows(spark, tables_dir))


def order_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of the snapshot with their UTC order day."""
    return entities.order_view(_rows(spark, tables_dir))


def order_item_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of the snapshot."""
    return entities.order_item_view(_rows(spark, tables_dir))


def orders_on_day(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Orders of one day in the snapshot."""
    return entities.orders_on_day(entities.order_view(_rows(spark, tables_dir)), day)


def image_null_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records that carry a new version but no old one (inserts)."""
    log = load(spark, tables_dir, "order_log")
    return log.where(F.col("NewImage.PK").isNotNull() & F.col("OldImage.PK").isNull())


def join_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paired with their lines; orders without lines and orphan lines drop out."""
    rows = _rows(spark, tables_dir)
    return reports.join_order_lines(entities.order_view(rows), entities.order_item_view(rows))


def join_order_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines paired with their customer; orders without a customer drop out."""
    rows = _rows(spark, tables_dir)
    return reports.join_order_customer(
        reports.join_order_lines(entities.order_view(rows), entities.order_item_view(rows)),
        entities.customer_view(rows).select("customer_id", F.col("name").alias("customer_name")),
    )


def exclude_old_image_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog change records whose old key is not their own key (the insert records)."""
    records = changes.capture_item_changes(load(spark, tables_dir, "item_writes"))
    flagged = records.select(
        "item_id",
        "seq",
        F.col("NewImage.itemId").alias("new_id"),
        F.col("OldImage.itemId").alias("old_id"),
    )
    return reports.exclude_old_image_rows(flagged)


# -- aggregates and orderings ----------------------------------------------------------------


def distinct_entity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct line versions among the new images of all change records."""
    return reports.distinct_entity_rows(entities.order_item_view(new_images(load(spark, tables_dir, "order_log"))))


def sum_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings per order day of the snapshot (unordered)."""
    rows = _rows(spark, tables_dir)
    return reports.sum_by_day(reports.join_order_lines(entities.order_view(rows), entities.order_item_view(rows)))


def _groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_groups(reports.order_contributions(_rows(spark, tables_dir), None))


def sum_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total per (order, customer, customer name) over all dated orders."""
    return _groups(spark, tables_dir).select("order_id", "customer_id", "customer_name", "total")


def collect_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted line list of every (order, customer, customer name)."""
    return _groups(spark, tables_dir).select("order_id", "customer_id", "customer_name", "items")


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of Item snapshot rows with an id."""
    return reports.count_non_null(snapshot_rows(load(spark, tables_dir, "item_snapshot")), "itemId")


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct item ids written to the catalog."""
    return reports.count_distinct(load(spark, tables_dir, "item_writes"), "item_id")


def sort_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings per order day, ascending by day."""
    return reports.sort_by_day(sum_by_day(spark, tables_dir))


def top_k_by_total(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most expensive orders over all days, ties by order id and name."""
    return reports.top_k_by_total(sum_by_order(spark, tables_dir), k)


# -- column expressions ------------------------------------------------------------------------


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored instant of the snapshot with its UTC day (NULL when malformed)."""
    rows = _rows(spark, tables_dir)
    return rows.select("PK", "SK", "date", dates.parse_order_date("date").alias("order_date"))


def line_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact price × quantity of every order line."""
    order_lines = entities.order_item_view(_rows(spark, tables_dir))
    return order_lines.select("order_id", "item_id", lines.line_amount().alias("amount"))


def line_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line as the report's line record."""
    order_lines = entities.order_item_view(_rows(spark, tables_dir))
    return order_lines.select("order_id", lines.line_struct().alias("line"))


def line_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line record as a JSON object, NULL fields kept."""
    order_lines = entities.order_item_view(_rows(spark, tables_dir))
    return order_lines.select("order_id", lines.line_json(lines.line_struct()).alias("json"))


def iso_utc_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change's write time as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    log = load(spark, tables_dir, "order_log")
    return log.select("seq", "write_ts", dates.iso_utc_string("write_ts").alias("iso"))


def decode_result_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows typed by their declared columns (JSON objects with camel-case keys)."""
    return results.decode_result_pages(
        load(spark, tables_dir, "result_pages"), load(spark, tables_dir, "result_columns")
    )


def camel_case_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-order-per-day report with its columns renamed by the sink rule."""
    report = reports.top_order_per_day(_rows(spark, tables_dir))
    return report.toDF(*names.camel_case_columns(report.columns))
