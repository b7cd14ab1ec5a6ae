"""Refreshing tables and reports as exports complete.

The completion markers in a bucket listing are read as a stream with a
checkpoint, so each marker is handled once across restarts.  Every micro-batch
handles all of its markers in the same Spark jobs - reports are grouped by
``(bucket, export_id)`` rather than computed in a loop per marker - and writes
its outputs into folders of its own, so a replayed batch rewrites exactly the
same files.

Full exports (:func:`refresh_full`): each marker's data files are decoded into
that export's table, the table views are repointed to the newest export per
bucket and table in one step, and the snapshot reports run for the day.

Incremental exports (:func:`refresh_incremental`): each marker's change table
holds the records of every file listed by it or an earlier marker of the same
bucket and table.  Each distinct view row is tagged with the rank of the first
marker that made it visible, so the reports of marker ``r`` are sums over
rows ranked ``<= r`` - computed once per row, never by re-reading the history
once per marker.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.dates import parse_order_date
from keyfold.functions.lines import line_amount, line_struct
from keyfold.operators import reports
from keyfold.operators.entities import customer_view, order_item_view, order_view
from keyfold.schemas import LINE_STRUCT
from keyfold.sources import catalog, exports
from keyfold.sources.export_files import path_exists
from keyfold.sources.results import report_json, write_json_lines

REPORT_COLUMNS = [
    "bucket",
    "export_id",
    "table_name",
    "report",
    "order_date",
    "total",
    "order_id",
    "customer_id",
    "customer_name",
    "items",
    "total_items",
]
#: Report rows, so at most as many folders, that one task writes as JSON.
FOLDERS_PER_TASK = 200
_NULLS = {
    "order_date": "date",
    "total": "decimal(31,2)",
    "order_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "items": "array<" + LINE_STRUCT.simpleString() + ">",
    "total_items": "bigint",
}


def _report_rows(markers: DataFrame, report: str, values: DataFrame | None, keys: list[str]) -> DataFrame:
    """One row per marker for ``report``; columns the report does not fill are NULL."""
    base = markers.select("bucket", "export_id", "table_name").withColumn("report", F.lit(report))
    if values is not None:
        base = base.join(values, keys, "left")
    cols = []
    for c in REPORT_COLUMNS:
        if c in base.columns:
            cols.append(F.col(c).cast(_NULLS[c]).alias(c) if c in _NULLS else F.col(c))
        else:
            cols.append(F.lit(None).cast(_NULLS[c]).alias(c))
    return base.select(*cols)


def report_day(day: _dt.date | None) -> F.Column:
    """The day a marker's reports cover: ``day``, or the UTC day the export completed."""
    if day is not None:
        return F.lit(day)
    return F.col("last_modified").cast("date")


def snapshot_reports(rows: DataFrame, markers: DataFrame, day: _dt.date | None) -> DataFrame:
    """daily_earnings and top_order per CustomerOrder marker, item_count per Item marker.

    Orders dated other than their marker's report day are dropped before the
    reports run, so every export is reported for its own day in one job.
    """
    by = ["bucket", "export_id"]
    co_markers = markers.where(F.col("table_name") == "CustomerOrder")
    item_markers = markers.where(F.col("table_name") == "Item")
    days = co_markers.select(*by, report_day(day).alias("_day"))
    co_rows = (
        rows.where(F.col("table_name") == "CustomerOrder")
        .join(days, by)
        .where((F.col("ENTITY_TYPE") != "ORDER") | (parse_order_date("date") == F.col("_day")))
        .drop("_day")
    )
    earnings = reports.daily_earnings(co_rows, None, by=by)
    top = reports.top_order(co_rows, None, by=by)
    counts = reports.item_count(rows.where(F.col("table_name") == "Item"), "itemId", by=by)
    item_counts = item_markers.select(*by).join(counts, by, "left").select(
        *by, F.coalesce("total_items", F.lit(0)).alias("total_items")
    )
    return (
        _report_rows(co_markers, "daily_earnings", earnings, by)
        .unionByName(_report_rows(co_markers, "top_order", top, by))
        .unionByName(_report_rows(item_markers, "item_count", item_counts, by))
    )


def refresh_full(
    objects_stream: DataFrame,
    load_objects: Callable[[], DataFrame],
    load_lines: Callable[[], DataFrame],
    root: str,
    day: _dt.date | None,
) -> None:
    """For each completed full export: store its table, repoint views, write reports.

    The listing and the file lines are loaded again for every micro-batch, so
    a long-running stream sees objects listed after it started.
    """
    spark = objects_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = load_lines()
        full_files = exports.data_files(load_objects()).where(F.col("full_export"))
        markers = batch.where(F.col("known")).join(
            full_files.select("bucket", "table_name", "export_id").distinct(),
            ["bucket", "table_name", "export_id"],
            "left_semi",
        )
        markers = markers.select("bucket", "table_name", "export_id", "last_modified").distinct().cache()
        files = full_files.join(
            markers.select("bucket", "table_name", "export_id"), ["bucket", "table_name", "export_id"], "left_semi"
        ).select("bucket", "key")
        decoded = exports.decode_full_export(lines.join(files, ["bucket", "key"], "left_semi")).persist()
        exports.store_decoded(decoded, f"{root}/tables", ["table_name", "bucket", "export_id"])
        rows = decoded.where(~F.col("rejected"))
        out = snapshot_reports(rows, markers, day).persist()
        _write_reports(out, root, batch_id)
        out.unpersist()
        decoded.unpersist()
        markers.write.mode("overwrite").parquet(f"{root}/markers/batch={batch_id}")
        repoint_views(spark, root)
        markers.unpersist()

    q = (
        exports.discover_exports(objects_stream)
        .writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _write_reports(out: DataFrame, root: str, batch_id: int) -> None:
    """Report rows of one micro-batch, then the same rows as JSON objects in folders
    named by bucket and export id.

    ``out`` should be persisted: both writes read it, and the reports run once.
    A replayed batch has the same id and markers, so it overwrites exactly its
    own output.
    """
    out.write.mode("overwrite").parquet(f"{root}/reports/batch={batch_id}")
    rendered = report_json(out.select(*REPORT_COLUMNS), keep=["bucket", "export_id"])
    # The rows are small but each export has its own folder: tasks are dealt exports, not bytes.
    tasks = -(-out.count() // FOLDERS_PER_TASK) or 1
    write_json_lines(rendered.repartition(tasks, "bucket", "export_id"), f"{root}/reports_json", ["bucket", "export_id"])


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """The newest report rows of each export: a later micro-batch may have written an export's reports anew."""
    path = f"{root}/reports"
    written = spark.read.parquet(path)
    newest = written.groupBy("bucket", "export_id").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["bucket", "export_id", "batch"]).select(*REPORT_COLUMNS)


def repoint_views(spark: SparkSession, root: str) -> None:
    """Point each (bucket, table) view at its newest handled export."""
    seen = spark.read.parquet(f"{root}/markers")
    newest = seen.groupBy("bucket", "table_name").agg(
        F.max_by("export_id", F.struct("last_modified", "export_id")).alias("export_id")
    )
    catalog.repoint_views(spark, newest, f"{root}/tables/rows")


# -- incremental -------------------------------------------------------------------------


def _first_rank(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy("bucket", *cols).agg(F.min("rank").alias("rank"))


def incremental_reports(
    records: DataFrame, markers: DataFrame, day: _dt.date | None
) -> DataFrame:
    """Change-based reports per marker over the records visible up to its rank.

    ``records`` are decoded change rows (not rejected) with the ``rank`` of
    their file; ``markers`` the markers to report on, with their rank.
    """
    co = records.where(F.col("table_name") == "CustomerOrder")
    images = co.where(F.col("kind").isin("insert", "update"))
    co_markers = markers.where(F.col("table_name") == "CustomerOrder")
    seen = co_markers.select(
        "bucket", "export_id", F.col("rank").alias("marker_rank"), report_day(day).alias("marker_day")
    )
    wanted_days = seen.select("bucket", F.col("marker_day").alias("order_date")).distinct()
    orders = _first_rank(order_view(images, ["bucket", "rank"]), ["order_id", "customer_id", "order_date"])
    orders = orders.join(wanted_days, ["bucket", "order_date"], "left_semi")
    lines = _first_rank(order_item_view(images, ["bucket", "rank"]), ["order_id", "item_id", "item_name", "price", "quantity"])
    customers = _first_rank(customer_view(images, ["bucket", "rank"]), ["customer_id", "name", "email"])

    o, ln, c = orders.alias("o"), lines.alias("l"), customers.alias("c")
    pairs = o.join(ln, ["bucket", "order_id"]).select(
        "bucket", "order_id", "customer_id", "order_date", "item_id", "item_name", "price", "quantity",
        F.greatest(F.col("o.rank"), F.col("l.rank")).alias("rank"),
    )
    # Earnings: pair amounts summed per (day, first-visible rank), then per marker
    # over the ranks it sees - a few rows per rank, never the pairs themselves.
    per_rank = pairs.groupBy("bucket", "order_date", "rank").agg(
        F.sum(line_amount()).alias("amount"), F.count(F.col("price") * F.col("quantity")).alias("priced")
    )
    upto = seen.join(
        per_rank,
        (seen["bucket"] == per_rank["bucket"])
        & (per_rank["order_date"] == seen["marker_day"])
        & (per_rank["rank"] <= seen["marker_rank"]),
    )
    earnings = upto.groupBy(seen["bucket"], "export_id", "marker_day").agg(
        F.sum("amount").alias("total"), F.sum("priced").alias("priced")
    ).select(
        "bucket",
        "export_id",
        F.col("marker_day").alias("order_date"),
        F.when(F.col("priced") > 0, F.col("total")).cast(reports.TOTAL_TYPE).alias("total"),
    )
    # Top order: contributions of the day, expanded to the markers that see them.
    triples = pairs.alias("p").join(c, ["bucket", "customer_id"]).select(
        "bucket", "order_id", "customer_id", F.col("c.name").alias("customer_name"), "order_date",
        "item_id", "item_name", "price", "quantity",
        F.greatest(F.col("p.rank"), F.col("c.rank")).alias("rank"),
    )
    visible = triples.join(seen, ["bucket"]).where(
        (F.col("rank") <= F.col("marker_rank")) & (F.col("order_date") == F.col("marker_day"))
    )
    groups = visible.groupBy("bucket", "export_id", "order_date", "order_id", "customer_id", "customer_name").agg(
        F.sum(line_amount()).cast(reports.TOTAL_TYPE).alias("total"),
        F.sort_array(F.collect_list(line_struct())).alias("items"),
    )
    top = groups.groupBy("bucket", "export_id").agg(
        F.min_by(F.struct(*groups.columns), reports.top_rank_key()).alias("top")
    ).select("bucket", "export_id", "top.order_id", "top.customer_id", "top.customer_name", "top.total", "top.items")
    # Item count: items by the rank of their first insert record, then a running count.
    items = records.where((F.col("table_name") == "Item") & (F.col("kind") == "insert") & F.col("itemId").isNotNull())
    first_insert = _first_rank(items, ["itemId"]).groupBy("bucket", "rank").agg(F.count(F.lit(1)).alias("n"))
    item_markers = markers.where(F.col("table_name") == "Item")
    iseen = item_markers.select("bucket", "export_id", F.col("rank").alias("marker_rank"))
    icount = iseen.join(
        first_insert, (iseen["bucket"] == first_insert["bucket"]) & (first_insert["rank"] <= iseen["marker_rank"]), "left"
    ).groupBy(iseen["bucket"], "export_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_items"))
    by = ["bucket", "export_id"]
    return (
        _report_rows(co_markers, "daily_earnings", earnings, by)
        .unionByName(_report_rows(co_markers, "top_order", top, by))
        .unionByName(_report_rows(item_markers, "item_count", icount, by))
    )


def refresh_incremental(
    objects_stream: DataFrame,
    load_objects: Callable[[], DataFrame],
    load_lines: Callable[[], DataFrame],
    root: str,
    day: _dt.date | None,
    table: str,
) -> None:
    """For each completed incremental export: append its records, write change-based reports.

    The records are catalog table ``table``, created by the first micro-batch; those of each
    later one are visible in it, to every session, before its reports are written.

    Markers may be listed in any order.  Records are stored once per data file and
    never with a rank: which marker sees a file first is worked out from the listing as
    loaded for each micro-batch.  A batch decodes every file listed up to its
    newest marker that no other batch has stored, and writes the reports of
    its own markers and of all later ones that were reported before.
    """
    spark = objects_stream.sparkSession
    marker_key = ["bucket", "key"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = load_lines()
        ranked, file_rank = exports.ranked_incremental_markers(load_objects(), lines)
        own = ranked.join(batch.where(F.col("known")).select(*marker_key), marker_key, "left_semi").cache()
        own.select(*marker_key).write.mode("overwrite").parquet(f"{root}/markers/batch={batch_id}")
        handled = spark.read.parquet(f"{root}/markers").select(*marker_key).distinct()
        first = own.groupBy("bucket", "table_name").agg(F.min("rank").alias("from_rank"))
        due = ranked.join(handled, marker_key, "left_semi").join(first, ["bucket", "table_name"])
        due = due.where(F.col("rank") >= F.col("from_rank")).drop("from_rank").cache()
        horizon = due.groupBy("bucket", "table_name").agg(F.max("rank").alias("upto"))
        visible = file_rank.join(horizon, ["bucket", "table_name"]).where(F.col("rank") <= F.col("upto"))
        visible = visible.select("bucket", F.col("data_key").alias("key"), "rank").cache()

        others = [b for b in _stored_batches(spark, f"{root}/files") if b != batch_id]
        missing = visible.select(*marker_key)
        if others:
            stored = spark.read.parquet(f"{root}/files").where(F.col("batch").isin(others))
            missing = missing.join(stored.select(*marker_key), marker_key, "left_anti")
        missing = missing.cache()
        decoded = exports.decode_incremental_export(lines.join(missing, marker_key, "left_semi")).persist()
        for folder, rows in (
            ("changes", decoded.where(~F.col("rejected")).drop("rejected")),
            ("quarantine", decoded.where(F.col("rejected")).select("bucket", "key", "line_no", "table_name")),
            ("files", missing),
        ):
            rows.write.mode("overwrite").parquet(f"{root}/{folder}/batch={batch_id}")
        catalog.ensure_change_table(spark, table, f"{root}/changes", ["batch"])
        schema = decoded.drop("rejected").schema
        records = spark.read.schema(schema).parquet(f"{root}/changes").join(visible, marker_key)
        out = incremental_reports(records, due, day).persist()
        _write_reports(out, root, batch_id)
        for cached in (out, decoded, missing, visible, due, own):
            cached.unpersist()

    q = (
        exports.discover_exports(objects_stream)
        .writeStream.option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _stored_batches(spark: SparkSession, path: str) -> list[int]:
    """The micro-batches that have stored their files under the path."""
    if not path_exists(spark, path):
        return []
    return [r["batch"] for r in spark.read.parquet(path).select("batch").distinct().collect()]
