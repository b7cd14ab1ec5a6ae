"""Jobs of the report sink: JSON objects for typed reports and for text result pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import snapshot_reports
from keyfold.session import stored, work_path
from keyfold.sources import result_tables, results
from keyfold.sources.tables import load


def publish_query_results(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One typed, camel-case JSON object per result row of every execution.

    ``out_root`` is a fresh folder in the shared work space unless given: each execution's objects are written as JSON lines into a
    folder named by its execution id; failed executions write nothing.
    """
    decoded = results.decode_result_pages(
        load(spark, tables_dir, "result_pages"), load(spark, tables_dir, "result_columns")
    )
    decoded = stored(decoded, "decoded_results")
    out_root = out_root or work_path(spark, "publish_query_results")
    results.write_json_lines(decoded.where(~F.col("failed")), out_root, ["execution_id"])
    return decoded


def daily_earnings_json(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """The all-days earnings report as the JSON objects the sink writes.

    ``out_root`` is a fresh folder in the shared work space unless given: the objects are written as JSON lines into
    ``out_root/<run id>``.
    """
    report = snapshot_reports.daily_earnings_all_days(spark, tables_dir)
    rendered = stored(results.report_json(report, keep=["order_date"]), "rendered_earnings")
    out_root = out_root or work_path(spark, "daily_earnings_json")
    results.write_json_lines(rendered, f"{out_root}/{run_id or uuid.uuid4().hex}")
    return rendered


def report_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The results of all past report runs as one table with typed columns.

    ``out_root`` is a fresh folder in the shared work space unless given: the history is stored in ``history`` and its
    unreadable rows in ``unread``, and every other result as a typed table of its own under ``others``.
    """
    pages, columns = load(spark, tables_dir, "result_pages"), load(spark, tables_dir, "result_columns")
    out_root = out_root or work_path(spark, "report_history")
    history = result_tables.report_history(pages, columns)
    history.write.mode("overwrite").parquet(f"{out_root}/history")
    history = spark.read.schema(history.schema).parquet(f"{out_root}/history")
    history.where("rejected").select("execution_id", "page_no", "row_no").join(
        pages, ["execution_id", "page_no", "row_no"]
    ).write.mode("overwrite").parquet(f"{out_root}/unread")
    result_tables.store_typed_results(pages, columns, f"{out_root}/others")
    return history
