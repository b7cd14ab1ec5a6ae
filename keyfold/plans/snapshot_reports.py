"""Reports over full snapshots of the shop tables.

Each job takes the folder holding the tables and returns a lazy DataFrame.
``REPORT_DAY`` is the day the daily reports use unless one is given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.dates import as_date
from keyfold.operators import analytics, baskets, documents, reports
from keyfold.operators.entities import snapshot_rows
from keyfold.session import work_path
from keyfold.sources.tables import load

# Day the daily reports cover when the caller names none.
REPORT_DAY = _dt.date(2025, 11, 20)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_rows(load(spark, tables_dir, "order_snapshot"))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_rows(load(spark, tables_dir, "item_snapshot"))


def daily_earnings_full(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """Total earnings of one day in the CustomerOrder snapshot."""
    return reports.daily_earnings(_rows(spark, tables_dir), as_date(day))


def top_order_full(spark: SparkSession, tables_dir: str, day=REPORT_DAY) -> DataFrame:
    """The most expensive order of one day, with its customer and lines."""
    return reports.top_order(_rows(spark, tables_dir), as_date(day))


def item_count_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of entries in the Item snapshot."""
    return reports.item_count(_items(spark, tables_dir))


def item_count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of Item snapshot entries per stored category."""
    return reports.item_count_by_category(_items(spark, tables_dir))


def daily_earnings_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily earnings report for every order date, ascending."""
    return reports.sort_by_day(reports.daily_earnings(_rows(spark, tables_dir), None))


def top_order_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most expensive order of every day."""
    return reports.top_order_per_day(_rows(spark, tables_dir))


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and number of lines of every order with lines."""
    return analytics.order_totals(_rows(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, spend and first and last order day per customer."""
    return analytics.customer_spend(_rows(spark, tables_dir))


def revenue_by_category_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per order day and catalog category."""
    return analytics.revenue_by_category_per_day(
        _rows(spark, tables_dir), _items(spark, tables_dir)
    )


def top_items_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling items of each day by units."""
    return analytics.top_items_per_day(_rows(spark, tables_dir), 10)


def items_never_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries that no order line refers to."""
    return analytics.items_never_sold(_items(spark, tables_dir), _rows(spark, tables_dir))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order row is missing."""
    return analytics.orphan_order_lines(_rows(spark, tables_dir))


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that have no line."""
    return analytics.orders_without_lines(_rows(spark, tables_dir))


def orders_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer row is missing."""
    return analytics.orders_without_customer(_rows(spark, tables_dir))


def split_single_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The single-table snapshot as typed customer, order and line rows.

    ``out_root`` is a fresh folder in the shared work space unless given: they are also written as the tables customers, orders and
    order_lines.
    """
    split = analytics.split_single_table(_rows(spark, tables_dir))
    out_root = out_root or work_path(spark, "split_single_table")
    analytics.write_relational_tables(split, out_root)
    return split


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of items that some order contains, with the orders that contain both, and either."""
    return baskets.items_bought_together(_rows(spark, tables_dir))


def order_documents(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Whole orders with their lines inside, stored by order id as a catalog table.

    ``name`` is the table to write or replace; a new one is made unless given.
    """
    whole = documents.order_documents(_rows(spark, tables_dir))
    path = work_path(spark, "order_documents")
    return documents.store_documents(whole, name or f"order_documents_{path[-32:]}", path)


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    return analytics.approx_daily_customers(_rows(spark, tables_dir))


def approx_order_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order values per day."""
    return analytics.approx_order_total_quantiles(_rows(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items carrying more than one percent of all units sold."""
    return analytics.heavy_hitter_items(_rows(spark, tables_dir), 0.01)

