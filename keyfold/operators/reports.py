"""The shop reports: daily earnings, the day's top order and item counts.

Reports take flat CustomerOrder rows, so a full snapshot and the new images of
change records share one implementation.  The change-based variants apply
``SELECT DISTINCT`` to each projected view (repeated exports collapse, but
every distinct version of a row still counts; deletes are not applied).

Shapes at scale: every aggregate is hash-partitioned on its grouping keys with
map-side partial aggregation; the order → customer join is left to AQE, which
broadcasts a side only when its measured size is small and splits partitions
of hot customers (a guest account holding many orders).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.lines import line_amount, line_struct
from keyfold.operators.entities import (
    customer_view,
    order_item_view,
    order_view,
    orders_on_day,
)

TOTAL_TYPE = "decimal(31,2)"


# -- joins -------------------------------------------------------------------


def join_order_lines(orders: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join on ``order_id``: orders without lines and orphan lines drop."""
    return orders.join(lines, [*by, "order_id"], "inner")


def join_order_customer(
    order_lines: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Inner equi-join on ``customer_id``: orders without a customer row drop."""
    return order_lines.join(customers, [*by, "customer_id"], "inner")


def exclude_old_image_rows(
    changes: DataFrame, new_id: str = "new_id", old_id: str = "old_id"
) -> DataFrame:
    """Records that carry a new image whose old key is not their own key.

    The change-based item count compares a record's old id with its own new id;
    as a filter this is an insert test and needs no join at all.
    """
    return changes.where(F.col(new_id).isNotNull() & ~F.col(old_id).eqNullSafe(F.col(new_id)))


# -- aggregates --------------------------------------------------------------


def distinct_entity_rows(view: DataFrame) -> DataFrame:
    """``SELECT DISTINCT`` over the projected columns (not latest-wins)."""
    return view.distinct()


def sum_by_day(order_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(order_date, total)``: sum of price × quantity per order date."""
    return order_lines.groupBy(*by, "order_date").agg(
        F.sum(line_amount()).cast(TOTAL_TYPE).alias("total")
    )


def count_non_null(df: DataFrame, column: str, alias: str = "total_items") -> DataFrame:
    """Global ``COUNT(column)``: one row, 0 on empty input."""
    return df.agg(F.count(F.col(column)).alias(alias))


def count_distinct(df: DataFrame, column: str, alias: str = "total_items") -> DataFrame:
    """Exact global ``COUNT(DISTINCT column)``."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def sort_by_day(df: DataFrame) -> DataFrame:
    """Ascending by ``order_date``."""
    return df.orderBy(F.asc_nulls_last("order_date"))


def top_rank_key() -> Column:
    """Ordering for the top order: largest total (NULL last), then order_id, name.

    Used with ``min_by``: the smallest key wins.
    """
    return F.struct(
        F.col("total").isNull(),
        -F.col("total"),
        F.col("order_id"),
        F.col("customer_name"),
    )


def top_k_by_total(groups: DataFrame, k: int = 1) -> DataFrame:
    """``ORDER BY total DESC LIMIT k`` with a deterministic tie-break."""
    return groups.orderBy(
        F.desc_nulls_last("total"), F.asc_nulls_first("order_id"), F.asc_nulls_first("customer_name")
    ).limit(k)


# -- views shared by both modes ------------------------------------------------


def report_views(
    rows: DataFrame, day: _dt.date | str | None, distinct: bool, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customer, order and line views for a day's orders; distinct per view for change-based reports.

    With a day, only its orders' lines and customers are made distinct, not every version ever written.
    """
    customers, orders, lines = (
        customer_view(rows, by),
        orders_on_day(order_view(rows, by), day),
        order_item_view(rows, by),
    )
    if distinct:
        if day is not None:
            lines = lines.join(orders.select(*by, "order_id"), [*by, "order_id"], "left_semi")
            customers = customers.join(orders.select(*by, "customer_id"), [*by, "customer_id"], "left_semi")
        customers, orders, lines = (
            distinct_entity_rows(customers),
            distinct_entity_rows(orders),
            distinct_entity_rows(lines),
        )
    return customers, orders, lines


def daily_earnings(
    rows: DataFrame,
    day: _dt.date | str | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(order_date, total)`` for ``day``, or for every day when None.

    Pairs of an order dated that day and a line with equal orderId count; the
    line's own date and the customers play no part.  ``by`` columns (such as an
    export id) split the input into independent tables.
    """
    _, orders, lines = report_views(rows, day, distinct, by)
    return sum_by_day(
        join_order_lines(orders.select(*by, "order_id", "order_date"), lines, by), by
    )


def order_contributions(
    rows: DataFrame,
    day: _dt.date | str | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Triples of an order, one of its lines and its customer row."""
    customers, orders, lines = report_views(rows, day, distinct, by)
    return join_order_customer(
        join_order_lines(orders, lines, by),
        customers.select(*by, "customer_id", F.col("name").alias("customer_name")),
        by,
    )


def order_groups(contributions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (day, order, customer, name): total and the sorted list of lines."""
    return contributions.groupBy(*by, "order_date", "order_id", "customer_id", "customer_name").agg(
        F.sum(line_amount()).cast(TOTAL_TYPE).alias("total"),
        F.sort_array(F.collect_list(line_struct())).alias("items"),
    )


def top_order(
    rows: DataFrame,
    day: _dt.date | str | None = None,
    distinct: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """The day's most expensive order with its customer and lines, at most one row per ``by``."""
    groups = order_groups(order_contributions(rows, day, distinct, by), by)
    best = groups.groupBy(*by).agg(
        F.min_by(F.struct(*groups.columns), top_rank_key()).alias("top")
    )
    return best.where(F.col("top").isNotNull()).select(
        *by, "top.order_id", "top.customer_id", "top.customer_name", "top.total", "top.items"
    )


def top_order_per_day(rows: DataFrame, distinct: bool = False) -> DataFrame:
    """The most expensive order of every day, one row per day.

    ``min_by`` per day keeps one candidate per day and partition before the
    shuffle, so no day's orders are ever sorted or gathered in one task.
    """
    groups = order_groups(order_contributions(rows, None, distinct))
    best = groups.groupBy("order_date").agg(
        F.min_by(F.struct(*groups.columns), top_rank_key()).alias("top")
    )
    return best.select(
        "order_date",
        "top.order_id",
        "top.customer_id",
        "top.customer_name",
        "top.total",
        "top.items",
    )


def item_count(items: DataFrame, id_col: str = "itemId", by: Sequence[str] = ()) -> DataFrame:
    """Catalog entries with a non-NULL id; entries, not units in stock."""
    if by:
        return items.groupBy(*by).agg(F.count(F.col(id_col)).alias("total_items"))
    return count_non_null(items, id_col)


def item_count_by_category(items: DataFrame) -> DataFrame:
    """Entries per stored category (NULL is a group of its own)."""
    return (
        items.where(F.col("itemId").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_items"))
    )


def insert_item_count(changes: DataFrame) -> DataFrame:
    """Change-based item count: distinct ids with at least one insert record.

    Deletes are not subtracted and items seen only through updates do not count.
    """
    flagged = changes.select(
        F.col("NewImage.itemId").alias("new_id"), F.col("OldImage.itemId").alias("old_id")
    )
    return count_distinct(exclude_old_image_rows(flagged), "new_id")
