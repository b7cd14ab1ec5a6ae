"""Further snapshot analytics: order values, customers, categories, data quality.

All are joins and aggregates over the per-kind views of the single-table
design.  Anti-joins deduplicate their right side first, so a hot key (the
best-selling item, a guest customer) arrives at the join once per map task
rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.dates import parse_instant
from keyfold.functions.lines import line_amount
from keyfold.operators.entities import customer_view, order_item_view, order_view
from keyfold.operators.reports import TOTAL_TYPE, join_order_lines
from keyfold.schemas import CUSTOMER, ORDER, ORDER_ITEM

UNITS_TYPE = "decimal(20,0)"


def order_totals(rows: DataFrame) -> DataFrame:
    """Per (order_id, customer_id, order_date) with lines: total and line count."""
    pairs = join_order_lines(order_view(rows), order_item_view(rows))
    return pairs.groupBy("order_id", "customer_id", "order_date").agg(
        F.sum(line_amount()).cast(TOTAL_TYPE).alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )


def customer_spend(rows: DataFrame) -> DataFrame:
    """Orders, spend and first and last order day per customer of ``order_totals``.

    Customers without a customer row keep a NULL name.
    """
    per_customer = order_totals(rows).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total").cast("decimal(38,2)").alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    names = (
        customer_view(rows)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("name").alias("customer_name"))
    )
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "orders", "spend", "first_order", "last_order"
    )


def dated_pairs(rows: DataFrame) -> DataFrame:
    """Order × line pairs joined on orderId, dated by the order; undated dropped."""
    orders = order_view(rows).where(F.col("order_date").isNotNull())
    return join_order_lines(orders.select("order_id", "order_date"), order_item_view(rows))


def revenue_by_category_per_day(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and units per (order_date, catalog category) at the line's own price."""
    catalog = items.where(F.col("itemId").isNotNull()).select(
        F.col("itemId").alias("item_id"), "category"
    )
    pairs = dated_pairs(rows).join(catalog, "item_id", "left")
    return pairs.groupBy("order_date", "category").agg(
        F.sum(line_amount()).cast(TOTAL_TYPE).alias("revenue"),
        F.sum("quantity").cast(UNITS_TYPE).alias("units"),
    )


def top_items_per_day(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items of each day by units, ties by item_id.

    The ranking window sees one row per (day, item) after aggregation, so a
    day's partition holds at most the number of distinct items sold that day.
    """
    per_item = dated_pairs(rows).groupBy("order_date", "item_id").agg(
        F.sum("quantity").cast(UNITS_TYPE).alias("units"),
        F.sum(line_amount()).cast(TOTAL_TYPE).alias("revenue"),
    )
    rank = F.row_number().over(
        Window.partitionBy("order_date").orderBy(
            F.desc_nulls_last("units"), F.asc_nulls_first("item_id")
        )
    )
    return (
        per_item.withColumn("item_rank", rank)
        .where(F.col("item_rank") <= k)
        .select("order_date", "item_rank", "item_id", "units", "revenue")
    )


def items_never_sold(items: DataFrame, rows: DataFrame) -> DataFrame:
    """Catalog entries whose itemId no ORDER_ITEM row refers to."""
    sold = (
        rows.where(F.col("ENTITY_TYPE") == ORDER_ITEM)
        .where(F.col("itemId").isNotNull())
        .select("itemId")
        .distinct()
    )
    return (
        items.where(F.col("itemId").isNotNull())
        .join(sold, "itemId", "left_anti")
        .select("itemId", "category", "name", "price")
    )


def _ids(rows: DataFrame, kind: str, column: str) -> DataFrame:
    return (
        rows.where(F.col("ENTITY_TYPE") == kind)
        .where(F.col(column).isNotNull())
        .select(F.col(column).alias("_id"))
        .distinct()
    )


def orphan_order_lines(rows: DataFrame) -> DataFrame:
    """ORDER_ITEM rows whose orderId no ORDER row has (NULL matches nothing)."""
    lines = rows.where(F.col("ENTITY_TYPE") == ORDER_ITEM)
    return lines.join(
        _ids(rows, ORDER, "orderId"), F.col("orderId") == F.col("_id"), "left_anti"
    ).select("PK", "SK", "orderId", "itemId")


def orders_without_lines(rows: DataFrame) -> DataFrame:
    """ORDER rows whose orderId no ORDER_ITEM row has."""
    orders = rows.where(F.col("ENTITY_TYPE") == ORDER)
    return orders.join(
        _ids(rows, ORDER_ITEM, "orderId"), F.col("orderId") == F.col("_id"), "left_anti"
    ).select("PK", "SK", "orderId", "customerId", "date")


def orders_without_customer(rows: DataFrame) -> DataFrame:
    """ORDER rows whose customerId no CUSTOMER row has."""
    orders = rows.where(F.col("ENTITY_TYPE") == ORDER)
    return orders.join(
        _ids(rows, CUSTOMER, "customerId"), F.col("customerId") == F.col("_id"), "left_anti"
    ).select("PK", "SK", "orderId", "customerId")


def split_single_table(rows: DataFrame) -> DataFrame:
    """Typed relational rows of the three kinds; other kinds dropped."""
    kind = F.col("ENTITY_TYPE")
    is_customer, is_order, is_line = kind == CUSTOMER, kind == ORDER, kind == ORDER_ITEM
    return rows.where(kind.isin(CUSTOMER, ORDER, ORDER_ITEM)).select(
        "PK",
        "SK",
        F.when(is_customer, "customer")
        .when(is_order, "order")
        .otherwise("order_line")
        .alias("entity"),
        F.when(is_customer | is_order, F.col("customerId")).alias("customer_id"),
        F.when(is_order | is_line, F.col("orderId")).alias("order_id"),
        F.when(is_line, F.col("itemId")).alias("item_id"),
        F.when(is_customer, F.col("name")).alias("name"),
        F.when(is_customer, F.col("email")).alias("email"),
        F.when(is_line, F.col("itemName")).alias("item_name"),
        F.when(is_line, F.col("price")).alias("price"),
        F.when(is_line, F.col("quantity")).alias("quantity"),
        parse_instant("date").alias("created_at"),
    )


def write_relational_tables(split: DataFrame, root: str) -> dict[str, str]:
    """Write customers, orders and order_lines as three Parquet tables."""
    layout = {
        "customers": ("customer", ["PK", "SK", "customer_id", "name", "email", "created_at"]),
        "orders": ("order", ["PK", "SK", "order_id", "customer_id", "created_at"]),
        "order_lines": (
            "order_line",
            ["PK", "SK", "order_id", "item_id", "item_name", "price", "quantity", "created_at"],
        ),
    }
    out = {}
    for table, (entity, columns) in layout.items():
        path = f"{root.rstrip('/')}/{table}"
        split.where(F.col("entity") == entity).select(*columns).write.mode("errorifexists").parquet(
            path
        )
        out[table] = path
    return out


# -- estimates for dashboards at scale ------------------------------------------


def approx_distinct(column: str) -> F.Column:
    """Number of distinct values by a theta sketch: exact up to about 16,000, within about 1% above."""
    sketch = F.theta_sketch_agg(column, 14)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def approx_daily_customers(rows: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    orders = order_view(rows).where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return orders.groupBy("order_date").agg(approx_distinct("customer_id").alias("customers"))


def approx_order_total_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate 50th, 90th and 99th percentiles of order totals.

    ``percentile_approx`` keeps a bounded summary per day and partition; each
    result is one of the day's totals within ``1/accuracy`` of the right rank.
    """
    totals = order_totals(rows).where(
        F.col("order_date").isNotNull() & F.col("total").isNotNull()
    )
    q = totals.groupBy("order_date").agg(
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "order_date",
        F.col("q")[0].cast(TOTAL_TYPE).alias("p50"),
        F.col("q")[1].cast(TOTAL_TYPE).alias("p90"),
        F.col("q")[2].cast(TOTAL_TYPE).alias("p99"),
    )


def heavy_hitter_items(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Items whose units exceed ``share`` of all units sold, with their units.

    Units are summed per item with map-side partial aggregation (one row per
    item and task leaves each task), and the grand total, summed from those
    per-item sums, enters as a scalar subquery, so neither a join nor a single
    task sees all lines.
    """
    lines = rows.where(F.col("ENTITY_TYPE") == ORDER_ITEM)
    per_item = lines.groupBy(F.col("itemId").alias("item_id")).agg(
        F.sum("quantity").alias("units")
    )
    # The grand total is summed from the per-item sums, so the subquery reuses
    # the same aggregation instead of scanning every line again.
    total_units = per_item.agg(F.sum("units")).scalar()
    return per_item.where(
        F.col("units").isNotNull() & (F.col("units") > total_units * F.lit(share))
    ).select("item_id", F.col("units").cast("bigint").alias("units"))
