"""Single-table design: unwrap images, per-kind views, and the write-side encoding.

The CustomerOrder table keeps customers, orders and order lines in one keyed
table told apart by ``ENTITY_TYPE``.  Each view is one filter plus one
projection, so Parquet scans push the kind filter down and prune to the few
fields a view reads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.dates import as_date, parse_order_date
from keyfold.schemas import CUSTOMER, CUSTOMER_ORDER_ROW, ORDER, ORDER_ITEM


def unwrap_image(df: DataFrame, path: str = "Item") -> DataFrame:
    """Flatten an envelope (``Item``, ``Record.NewImage`` or ``Record.OldImage``).

    A NULL image gives a row of NULL fields.
    """
    return df.select(f"{path}.*")


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Rows of a full export stored as ``Item struct<row>``."""
    return unwrap_image(snapshot, "Item")


def new_images(log: DataFrame) -> DataFrame:
    """Non-NULL new images of change records, flattened."""
    return log.where(F.col("NewImage").isNotNull()).select("NewImage.*")


def _kind(kind: str) -> Column:
    return F.col("ENTITY_TYPE") == F.lit(kind)


def customer_view(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(customer_id, name, email)`` of the CUSTOMER rows; ``by`` columns kept in front."""
    return rows.where(_kind(CUSTOMER)).select(
        *by, F.col("customerId").alias("customer_id"), F.col("name"), F.col("email")
    )


def order_view(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(order_id, customer_id, order_date)`` of the ORDER rows; ``by`` columns kept in front."""
    return rows.where(_kind(ORDER)).select(
        *by,
        F.col("orderId").alias("order_id"),
        F.col("customerId").alias("customer_id"),
        parse_order_date("date").alias("order_date"),
    )


def order_item_view(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(order_id, item_id, item_name, price, quantity)`` of the ORDER_ITEM rows."""
    return rows.where(_kind(ORDER_ITEM)).select(
        *by,
        F.col("orderId").alias("order_id"),
        F.col("itemId").alias("item_id"),
        F.col("itemName").alias("item_name"),
        F.col("price"),
        F.col("quantity"),
    )


def orders_on_day(orders: DataFrame, day: _dt.date | str | None) -> DataFrame:
    """Orders dated ``day``; all dated orders when ``day`` is None."""
    day = as_date(day)
    if day is None:
        return orders.where(F.col("order_date").isNotNull())
    return orders.where(F.col("order_date") == F.lit(day))


def explode_order_items(orders: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per element of an order's line list; empty or NULL lists give none."""
    return orders.select(F.inline(F.col(items_col)))


def _row(**values: Column) -> list[Column]:
    """A full CustomerOrder row, NULL in every field not given."""
    out = []
    for field in CUSTOMER_ORDER_ROW.fields:
        value = values.get(field.name)
        if value is None:
            value = F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return out


def encode_customers(customers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """CUSTOMER rows from ``(customerId, name, email, date)``; ``carry`` columns kept in front."""
    pk = F.concat(F.lit("CUSTOMER#"), F.col("customerId"))
    return customers.select(
        *carry,
        *_row(
            PK=pk,
            SK=pk,
            customerId=F.col("customerId"),
            date=F.col("date"),
            ENTITY_TYPE=F.lit(CUSTOMER),
            email=F.col("email"),
            name=F.col("name"),
        )
    )


def encode_orders(orders: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """ORDER rows from ``(orderId, customerId, date)``; ``carry`` columns kept in front."""
    return orders.select(
        *carry,
        *_row(
            PK=F.concat(F.lit("CUSTOMER#"), F.col("customerId")),
            SK=F.concat(F.lit("ORDER#"), F.col("orderId")),
            customerId=F.col("customerId"),
            date=F.col("date"),
            ENTITY_TYPE=F.lit(ORDER),
            orderId=F.col("orderId"),
        )
    )


def encode_order_items(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """ORDER_ITEM rows from ``(orderId, itemId, itemName, price, quantity, date)``."""
    return lines.select(
        *carry,
        *_row(
            PK=F.concat(F.lit("ORDER#"), F.col("orderId")),
            SK=F.concat(F.lit("ORDER_ITEM#"), F.col("itemId")),
            date=F.col("date"),
            ENTITY_TYPE=F.lit(ORDER_ITEM),
            orderId=F.col("orderId"),
            itemId=F.col("itemId"),
            itemName=F.col("itemName"),
            price=F.col("price"),
            quantity=F.col("quantity"),
        )
    )


def encode_single_table(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Stack the three kinds into CustomerOrder rows with PK, SK and ENTITY_TYPE."""
    return (
        encode_customers(customers)
        .unionByName(encode_orders(orders))
        .unionByName(encode_order_items(lines))
    )
