"""Order-line column expressions: amounts, line records and their JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Exact ``price × quantity``; NULL if either side is NULL.

    decimal(10,2) × decimal(10,0) is decimal(21,2); its sum is decimal(31,2).
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q


def line_struct(
    item_id: str = "item_id",
    item_name: str = "item_name",
    quantity: str = "quantity",
    price: str = "price",
) -> Column:
    """``struct<item_id, item_name, quantity int, price double>`` of one line.

    A quantity beyond the int range becomes NULL, so one bad line doesn't stop a report.
    """
    return F.struct(
        F.col(item_id).alias("item_id"),
        F.col(item_name).alias("item_name"),
        F.col(quantity).try_cast("int").alias("quantity"),
        F.col(price).cast("double").alias("price"),
    )


def line_json(c: Column | str) -> Column:
    """A line struct as a JSON object keyed by field name, NULL fields kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_json(c, {"ignoreNullFields": "false"})
