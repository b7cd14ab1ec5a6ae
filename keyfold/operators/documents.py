"""Whole orders with their lines inside, stored so that reports need no join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.dates import parse_order_date
from keyfold.functions.lines import line_amount
from keyfold.schemas import ORDER, ORDER_ITEM

LINE_FIELDS = ("orderId", "itemId", "itemName", "price", "quantity", "date")


def order_documents(rows: DataFrame) -> DataFrame:
    """One row per order row, with every line that has its ``orderId`` in ``items``.

    Lines are sorted by their fields, NULLs first, and repeats stay; an order
    without lines has an empty array.  Orders that share an id each hold all its lines.
    """
    lines = rows.where((F.col("ENTITY_TYPE") == ORDER_ITEM) & F.col("orderId").isNotNull())
    grouped = lines.groupBy("orderId").agg(F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("items"))
    orders = rows.where(F.col("ENTITY_TYPE") == ORDER).select("PK", "SK", "orderId", "customerId", "date")
    documents = orders.join(grouped, "orderId", "left")
    none = F.array().cast(documents.schema["items"].dataType)
    return documents.select("PK", "SK", "orderId", "customerId", "date", F.coalesce("items", none).alias("items"))


def store_documents(documents: DataFrame, name: str, path: str, buckets: int = 200) -> DataFrame:
    """Write the documents as table ``name`` under a fresh ``path``, bucketed and sorted by order id.

    Joins and groupings on ``orderId`` of tables with as many buckets read
    them in place, without a shuffle.
    """
    by_order = documents.repartition(buckets, "orderId")  # one file for each bucket
    writer = by_order.write.format("parquet").option("path", path).mode("overwrite")
    writer.bucketBy(buckets, "orderId").sortBy("orderId").saveAsTable(name)
    return documents.sparkSession.table(name)


def daily_earnings_of_documents(documents: DataFrame) -> DataFrame:
    """Earnings per order day: the lines lie with their order, so nothing is joined."""
    day = parse_order_date("date").alias("order_date")
    lines = documents.select(day, F.explode("items").alias("line")).where(F.col("order_date").isNotNull())
    return lines.select("order_date", "line.price", "line.quantity").groupBy("order_date").agg(
        F.sum(line_amount()).cast("decimal(31,2)").alias("total")
    )
