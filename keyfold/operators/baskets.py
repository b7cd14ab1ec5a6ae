"""Which items customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.schemas import ORDER, ORDER_ITEM

# Items of an order that are paired in one step; larger orders are cut into blocks of about this size.
BLOCK_ITEMS = 256


def order_contents(rows: DataFrame) -> DataFrame:
    """``(order_id, item_id)`` once for every item that an existing order contains."""
    orders = rows.where(F.col("ENTITY_TYPE") == ORDER).select(F.col("orderId").alias("order_id")).distinct()
    lines = rows.where((F.col("ENTITY_TYPE") == ORDER_ITEM) & F.col("itemId").isNotNull())
    lines = lines.select(F.col("orderId").alias("order_id"), F.col("itemId").alias("item_id")).distinct()
    return lines.join(orders, "order_id", "left_semi")


def items_bought_together(rows: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every pair of items with the number of orders that contain both, and either of them.

    An order of n items has about n² / 2 pairs, so an order of more than ``block_items``
    items is cut into blocks by a hash of the item.  Pairs inside a block are made
    where the block is; every two blocks of an order are then joined on their own, so
    the pairs of one very large order are spread over many tasks.  Pairs are
    counted on the map side before they are shuffled.
    """
    contents = order_contents(rows)
    large = contents.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    large = large.where(F.col("blocks") > 1)
    block = F.coalesce(F.pmod(F.xxhash64("item_id"), F.col("blocks")), F.lit(0))
    blocks = (
        contents.join(large, "order_id", "left")
        .groupBy("order_id", block.cast("int").alias("block"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
        .agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    )
    inside = blocks.select("items", F.posexplode("items").alias("place", "item_a"))
    inside = inside.select("item_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("item_b"))

    cut = blocks.where(F.col("blocks") > 1)
    ahead = cut.where(F.col("block") < F.col("blocks") - 1).select(
        "order_id", F.col("items").alias("own"), F.explode(F.expr("sequence(block + 1, blocks - 1)")).alias("block")
    )
    across = ahead.join(cut, ["order_id", "block"]).select(F.explode("own").alias("own"), "items")
    across = across.select("own", F.explode("items").alias("other"))
    across = across.select(F.least("own", "other").alias("item_a"), F.greatest("own", "other").alias("item_b"))

    pairs = inside.unionByName(across).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    each = contents.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(each.select(F.col("item_id").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
        .join(each.select(F.col("item_id").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
        .select("item_a", "item_b", "orders", "orders_a", "orders_b")
    )
