"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from keyfold.llm.tables import stored


def balanced_shards(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Each document's shard and place, in doc_id order, with nearly the same number of bytes in every shard.

    A document counts its UTF-8 bytes (a null text none) plus ``overhead``.  The ids
    are dealt into ranges; only the total of each range is summed up globally, so
    no task sees all documents.  The sequence of all documents is cut at equal
    steps of the grand total; a document belongs to the shard in which its middle
    byte lies, so shards differ by at most about one document.

    Returns one row for each row of ``docs``: doc_id, size, text_crc32, shard and slot (gapless
    from 0 in each shard).  Null ids come first; rows with equal ids are ordered by
    checksum and size and may lie in different shards, however many they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("tie", F.monotonically_increasing_id())
    order = ["doc_id", "text_crc32", "size", "tie"]
    parts = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"))
    starts = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy(*order)
    middle = F.col("start") + F.sum("size").over(within) - F.col("size") / 2
    placed = parts.join(starts, "part").withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))

    # A shard's slots go on from part to part, again from the parts' totals alone.
    placed = stored(placed.withColumn("slot", F.row_number().over(Window.partitionBy("part", "shard").orderBy(*order)) - 1))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return placed.join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("first")).cast("long").alias("slot")
    )
