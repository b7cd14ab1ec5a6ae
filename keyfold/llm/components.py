"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from keyfold.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two long columns a and b, in either order.  Returns node and
    root; nodes without links have no row.  Alternately every node hands its larger
    and its smaller neighbours to the smallest one (large star, small star) until
    only stars are left, which takes about log(nodes) steps and never gathers a
    component in one place.
    """
    links = stored(_tidy(links.select("a", "b")))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select("b", "m").union(least.select(F.col("a").alias("b"), "m"))
        after = stored(_tidy(small.select(F.col("b").alias("a"), F.col("m").alias("b"))))
        if _digest(after) == _digest(links):
            return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).union(
                links.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
            )
        links = after


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first())
