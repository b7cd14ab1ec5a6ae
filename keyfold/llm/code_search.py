"""Exact nearest neighbours of binary codes, by indexes over several parts of the code.

A code is cut into segments.  If two codes differ in at most r bits, some segment of
them differs in at most r / segments bits.  The search therefore looks up every segment with
0, then 1, then 2 changed bits and so on, and measures the whole distance of the codes found.
After each step all codes up to a certain distance are known; a query whose k-th
neighbour lies within it is complete and takes no part in further steps.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from keyfold.llm.tables import stored

BITS = 64


def sign_codes(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Each vector's code, one bit for the sign of each of its first 64 numbers.

    ``vectors`` has vec_id; returns vec_id and code.  Missing numbers count as
    negative; a null vector has a null code.
    """
    bits = f"aggregate(slice({vector}, 1, {BITS}), 0L, (code, x) -> shiftleft(code, 1) | if(x > 0, 1L, 0L))"
    return vectors.select("vec_id", F.expr(bits).alias("code"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``codes`` nearest to each row of ``queries`` by Hamming distance, exactly.

    Both have vec_id and code, a long.  Equal distances are ordered by vec_id.  A
    query is no neighbour of itself, rows with equal codes are.  Returns query_id,
    rank from 1, vec_id and distance; fewer than k only where there are no more
    rows.  Rows with a null id or code are passed over, repeated rows count once.
    """
    most = k + 1  # one may be the query itself
    codes = codes.select("vec_id", "code").dropna().distinct()
    by_code = Window.partitionBy("code").orderBy("vec_id")
    nodes = stored(
        codes.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= most)
        .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    rows = nodes.count()
    width = int(np.clip(round(np.log2(max(rows, 2))), 8, 22))  # about one code for each value of a segment
    cuts = [round(i * BITS / -(-BITS // width)) for i in range(-(-BITS // width) + 1)]
    segments = list(zip(cuts[:-1], cuts[1:], strict=True))
    index = stored(nodes.select("code", F.size("ids").alias("n"), F.col("ids")[0].alias("least"), F.posexplode(_segments("code", segments)).alias("segment", "value")))

    open_queries = stored(queries.select("code").dropna().distinct().withColumnRenamed("code", "query"))
    found, complete = None, []
    for changed in range(max(b - a for a, b in segments) + 1):
        step = _look_up(open_queries, index, segments, changed)
        found = step if found is None else found.join(open_queries, "query", "left_semi").union(step)
        nearest = Window.partitionBy("query").orderBy("distance", "least")
        found = stored(found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= most).drop("place"))
        known = len(segments) * (changed + 1) - 1  # every code up to this distance has been found
        within = F.sum(F.when(F.col("distance") <= known, F.col("n")).otherwise(0))
        state = stored(open_queries.join(found.groupBy("query").agg(within.alias("n"), F.count("*").alias("codes")), "query", "left"))
        done = (F.coalesce("n", F.lit(0)) >= most) | (F.coalesce("codes", F.lit(0)) >= rows)
        complete.append(found.join(state.where(done), "query", "left_semi"))
        open_queries = stored(state.where(~done).select("query"))
        if open_queries.isEmpty():
            break
    else:
        complete.append(found.join(open_queries, "query", "left_semi"))
    result = complete[0]
    for part in complete[1:]:
        result = result.union(part)

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).dropna().distinct()
    pairs = (
        asked.join(result.select("query", "code", "distance"), "query")
        .join(nodes, "code")
        .select("query_id", "distance", F.explode("ids").alias("vec_id"))
        .where("vec_id <> query_id")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def _segments(code: str, segments: list[tuple[int, int]]) -> F.Column:
    return F.array(*[F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in segments])


def _look_up(queries: DataFrame, index: DataFrame, segments: list[tuple[int, int]], changed: int) -> DataFrame:
    """Codes that have a segment with exactly ``changed`` other bits than the query's and none with fewer, each once."""
    probes = None
    for k, (a, b) in enumerate(segments):
        if changed > b - a:
            continue
        masks = [sum(1 << bit for bit in bits) for bits in combinations(range(b - a), changed)]
        own = F.shiftrightunsigned("query", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        flipped = F.explode(F.lit(np.array(masks, np.int64))).alias("mask")
        part = queries.select("query", own.alias("own"), flipped).select("query", F.lit(k).alias("segment"), F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        probes = part if probes is None else probes.union(part)
    other = F.col("query").bitwiseXOR(F.col("code"))
    differ = [F.bit_count(F.shiftrightunsigned(other, a).bitwiseAND(F.lit((1 << (b - a)) - 1))) for a, b in segments]
    first = F.array_position(F.array(*differ), F.array_min(F.array(*differ))) - 1  # a pair is kept where its closest segment finds it
    # Each query gives hundreds of probes, which Spark's estimate of their size doesn't see: without the hint it would broadcast them.
    found = probes.hint("merge").join(index, ["segment", "value"]).where(first == F.col("segment"))
    return found.select("query", "code", F.bit_count(other).alias("distance"), "n", "least")
