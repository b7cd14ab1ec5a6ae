"""As-of lookup: for each left row, the last right row of its key at or before its time.

Spark has no as-of join.  The obvious window over one key's whole history puts
a hot key (a best-selling item re-priced all day) into one task, so the lookup
is done in two levels instead:

1. rows of both sides are bucketed by (key, UTC day); inside a bucket a running
   ``last(..., ignorenulls)`` carries the newest right value forward to each
   left row, ordered by time with right rows first on ties;
2. each right bucket is summarised by its last value (``max_by``, computed
   partially per task), and a running ``last`` over the per-day summaries of a
   key - a few rows per key and day - gives the value carried into a bucket
   from earlier days.

A hot key is thus spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_last(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    right_order: Sequence[str],
    value: Column,
    out: str = "asof",
    right_key: str | None = None,
) -> DataFrame:
    """``left`` with column ``out``: ``value`` of the last right row with equal key and
    ``right_ts <= left_ts`` (ties broken by ``right_order``), NULL if there is none."""
    left_cols = left.columns
    lhs = left.select(
        F.col(key).alias("_k"),
        F.col(left_ts).cast("timestamp_ntz").alias("_t"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
    ).withColumn("_b", F.col("_t").cast("date"))
    rhs = right.select(
        F.col(right_key or key).alias("_k"),
        F.col(right_ts).cast("timestamp_ntz").alias("_t"),
        F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)]).alias("_ord"),
        value.alias("_v"),
    ).withColumn("_b", F.col("_t").cast("date"))
    value_type = rhs.schema["_v"].dataType
    order_type = rhs.schema["_ord"].dataType
    left_type = lhs.schema["_left"].dataType

    # 1. Within a (key, day) bucket: right rows sort before left rows at equal time.
    events = lhs.select(
        "_k", "_b", "_t", F.lit(1).alias("_tag"), F.lit(None).cast(order_type).alias("_ord"),
        F.lit(None).cast("struct<v:" + value_type.simpleString() + ">").alias("_cand"), "_left",
    ).unionByName(
        rhs.select(
            "_k", "_b", "_t", F.lit(0).alias("_tag"), "_ord",
            F.struct(F.col("_v").alias("v")).alias("_cand"),
            F.lit(None).cast(left_type).alias("_left"),
        )
    )
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_tag", "_ord").rowsBetween(
        Window.unboundedPreceding, 0
    )
    matched = events.withColumn("_same_day", F.last("_cand", ignorenulls=True).over(in_bucket)).where(
        F.col("_tag") == 1
    )

    # 2. The value carried into each bucket from earlier days of the key.
    day_last = rhs.groupBy("_k", "_b").agg(
        F.max_by(F.struct(F.col("_v").alias("v")), F.struct("_t", "_ord")).alias("_cand")
    )
    needed = lhs.select("_k", "_b").distinct()
    timeline = needed.select(
        "_k", "_b", F.lit(0).alias("_tag"),
        F.lit(None).cast("struct<v:" + value_type.simpleString() + ">").alias("_cand"),
    ).unionByName(day_last.select("_k", "_b", F.lit(1).alias("_tag"), "_cand"))
    earlier = Window.partitionBy("_k").orderBy("_b", "_tag").rowsBetween(
        Window.unboundedPreceding, 0
    )
    carried = (
        timeline.withColumn("_carry", F.last("_cand", ignorenulls=True).over(earlier))
        .where(F.col("_tag") == 0)
        .select("_k", "_b", "_carry")
    )

    joined = matched.join(carried, ["_k", "_b"], "left")
    found = F.coalesce(F.col("_same_day"), F.col("_carry"))
    return joined.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols], found.getField("v").alias(out)
    )


def neighbours(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """``df`` with the ``value`` of the previous and the next row of the same key.

    Rows are ordered by ``(ts, *order)``.  Adds ``prev_value``, ``next_value``
    and ``has_prev`` / ``has_next`` (a neighbour may exist with a NULL value).
    As in :func:`asof_last`, a key's rows are windowed per (key, UTC day) and
    the neighbours across day boundaries come from per-day first and last rows,
    so no task ever holds a hot key's whole history.
    """
    ordering = [F.col(ts), *[F.col(c) for c in order]]
    staged = df.withColumn("_b", F.col(ts).cast("date")).withColumn("_v", value)
    in_day = Window.partitionBy(key, "_b").orderBy(*ordering)
    local = (
        staged.withColumn("_prev_in_day", F.lag(F.struct(F.col("_v").alias("v"))).over(in_day))
        .withColumn("_next_in_day", F.lead(F.struct(F.col("_v").alias("v"))).over(in_day))
    )
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(ordering)])
    days = staged.groupBy(key, "_b").agg(
        F.min_by(F.struct(F.col("_v").alias("v")), rank).alias("_first"),
        F.max_by(F.struct(F.col("_v").alias("v")), rank).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_b")
    edges = days.select(
        key,
        "_b",
        F.lag("_last").over(across).alias("_prev_day_last"),
        F.lead("_first").over(across).alias("_next_day_first"),
    )
    joined = local.join(edges, [key, "_b"])
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    nxt = F.coalesce(F.col("_next_in_day"), F.col("_next_day_first"))
    return joined.select(
        *df.columns,
        prev.getField("v").alias("prev_value"),
        nxt.getField("v").alias("next_value"),
        prev.isNotNull().alias("has_prev"),
        nxt.isNotNull().alias("has_next"),
    )


def running_max_before(
    df: DataFrame, key: str, position: Column, bucket: Column, value: str, out: str
) -> DataFrame:
    """``df`` with ``out``: the greatest ``value`` among rows of the same key at an
    earlier ``position``; NULL for a key's first row.

    ``bucket`` must increase with ``position`` (for example the file and a
    range of row numbers).  Inside a (key, bucket) a running window gives the
    maximum so far; the maxima of earlier buckets come from one row per
    (key, bucket), so a hot key is spread over all of its buckets.
    """
    staged = df.withColumn("_pos", position).withColumn("_bkt", bucket)
    in_bucket = Window.partitionBy(key, "_bkt").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = staged.withColumn("_local_max", F.max(value).over(in_bucket))
    per_bucket = staged.groupBy(key, "_bkt").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, "_bkt", F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = local.join(carried, [key, "_bkt"])
    return joined.select(
        *df.columns,
        F.greatest(F.col("_local_max"), F.col("_carry")).alias(out),
    )
