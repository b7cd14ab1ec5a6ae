"""Estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keyfold.operators import analytics
from keyfold.operators.entities import order_view, snapshot_rows
from keyfold.plans import job


def test_daily_customers_within_five_percent(spark, sf001):
    est = {r["order_date"]: r["customers"] for r in job("approx_daily_customers")(spark, sf001).collect()}
    rows = snapshot_rows(spark.read.parquet(f"{sf001}/order_snapshot.parquet"))
    exact = {
        r["order_date"]: r["n"]
        for r in order_view(rows)
        .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("order_date")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_hit_allowed_ranks(spark, sf001):
    rows = snapshot_rows(spark.read.parquet(f"{sf001}/order_snapshot.parquet"))
    totals = analytics.order_totals(rows).where(F.col("order_date").isNotNull() & F.col("total").isNotNull())
    per_day = {
        r["order_date"]: sorted(r["t"])
        for r in totals.groupBy("order_date").agg(F.collect_list("total").alias("t")).collect()
    }
    got = job("approx_order_total_quantiles")(spark, sf001).collect()
    assert {r["order_date"] for r in got} == set(per_day)
    for r in got:
        values = per_day[r["order_date"]]
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(rank - math.ceil(q * n)) <= 0.01 * n + 1 for rank in ranks), (r, col)


def test_heavy_hitters_bounds(spark, sf001):
    rows = snapshot_rows(spark.read.parquet(f"{sf001}/order_snapshot.parquet"))
    lines = rows.where(F.col("ENTITY_TYPE") == "ORDER_ITEM")
    units = {r["itemId"]: r["u"] for r in lines.groupBy("itemId").agg(F.sum("quantity").alias("u")).collect()}
    total = float(sum(u for u in units.values() if u is not None))
    units = {k: None if v is None else float(v) for k, v in units.items()}
    got = {r["item_id"]: r["units"] for r in job("approx_top_items")(spark, sf001).collect()}
    for item, u in units.items():
        if u is not None and u >= 0.015 * total:
            assert item in got
        if u is None or u < 0.005 * total:
            assert item not in got
    assert all(abs(got[i] - units[i]) <= 0.005 * total for i in got)


def test_estimated_item_count_above_exact_bound(spark, scratch_dir):
    # Writes for 5,000 made-up items: above the bound, the HLL estimate is returned.
    writes = spark.range(5000).select(
        F.concat(F.lit("item-"), F.col("id").cast("string")).alias("item_id"),
        F.lit("PUT").alias("op"),
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("write_ts"),
        F.col("id").alias("seq"),
        F.lit("Books").alias("category"),
        F.lit("n").alias("name"),
        F.lit(1).cast("decimal(10,2)").alias("price"),
    )
    writes.write.parquet(f"{scratch_dir}/item_writes.parquet")
    got = job("approx_item_count_incremental")(spark, scratch_dir).collect()[0]["total_items"]
    assert abs(got - 5000) <= 0.05 * 5000
