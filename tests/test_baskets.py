"""Items bought together, and whole orders, on small made-up snapshots."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from builders import line, order, rows_df
from keyfold.functions.lines import line_struct
from keyfold.operators.baskets import items_bought_together
from keyfold.operators.documents import daily_earnings_of_documents, order_documents, store_documents
from keyfold.operators.reports import daily_earnings
from oracle import canon

DAY = "2024-03-01T10:00:00.000Z"


def test_pairs_match_all_combinations(spark):
    """Orders of many sizes, cut into blocks of four items; the order names its lines twice, and some lines have no order."""
    draw, rows, contents = random.Random(4), [], {}
    for k in range(40):
        items = draw.sample([f"i{n}" for n in range(60)], draw.choice([0, 1, 2, 5, 9, 45]))
        rows += [line(f"o{k}", i, "x", 1, 1) for i in items + items[:3]]
        if k % 10:
            rows += [order(f"o{k}", c, DAY) for c in ("a", "b")]
            contents[f"o{k}"] = set(items)
    rows += [line(None, "i1", "x", 1, 1), line("o1", None, "x", 1, 1), order(None, "a", DAY)]
    both = Counter(pair for items in contents.values() for pair in combinations(sorted(items), 2))
    each = Counter(i for items in contents.values() for i in items)
    expected = {(a, b): (n, each[a], each[b]) for (a, b), n in both.items()}
    for block_items in (4, 256):
        found = items_bought_together(rows_df(spark, rows), block_items).collect()
        assert len(found) == len(expected)
        assert {(r.item_a, r.item_b): (r.orders, r.orders_a, r.orders_b) for r in found} == expected


def test_one_very_large_order_is_spread_over_tasks(spark):
    items = spark.range(3000).selectExpr("concat('i', id) AS itemId", "'o' AS orderId", "'ORDER_ITEM' AS ENTITY_TYPE")
    whole = items.unionByName(spark.sql("SELECT cast(null AS string) AS itemId, 'o' AS orderId, 'ORDER' AS ENTITY_TYPE"))
    assert items_bought_together(whole).count() == 3000 * 2999 // 2


def test_stored_orders_are_reported_without_a_join(spark, sf001, scratch_dir):
    rows = spark.read.parquet(f"{sf001}/order_snapshot.parquet").select("Item.*")
    stored = store_documents(order_documents(rows), "orders_for_test", f"{scratch_dir}/orders", buckets=4)
    report = daily_earnings_of_documents(stored)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    have = {tuple(canon(v) for v in r) for r in report.collect()}
    assert have == {tuple(canon(v) for v in r) for r in daily_earnings(rows, None).select("order_date", "total").collect()}
    by_order = stored.groupBy("orderId").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in by_order


def test_a_quantity_beyond_the_int_range_is_null(spark):
    lines = spark.sql("SELECT 'i' AS item_id, 'n' AS item_name, q AS quantity, 1.5 AS price FROM VALUES (3000000000BD), (7BD) AS t(q)")
    assert {r.line.quantity for r in lines.select(line_struct().alias("line")).collect()} == {None, 7}
