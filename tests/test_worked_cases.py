"""Hand-worked cases: snapshot reports, change-based reports, item counts, windows, sink.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from builders import customer, items_df, line, log_df, order, rows_df, snapshot_df, ts, writes_df
from keyfold.operators import changes, history, reports
from keyfold.operators.entities import new_images, snapshot_rows
from keyfold.sources import results
from keyfold.functions.names import camel_case

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


@pytest.fixture(scope="module")
def shop_rows():
    return [
        customer("c1", "Ada"),
        customer("c2", "Bo"),
        order("o1", "c1", "2024-03-01T00:00:00.000Z"),
        line("o1", "i1", "Pen", 10, 2),
        line("o1", "i2", "Book", 5.5, 4),
        order("o2", "c2", "2024-03-01T23:59:59.999Z"),
        line("o2", "i1", "Pen", 10, 3),
        order("o3", "c1", "2024-03-02T00:00:00.000Z"),
        line("o3", "i2", "Book", 5.5, 1),
        order("o4", "c2", "2024-03-01T12:00:00.000Z"),
        order("o5", "c9", "2024-03-01T08:00:00.000Z"),
        line("o5", "i3", "Lamp", 100, 1),
        line("o9", "i1", "Pen", 10, 1),
    ]


def test_snapshot_earnings_by_day(spark, shop_rows):
    rows = snapshot_rows(snapshot_df(spark, shop_rows))
    assert reports.daily_earnings(rows, D1).collect()[0]["total"] == Decimal("172.00")
    assert reports.daily_earnings(rows, D2).collect()[0]["total"] == Decimal("5.50")
    assert reports.daily_earnings(rows, D3).count() == 0


def test_snapshot_top_order(spark, shop_rows):
    rows = snapshot_rows(snapshot_df(spark, shop_rows))
    top = reports.top_order(rows, D1).collect()
    assert len(top) == 1
    r = top[0]
    assert (r["order_id"], r["customer_id"], r["customer_name"], r["total"]) == ("o1", "c1", "Ada", Decimal("42.00"))
    assert [i["item_id"] for i in r["items"]] == ["i1", "i2"]
    assert reports.top_order(rows, D3).count() == 0


def test_item_count_and_empty_table(spark):
    items = snapshot_rows(items_df(spark, [("i1", "Books", "Pen", 1), ("i2", None, None, None), ("i3", "Books", "Lamp", 3)]))
    assert reports.item_count(items).collect()[0]["total_items"] == 3
    assert reports.item_count(items.limit(0)).collect()[0]["total_items"] == 0


def _base_records():
    c1 = customer("c1", "Ada", "a@example.com")
    o1 = order("o1", "c1", "2024-03-01T00:00:00.000Z")
    l1, l2 = line("o1", "i1", "Pen", 10, 2), line("o1", "i2", "Book", 5.5, 4)
    t = ts("2024-03-01 09:00:00")
    return c1, o1, l1, l2, [(t, 1, None, c1), (t, 2, None, o1), (t, 3, None, l1), (t, 4, None, l2)]


def _reports(spark, records):
    log = log_df(spark, records)
    images = new_images(log)
    r4 = reports.daily_earnings(images, D1, distinct=True).collect()
    r5 = reports.top_order(images, D1, distinct=True).collect()
    cur = reports.daily_earnings(changes.state_as_of(log, ["PK", "SK"]), D1).collect()
    return (
        r4[0]["total"] if r4 else None,
        (r5[0]["total"], len(r5[0]["items"]), r5[0]["customer_name"]) if r5 else None,
        cur[0]["total"] if cur else None,
    )


@pytest.mark.parametrize(
    "case, expected",
    [
        ("repeat", (Decimal("42.00"), (Decimal("42.00"), 2, "Ada"), Decimal("42.00"))),
        ("quantity", (Decimal("72.00"), (Decimal("72.00"), 3, "Ada"), Decimal("52.00"))),
        ("delete_line", (Decimal("42.00"), (Decimal("42.00"), 2, "Ada"), Decimal("20.00"))),
        ("delete_order", (Decimal("42.00"), (Decimal("42.00"), 2, "Ada"), None)),
        ("email", (Decimal("42.00"), (Decimal("84.00"), 4, "Ada"), Decimal("42.00"))),
        ("rename", (Decimal("42.00"), (Decimal("42.00"), 2, "Ada"), Decimal("42.00"))),
    ],
)
def test_change_based_reports_keep_every_version(spark, case, expected):
    c1, o1, l1, l2, records = _base_records()
    t = ts("2024-03-01 10:00:00")
    if case == "repeat":
        records += records
    elif case == "quantity":
        records.append((t, 5, l1, dict(l1, quantity=Decimal(3))))
    elif case == "delete_line":
        records.append((t, 5, l2, None))
    elif case == "delete_order":
        records.append((t, 5, o1, None))
    elif case == "email":
        records.append((t, 5, c1, dict(c1, email="b@example.com")))
    elif case == "rename":
        records.append((t, 5, c1, dict(c1, name="Eve")))
    assert _reports(spark, records) == expected


def test_item_counts_change_based_and_live(spark):
    writes = writes_df(
        spark,
        [
            ("a", "PUT", 1, 1, "Books", "A", 1),
            ("b", "PUT", 1, 2, "Books", "B", 1),
            ("b", "UPDATE", 2, 3, "Books", "B2", 2),
            ("c", "PUT", 1, 4, "Books", "C", 1),
            ("c", "DELETE", 2, 5, None, None, None),
            ("d", "UPDATE", 1, 6, "Books", "D", 1),
            ("e", "PUT", 1, 7, "Books", "E", 1),
            ("e", "DELETE", 2, 8, None, None, None),
            ("e", "PUT", 3, 9, "Books", "E", 1),
            ("f", "DELETE", 1, 10, None, None, None),
            ("g", "PUT", 1, 11, "Books", "G", 1),
            ("g", "DELETE", 2, 12, None, None, None),
        ],
    )
    records = changes.capture_item_changes(writes)
    assert reports.insert_item_count(records).collect()[0]["total_items"] == 5
    assert changes.apply_item_writes(writes).count() == 4


def test_capture_changes_images(spark):
    writes = writes_df(
        spark,
        [
            ("x", "UPDATE", 1, 1, "Books", "X", 1),
            ("x", "DELETE", 2, 2, None, None, None),
            ("x", "DELETE", 3, 3, None, None, None),
            ("x", "PUT", 4, 4, "Clothing", "X2", 2),
            ("x", "PUT", 4, 4, "Clothing", "X2", 2),
        ],
    )
    rec = {r["seq"]: r for r in changes.capture_item_changes(writes).collect()}
    assert sorted(rec) == [1, 2, 4]
    assert rec[1]["OldImage"]["itemId"] == "x" and rec[1]["OldImage"]["name"] is None
    assert rec[2]["NewImage"] is None and rec[2]["OldImage"]["name"] == "X"
    assert rec[4]["OldImage"] is None and rec[4]["NewImage"]["name"] == "X2"


def test_export_windows(spark):
    runs = spark.createDataFrame(
        [
            ("CustomerOrder", "INCREMENTAL_EXPORT", ts("2024-03-01 20:00:00"), None),
            ("Item", "INCREMENTAL_EXPORT", ts("2024-03-01 20:00:00"), ts("2024-02-10 09:00:00")),
            ("CustomerOrder", "INCREMENTAL_EXPORT", ts("2024-03-02 20:00:00"), ts("2024-03-02 09:30:00")),
            ("Item", "INCREMENTAL_EXPORT", ts("2024-03-03 08:00:00"), ts("2024-03-03 09:00:00")),
            ("Item", "FULL_EXPORT", ts("2024-03-01 20:00:00"), None),
        ],
        "table_name string, export_type string, run_ts timestamp_ntz, earliest_restorable timestamp_ntz",
    )
    out = {(r["table_name"], r["run_ts"]): r for r in history.export_windows(runs).collect()}
    assert len(out) == 4
    assert out[("CustomerOrder", ts("2024-03-01 20:00:00"))]["window_start"] == ts("2024-03-01 00:00:00")
    assert out[("Item", ts("2024-03-01 20:00:00"))]["window_start"] == ts("2024-03-01 00:00:00")
    assert out[("CustomerOrder", ts("2024-03-02 20:00:00"))]["window_start"] == ts("2024-03-02 09:30:00")
    assert out[("Item", ts("2024-03-03 08:00:00"))]["valid"] is False


def test_camel_case_names():
    assert camel_case("order_date") == "orderDate"
    assert camel_case("orderId") == "orderid"
    assert camel_case("_col4") == "Col4"
    assert camel_case("a__b") == "aB"


def test_result_pages_shaping(spark):
    pages = spark.createDataFrame(
        [
            ("e1", 1, 1, ["order_date", "total_items", "customer_name", "is_new", "orderId", "items"]),
            ("e1", 1, 2, ["2024-03-01", "0", "", "TRUE", "o1", '[{"item_id": "i1"}]']),
            ("e2", 1, 1, ["attrs"]),
            ("e2", 1, 2, ["{a=1}"]),
        ],
        "execution_id string, page_no int, row_no int, cells array<string>",
    )
    columns = spark.createDataFrame(
        [
            ("e1", 1, "order_date", "date"),
            ("e1", 2, "total_items", "bigint"),
            ("e1", 3, "customer_name", "varchar"),
            ("e1", 4, "is_new", "boolean"),
            ("e1", 5, "orderId", "varchar"),
            ("e1", 6, "items", "array"),
            ("e2", 1, "attrs", "map"),
        ],
        "execution_id string, ordinal int, name string, type string",
    )
    out = {r["execution_id"]: r for r in results.decode_result_pages(pages, columns).collect()}
    assert json.loads(out["e1"]["json"]) == {
        "orderDate": "2024-03-01T00:00:00.000Z",
        "totalItems": 0,
        "isNew": False,
        "orderid": "o1",
        "items": [{"item_id": "i1"}],
    }
    assert out["e2"]["failed"] is True and out["e2"]["json"] is None


def test_report_json_leaves_null_out(spark):
    df = spark.createDataFrame(
        [(D1, Decimal("1.50")), (D2, None)], "order_date date, total decimal(31,2)"
    )
    got = {r["order_date"]: json.loads(r["json"]) for r in results.report_json(df, ["order_date"]).collect()}
    assert got[D1] == {"orderDate": "2024-03-01T00:00:00.000Z", "total": 1.5}
    assert got[D2] == {"orderDate": "2024-03-02T00:00:00.000Z"}


def test_state_as_of_with_base_and_late_rows(spark):
    c1 = customer("c1", "Ada")
    c2 = customer("c2", "Bo")
    base = rows_df(spark, [c1, c2])
    log = log_df(
        spark,
        [
            (ts("2024-03-02 10:00:00"), 2, c1, None),
            (ts("2024-03-01 10:00:00"), 1, c1, dict(c1, name="Ann")),
            (ts("2024-03-01 10:00:00"), 1, c1, dict(c1, name="Ann")),
            (ts("2024-03-03 10:00:00"), 3, None, customer("c3", "Cy")),
        ],
    )
    at = ts("2024-03-01 12:00:00")
    names = {r["customerId"]: r["name"] for r in changes.state_as_of(log, ["PK", "SK"], at, base).collect()}
    assert names == {"c1": "Ann", "c2": "Bo"}
    later = {r["customerId"] for r in changes.state_as_of(log, ["PK", "SK"], None, base).collect()}
    assert later == {"c2", "c3"}
