"""Typed tables from stored text results (all cells here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest

from keyfold.plans import result_jobs
from keyfold.sources.result_tables import REPORTS, report_history, spark_type, store_typed_results
from oracle import canon

PAGES = "execution_id string, page_no int, row_no int, cells array<string>"
COLUMNS = "execution_id string, ordinal int, name string, type string"


def read(name: str, cell: str):
    """The value of a cell, or an error."""
    if name == "order_date":
        return dt.date(*map(int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", cell).groups()))
    if name == "total":
        value = Decimal(cell)
        assert value == value.quantize(Decimal("0.01"))
        return value
    if name == "total_items":
        return int(cell)
    if name == "items":
        return [{k: line.get(k) for k in ("item_id", "item_name", "quantity", "price")} for line in json.loads(cell)]
    return cell


def expected_history(pages: list, columns: list) -> list[tuple]:
    layout: dict[str, list] = {}
    for c in sorted(columns, key=lambda c: c[1]):
        layout.setdefault(c[0], []).append((c[1], c[2]))
    names = ["order_date", "total", "order_id", "customer_id", "customer_name", "items", "total_items"]
    out = []
    for execution, page, row, cells in pages:
        own = layout.get(execution, [])
        report = next((r for r, c in REPORTS.items() if c == tuple(n for _, n in own)), None)
        if report is None or (page, row) == (1, 1):
            continue
        values, rejected = dict.fromkeys(names), False
        try:
            for k, cell in enumerate(cells, 1):
                if cell:
                    name = dict(own)[k]
                    values[name] = read(name, cell)
        except (KeyError, ValueError, AttributeError, AssertionError, InvalidOperation, TypeError):
            values, rejected = dict.fromkeys(names), True
        out.append(tuple(canon(v) for v in (execution, page, row, report, rejected, *values.values())))
    return sorted(out, key=repr)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_of_stored_results(spark, request, scratch_dir, folder):
    tables_dir = request.getfixturevalue(folder)
    pages, columns = (spark.read.parquet(f"{tables_dir}/{n}.parquet").collect() for n in ("result_pages", "result_columns"))
    found = result_jobs.report_history(spark, tables_dir, out_root=scratch_dir)
    assert rows_of(found) == expected_history(pages, columns) and found.count() > 20
    assert spark.read.parquet(f"{scratch_dir}/unread").count() == found.where("rejected").count()


def test_cells_that_cannot_be_read_reject_their_row(spark):
    columns = [("d", 1, "order_date", "date"), ("d", 2, "total", "decimal"), ("n", 1, "total_items", "bigint")]
    columns += [("t", k, n, "varchar") for k, n in enumerate(REPORTS["top_order"], 1)] + [("x", 1, "total", "decimal"), ("x", 2, "order_date", "date")]
    cells = [["2025-11-01", "12.50"], ["2025-11-31", "1"], ["1 Nov 2025", "1"], ["2025-11-01", "12.505"], ["", None], ["2025-11-01", "1.5000"]]
    cells += [["2025-11-01", "99999999999999999999999999999.99"], ["2025-11-01", "999999999999999999999999999999"], ["2025-11-01"], ["2025-11-01", "1", "more"], ["2025-11-01", "1", ""]]
    pages = [("d", 2, k, c) for k, c in enumerate(cells)] + [("d", 1, 1, ["order_date", "total"]), ("x", 1, 2, ["1", "2025-11-01"])]
    pages += [("n", 1, k, [c]) for k, c in enumerate(["total_items", "7", "-3", "9223372036854775808", "seven"], 1)]
    line = '{"item_id":"a","item_name":"ü \\"b\\"","quantity":2,"price":7.5}'
    items = [f"[{line},{line}]", "[]", "[{}]", f"[{line}", f"[{line}] more", '[{"item_id":"a","quantity":99999999999}]', '[{"item_id":"a","quantity":"many"}]']
    pages += [("t", 1, k, ["o", "c", " Ada ", "3.00", i]) for k, i in enumerate(items, 2)]
    found = report_history(spark.createDataFrame(pages, PAGES), spark.createDataFrame(columns, COLUMNS))
    rejected = {(r.execution_id, r.row_no) for r in found.where("rejected").collect()}
    assert rejected == {("d", 1), ("d", 2), ("d", 3), ("d", 7), ("d", 9), ("n", 4), ("n", 5), ("t", 5), ("t", 6), ("t", 7), ("t", 8)}
    values = {(r.execution_id, r.row_no): r for r in found.collect()}
    assert ("x", 2) not in values and values["t", 2].customer_name == " Ada "
    assert [tuple(x) for x in values["t", 2]["items"]] == [("a", 'ü "b"', 2, 7.5)] * 2
    assert [tuple(x) for x in values["t", 4]["items"]] == [(None,) * 4] and values["t", 3]["items"] == []


def test_other_results_become_typed_tables(spark, scratch_dir):
    kinds = ["varchar", "boolean", "integer", "decimal(12,3)", "timestamp", "array", "map", "double"]
    columns = [(e, k, "same" if k < 3 else f"col {k}", kind) for e in ("a", "b") for k, kind in enumerate(kinds, 1)]
    good = ["text", "true", "5", "1.250", "2025-11-01 10:00:00.123", '[1,{"a":"b"}]', "{k=v}", "0.5"]
    pages = [(e, 1, 1, ["header"]) for e in ("a", "b")] + [("a", 1, 2, good), ("b", 1, 2, [None] * 8), ("b", 1, 3, ["", "maybe"])]
    tables = store_typed_results(spark.createDataFrame(pages, PAGES), spark.createDataFrame(columns, COLUMNS), scratch_dir)
    (folder,) = tables
    table = spark.read.parquet(folder)
    types = [f.dataType.simpleString() for f in table.schema.fields[3:]]
    assert types == ["string", "boolean", "int", "decimal(12,3)", "timestamp_ntz", "variant", "string", "double"]
    row = table.where("_execution_id = 'a'").selectExpr("same", "same_2", "col_4", "variant_get(col_6, '$[1].a', 'string') AS inner", "col_7").first()
    assert tuple(row) == ("text", True, Decimal("1.250"), "b", "{k=v}")
    assert table.count() == 2
    assert [r.row_no for r in spark.read.parquet(f"{scratch_dir}/rejected").collect()] == [3]
    assert {r["type"] for r in spark.read.parquet(f"{scratch_dir}/unknown_columns").collect()} == {"map"}
    assert spark_type("map(varchar, bigint)") is None and spark_type(" DECIMAL(10, 2) ") == "decimal(10,2)"
