"""Tables with typed columns from stored query results.

Query results are kept as pages of text cells with a list of declared columns per
execution.  :func:`report_history` collects the results of the shop's three reports
over all their runs; :func:`store_typed_results` stores every other result as a table
with one typed column for each declared column.

A cell is read exactly or not at all: a number that doesn't fit its type, a
malformed date or broken JSON rejects the row instead of becoming a silent NULL.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.schemas import LINE_STRUCT

# Column names of each report, in order.
REPORTS = {
    "daily_earnings": ("order_date", "total"),
    "top_order": ("order_id", "customer_id", "customer_name", "total", "items"),
    "item_count": ("total_items",),
}
LINES = f"array<{LINE_STRUCT.simpleString()}>"
REPORT_TYPES = {
    "order_date": "date",
    "total": "decimal(31,2)",
    "order_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "items": LINES,
    "total_items": "bigint",
}
# Spark's type for each declared one; a decimal may name its own precision.
DECLARED_TYPES = {
    "varchar": "string",
    "char": "string",
    "string": "string",
    "boolean": "boolean",
    "tinyint": "int",
    "smallint": "int",
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "float": "double",
    "real": "double",
    "double": "double",
    "decimal": "decimal(38,10)",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "array": "variant",
}
_PLACE = ["execution_id", "page_no", "row_no"]


def spark_type(declared: str) -> str | None:
    """Spark's type for a declared column type, or None if it is unknown."""
    base = re.match(r"\s*([a-z]+)", declared.lower())
    own = re.fullmatch(r"\s*decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*", declared.lower())
    if own and int(own[2]) <= int(own[1]) <= 38:
        return f"decimal({own[1]},{own[2]})"
    return DECLARED_TYPES.get(base[1]) if base else None


def read_cell(cell: Column, kind: str) -> Column:
    """The cell's value as ``kind``, or NULL if it can't be read exactly."""
    if kind == "string":
        return cell
    if kind == "boolean":
        return F.when(cell == "true", True).when(cell == "false", False)
    if kind in ("int", "bigint"):
        return F.when(cell.rlike(r"^[+-]?[0-9]+$"), cell.try_cast(kind))
    if kind == "double":
        return cell.try_cast("double")
    if kind.startswith("decimal"):
        scale = kind.rstrip(")").split(",")[1]
        value = cell.try_cast(kind)
        # Casting rounds; only digits that are zero may lie behind the scale.
        plain = cell.rlike(rf"^[+-]?[0-9]*(\.[0-9]{{0,{scale}}}0*)?$")
        return F.when(plain | (cell.try_cast("decimal(38,18)") == value), value)
    if kind == "date":
        return F.when(cell.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), cell.try_cast("date"))
    if kind == "timestamp_ntz":
        return cell.try_cast("timestamp_ntz")
    if kind == "variant":
        return F.try_parse_json(cell)
    raise ValueError(f"no reader for {kind}")


def read_lines(cell: Column) -> Column:
    """A JSON array of order lines as typed records, or NULL if it isn't one.

    Numbers are read as text first, so one that doesn't fit its type is seen.
    The second element tells that nothing follows the array.
    """
    names = [f.name for f in LINE_STRUCT.fields]
    texts = f"array<array<struct<{','.join(f'{n}:string' for n in names)}>>>"
    parsed = F.from_json(F.concat(F.lit("["), cell, F.lit(",null]")), texts)
    lines = F.get(parsed, F.lit(0))
    kinds = {f.name: f.dataType.simpleString() for f in LINE_STRUCT.fields}
    typed = F.transform(lines, lambda r: F.struct(*[r[n].try_cast(kinds[n]).alias(n) for n in names]))
    whole = F.forall(lines, lambda r: F.forall(F.array(*[r[n].isNull() | r[n].try_cast(kinds[n]).isNotNull() for n in names]), lambda ok: ok))
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1)).isNull() & cell.rlike(r"^\s*\[") & whole, typed)


def _layouts(columns: DataFrame) -> DataFrame:
    """The declared columns of each execution by ordinal: a few entries, however long its result is."""
    column = F.struct("ordinal", "name", "type")
    return columns.groupBy("execution_id").agg(F.array_sort(F.collect_set(column)).alias("layout"))


def _result_rows(pages: DataFrame) -> DataFrame:
    """All rows but the header, which only the first page has."""
    return pages.where((F.col("page_no") != 1) | (F.col("row_no") != 1))


def _cell(ordinal: Column | int) -> Column:
    return F.nullif(F.get(F.col("cells"), ordinal - 1 if isinstance(ordinal, Column) else F.lit(ordinal - 1)), F.lit(""))


def _ordinal(name: str) -> Column:
    """The place of the column called ``name``."""
    return F.get(F.filter("layout", lambda c: c["name"] == name), F.lit(0))["ordinal"]


def _beyond(ordinals: Column) -> Column:
    """Whether a cell that isn't empty has no column."""
    return F.size(F.filter("cells", lambda c, i: (c != "") & ~F.array_contains(ordinals, i + 1))) > 0


def report_history(pages: DataFrame, columns: DataFrame) -> DataFrame:
    """Every result row of all past report runs in one table with typed columns.

    A run belongs to a report by its column names.  ``rejected`` rows keep their place
    and have no values.
    """
    names = F.transform("layout", lambda c: c["name"])
    report = None
    for name, own in REPORTS.items():
        is_own = names == F.array(*[F.lit(c) for c in own])
        report = F.when(is_own, name) if report is None else report.when(is_own, name)
    runs = _layouts(columns).withColumn("report", report).where(F.col("report").isNotNull())
    rows = _result_rows(pages).join(runs, "execution_id")
    cells = {c: _cell(_ordinal(c)).alias(c) for c in REPORT_TYPES}
    bad = _beyond(F.transform("layout", lambda c: c["ordinal"])).alias("beyond")
    rows = rows.select(*_PLACE, "report", bad, *cells.values())
    read = {c: read_lines(F.col(c)) if kind == LINES else read_cell(F.col(c), kind) for c, kind in REPORT_TYPES.items()}
    rows = rows.select(*_PLACE, "report", "beyond", *[F.struct(F.col(c).alias("cell"), v.alias("value")).alias(c) for c, v in read.items()])
    rejected = F.col("beyond")
    for c in read:
        rejected = rejected | (F.col(f"{c}.cell").isNotNull() & F.col(f"{c}.value").isNull())
    rows = rows.withColumn("rejected", F.coalesce(rejected, F.lit(False)))
    return rows.select(*_PLACE, "report", "rejected", *[F.when(~F.col("rejected"), F.col(f"{c}.value")).alias(c) for c in read])


def unknown_columns(columns: DataFrame) -> DataFrame:
    """The declared columns whose type has no counterpart here."""
    base = F.regexp_extract(F.lower("type"), r"^\s*([a-z]+)", 1)
    return columns.where(~base.isin(*DECLARED_TYPES)).select("execution_id", "ordinal", "name", "type").distinct()


def store_typed_results(pages: DataFrame, columns: DataFrame, root: str) -> dict[str, str]:
    """Store every result that is no report as typed rows under ``root``.

    Results with the same declared columns share a table, ``root/tables/<layout>``, named
    by a hash of these columns; its rows carry their execution, page and row number as
    ``_execution_id``, ``_page_no`` and ``_row_no``.  Rows with a cell that can't be read go to
    ``root/rejected`` with their text.  Columns of unknown type are listed in
    ``root/unknown_columns`` and keep their text.  Only the distinct layouts reach the
    driver, one for each kind of query.  Returns the columns of each table by its folder.
    """
    layouts = _layouts(columns)
    names = F.transform("layout", lambda c: c["name"])
    layouts = layouts.where(~F.array_join(names, ",").isin(*[",".join(own) for own in REPORTS.values()]))
    layouts = layouts.select("execution_id", F.to_json("layout").alias("layout"))
    rows = _result_rows(pages).join(layouts, "execution_id")
    tables, rejected = {}, None
    for (text,) in layouts.select("layout").distinct().collect():
        layout, values, good, used = json.loads(text), [], F.lit(True), set()
        for column in layout:
            cell, kind = _cell(int(column["ordinal"])), spark_type(column["type"]) or "string"
            value = read_cell(cell, kind)
            good = good & (cell.isNull() | value.isNotNull())
            name = re.sub(r"[ ,;{}()\n\t=`]", "_", column["name"])
            name = f"{name}_{column['ordinal']}" if name.lower() in used else name
            used.add(name.lower())
            values.append(value.alias(name))
        good = good & ~_beyond(F.array(*[F.lit(int(c["ordinal"])) for c in layout]))
        own = rows.where(F.col("layout") == text).withColumn("_good", F.coalesce(good, F.lit(False)))
        folder = f"{root}/tables/{hashlib.sha256(text.encode()).hexdigest()[:16]}"
        place = [F.col(c).alias(f"_{c}") for c in _PLACE]
        own.where("_good").select(*place, *values).write.mode("overwrite").parquet(folder)
        tables[folder] = ", ".join(f"{c['name']} {c['type']}" for c in layout)
        refused = own.where("not _good").select(*_PLACE, "cells")
        rejected = refused if rejected is None else rejected.unionByName(refused)
    if rejected is not None:
        rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    unknown_columns(columns).write.mode("overwrite").parquet(f"{root}/unknown_columns")
    return tables
