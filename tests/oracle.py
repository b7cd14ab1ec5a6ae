"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable form of a value from either engine."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, Decimal):
        if v == 0:
            return ("n", "0")
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("f", f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, str) and v[:1] in "{[" and v[-1:] in "}]":
        try:
            return ("j", canon(json.loads(v, parse_float=Decimal)))
        except ValueError:
            pass
    return ("s", str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(canon(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str) -> int:
    """Same column names and the same multiset of rows; returns the row count."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_sorted, d_sorted = sorted(s_rows, key=repr), sorted(d_rows, key=repr)
    if s_sorted != d_sorted:
        only_s = [r for r in s_sorted if r not in d_sorted][:5]
        only_d = [r for r in d_sorted if r not in s_sorted][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\n"
            f"only spark: {only_s}\nonly sql: {only_d}"
        )
    return len(s_rows)
