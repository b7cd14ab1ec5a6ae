"""Small hand-made tables for the worked cases (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from keyfold.schemas import CUSTOMER_ORDER, CUSTOMER_ORDER_ROW, ITEM_ROW

ROW_FIELDS = [f.name for f in CUSTOMER_ORDER_ROW.fields]


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def customer(cid, name, email="x@example.com", date="2024-01-01T00:00:00.000Z"):
    pk = f"CUSTOMER#{cid}"
    return dict(PK=pk, SK=pk, customerId=cid, date=date, ENTITY_TYPE="CUSTOMER", email=email, name=name)


def order(oid, cid, date):
    return dict(
        PK=f"CUSTOMER#{cid}", SK=f"ORDER#{oid}", customerId=cid, date=date, ENTITY_TYPE="ORDER", orderId=oid
    )


def line(oid, iid, name, price, qty, date="2024-03-01T00:00:00.000Z"):
    return dict(
        PK=f"ORDER#{oid}",
        SK=f"ORDER_ITEM#{iid}",
        date=date,
        ENTITY_TYPE="ORDER_ITEM",
        orderId=oid,
        itemId=iid,
        itemName=name,
        price=d(price),
        quantity=d(qty),
    )


def as_row(values: dict) -> tuple:
    return tuple(values.get(f) for f in ROW_FIELDS)


def rows_df(spark, rows: list[dict]):
    return spark.createDataFrame([as_row(r) for r in rows], CUSTOMER_ORDER_ROW)


def snapshot_df(spark, rows: list[dict]):
    schema = CUSTOMER_ORDER.full_envelope
    return spark.createDataFrame([(as_row(r),) for r in rows], schema)


def log_df(spark, records: list[tuple]):
    """Records ``(write_ts, seq, old_row_or_None, new_row_or_None)``; keys from either image."""
    out = []
    for ts, seq, old, new in records:
        image = new or old
        out.append(
            (
                image["PK"],
                image["SK"],
                ts,
                seq,
                None if old is None else as_row(old),
                None if new is None else as_row(new),
            )
        )
    return spark.createDataFrame(out, CUSTOMER_ORDER.change_log_schema())


ITEM_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("write_ts", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]
)


def writes_df(spark, writes: list[tuple]):
    """Writes ``(item_id, op, minute, seq, category, name, price)``."""
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [
            (i, op, base + dt.timedelta(minutes=m), s, c, n, d(p))
            for i, op, m, s, c, n, p in writes
        ],
        ITEM_WRITES_SCHEMA,
    )


def items_df(spark, items: list[tuple]):
    return spark.createDataFrame([((i, c, n, d(p)),) for i, c, n, p in items], T.StructType([T.StructField("Item", ITEM_ROW)]))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

