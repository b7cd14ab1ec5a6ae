"""Table descriptions, row schemas and export envelopes.

A keyed table is described by its name, its key columns and its row schema, so
that the change and export operators work for any keyed table.  The shop's two
tables are instances: ``CustomerOrder`` (single-table design keyed by PK, SK)
and ``Item`` (the catalog, keyed by itemId).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Row of the single-table CustomerOrder design, in stored spelling.
CUSTOMER_ORDER_ROW = T.StructType(
    [
        T.StructField("PK", T.StringType()),
        T.StructField("SK", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ENTITY_TYPE", T.StringType()),
        T.StructField("orderId", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("itemId", T.StringType()),
        T.StructField("itemName", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.DecimalType(10, 0)),
    ]
)

# Row of the Item catalog.
ITEM_ROW = T.StructType(
    [
        T.StructField("itemId", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]
)

# Entity kinds of the single-table design.
CUSTOMER = "CUSTOMER"
ORDER = "ORDER"
ORDER_ITEM = "ORDER_ITEM"

# Line element of the top-order report.
LINE_STRUCT = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: its export name, key columns and row schema."""

    name: str
    keys: tuple[str, ...]
    row: T.StructType

    @property
    def key_schema(self) -> T.StructType:
        return T.StructType([f for f in self.row.fields if f.name in self.keys])

    @property
    def full_envelope(self) -> T.StructType:
        """``{Item: row}``: one record of a full export."""
        return T.StructType([T.StructField("Item", self.row)])

    @property
    def change_envelope(self) -> T.StructType:
        """``{Record: {NewImage: row, OldImage: key}}``: one incremental record."""
        return T.StructType(
            [
                T.StructField(
                    "Record",
                    T.StructType(
                        [
                            T.StructField("NewImage", self.row),
                            T.StructField("OldImage", self.key_schema),
                        ]
                    ),
                )
            ]
        )

    def change_log_schema(self, key_names: tuple[str, ...] | None = None) -> T.StructType:
        """Our change log: key columns, write_ts, seq and both whole images."""
        keys = key_names or self.keys
        fields = [T.StructField(k, T.StringType()) for k in keys]
        fields += [
            T.StructField("write_ts", T.TimestampNTZType()),
            T.StructField("seq", T.LongType()),
            T.StructField("OldImage", self.row),
            T.StructField("NewImage", self.row),
        ]
        return T.StructType(fields)


CUSTOMER_ORDER = KeyedTable("CustomerOrder", ("PK", "SK"), CUSTOMER_ORDER_ROW)
ITEM = KeyedTable("Item", ("itemId",), ITEM_ROW)

KNOWN_TABLES = {t.name: t for t in (CUSTOMER_ORDER, ITEM)}

# Item categories of the catalog.
CATEGORIES = ("Electronics", "Clothing", "Books")
