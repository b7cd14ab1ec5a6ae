"""Report sink: typed JSON objects with camel-case keys.

Two inputs are handled.  Typed DataFrames (our own reports) are rendered by
:func:`report_json`.  Query results delivered as pages of text cells with a
declared column list are decoded by :func:`decode_result_pages`, one JSON
object per result row, entirely with column expressions: each row is zipped
with its execution's column list (a few entries per execution, joined in by
execution id), so no cell-level shuffle and no driver-side loop is needed.

Rules, per declared type: a NULL or empty cell leaves its key out; booleans
are true only for exactly ``true``; numeric cells become JSON numbers equal to
the cell; text is kept; dates and timestamps become
``yyyy-MM-ddTHH:mm:ss.SSSZ``; arrays are parsed as JSON.  Any other type with a
non-empty cell fails the whole execution, as do column lists whose renamed
keys collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.dates import iso_utc_string, utc_wall_clock
from keyfold.functions.names import camel_case_columns

NUMERIC_TYPES = ("integer", "tinyint", "smallint", "bigint", "double", "float", "decimal")
TEXT_TYPES = ("varchar", "char", "string")
TIME_TYPES = ("date", "timestamp")
SUPPORTED_TYPES = ("boolean", *NUMERIC_TYPES, *TEXT_TYPES, *TIME_TYPES, "array")
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


# -- typed reports -----------------------------------------------------------------


def report_json(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``json``: each row as an object with camel-case keys.

    Dates and timestamps become ISO instants; NULL values leave their key out.
    """
    names = camel_case_columns(df.columns)
    values = []
    for field, name in zip(df.schema.fields, names):
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = iso_utc_string(utc_wall_clock(c))
        elif isinstance(field.dataType, (T.DateType, T.TimestampNTZType)):
            c = iso_utc_string(c)
        values.append(c.alias(name))
    return df.select(*[F.col(k) for k in (keep or [])], F.to_json(F.struct(*values)).alias("json"))


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write the ``json`` column as JSON lines.

    Without ``partition_by`` a rerun replaces the folder; with it, a rerun
    replaces only the partitions it writes (one folder per partition value).
    """
    df = df.select(*(partition_by or []), "json")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.text(path)
    return path


# -- text result pages ---------------------------------------------------------------


def camel_key(name: Column) -> Column:
    """Column-name rule of the sink as an expression (see ``functions.names``)."""
    words = F.split(F.lower(name), "[^0-9a-z]")
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    capitalised = F.transform(rest, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.concat(F.element_at(words, 1), F.array_join(capitalised, ""))


def column_lists(columns: DataFrame) -> DataFrame:
    """Per execution: its columns (ordinal, key, base type) and whether they are usable."""
    described = columns.select(
        "execution_id",
        "ordinal",
        camel_key(F.col("name")).alias("key"),
        F.lower(F.regexp_extract("type", r"^\s*([A-Za-z]+)", 1)).alias("base"),
    ).dropDuplicates(["execution_id", "ordinal"])
    return described.groupBy("execution_id").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "key", "base"))).alias("cols"),
        (F.count_distinct("key") < F.count(F.lit(1))).alias("collide"),
    )


def _fragment(cell: Column, key: Column, base: Column) -> Column:
    """``"key":value`` for one cell, or NULL to leave the key out."""
    name = F.concat(F.lit('"'), key, F.lit('":'))
    number = F.when(cell.rlike(_JSON_NUMBER), cell).otherwise(
        cell.try_cast("decimal(38,10)").cast("string")
    )
    # to_json of a one-element array escapes the text; the brackets are cut off.
    as_text = F.regexp_replace(F.to_json(F.array(cell)), r"^\[|\]$", "")
    instant = iso_utc_string(cell.try_cast("timestamp_ntz"))
    value = (
        F.when(base == "boolean", F.when(cell == "true", "true").otherwise("false"))
        .when(base.isin(*NUMERIC_TYPES), number)
        .when(base.isin(*TEXT_TYPES), as_text)
        .when(base.isin(*TIME_TYPES), F.concat(F.lit('"'), instant, F.lit('"')))
        .when(base == "array", F.get_json_object(cell, "$"))
    )
    return F.when(cell.isNotNull() & (cell != ""), F.concat(name, value))


def decode_result_pages(pages: DataFrame, columns: DataFrame) -> DataFrame:
    """One typed JSON object per result row (the header row of page 1 gives none)."""
    lists = column_lists(columns)
    rows = pages.where(~((F.col("page_no") == 1) & (F.col("row_no") == 1))).join(
        lists, "execution_id", "left"
    )
    fragments = F.transform(
        F.coalesce(F.col("cols"), F.array().cast("array<struct<ordinal:int,key:string,base:string>>")),
        lambda c: _fragment(F.get(F.col("cells"), c["ordinal"] - 1), c["key"], c["base"]),
    )
    bad_cell = F.exists(
        F.coalesce(F.col("cols"), F.array().cast("array<struct<ordinal:int,key:string,base:string>>")),
        lambda c: ~c["base"].isin(*SUPPORTED_TYPES)
        & F.get(F.col("cells"), c["ordinal"] - 1).isNotNull()
        & (F.get(F.col("cells"), c["ordinal"] - 1) != ""),
    )
    # The failure flag comes from a light projection of its own, so the JSON
    # rendering below runs once per row.
    failed = (
        rows.where(bad_cell | F.coalesce(F.col("collide"), F.lit(False)))
        .select("execution_id")
        .distinct()
        .withColumn("failed", F.lit(True))
    )
    decoded = rows.join(failed, "execution_id", "left").select(
        "execution_id",
        "page_no",
        "row_no",
        F.coalesce(F.col("failed"), F.lit(False)).alias("failed"),
        F.concat(F.lit("{"), F.array_join(fragments, ","), F.lit("}")).alias("json"),
    )
    return decoded.select(
        "execution_id",
        "page_no",
        "row_no",
        F.when(~F.col("failed"), F.col("json")).alias("json"),
        "failed",
    )
