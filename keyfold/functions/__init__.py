"""Scalar column expressions shared by the operators."""

from keyfold.functions.dates import (
    as_date,
    as_instant,
    day_of,
    iso_utc_string,
    midnight_of,
    parse_instant,
    parse_order_date,
    utc_wall_clock,
    wall_clock_literal,
)
from keyfold.functions.lines import line_amount, line_json, line_struct
from keyfold.functions.names import camel_case, camel_case_columns

__all__ = [
    "as_date",
    "as_instant",
    "camel_case",
    "camel_case_columns",
    "day_of",
    "iso_utc_string",
    "line_amount",
    "line_json",
    "line_struct",
    "midnight_of",
    "parse_instant",
    "parse_order_date",
    "utc_wall_clock",
    "wall_clock_literal",
]
