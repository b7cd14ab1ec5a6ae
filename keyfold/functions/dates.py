"""Date and instant column expressions.

Stored dates are text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC.  They are read as
wall-clock ``timestamp_ntz`` values so that results never depend on the
session time zone; malformed text reads as NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only instant layout the shop writes: milliseconds and a literal Z.
ISO_MS_Z_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """Text ``yyyy-MM-ddTHH:mm:ss.SSSZ`` → ``timestamp_ntz`` (UTC wall clock).

    ``try_cast`` of the zone-less ISO text is independent of the session time
    zone and gives NULL for impossible values such as month 13.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_MS_Z_REGEX), F.substring(c, 1, 23).try_cast("timestamp_ntz"))


def parse_order_date(c: Column | str) -> Column:
    """The UTC day of a stored instant; NULL when the text is absent or malformed."""
    return parse_instant(c).cast("date")


def day_of(ts: Column | str) -> Column:
    """UTC date of a ``timestamp_ntz`` column."""
    return _col(ts).cast("date")


def midnight_of(ts: Column | str) -> Column:
    """UTC midnight of a ``timestamp_ntz`` column, still ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp, so the day is cast back instead.
    """
    return _col(ts).cast("date").cast("timestamp_ntz")


def iso_utc_string(c: Column | str) -> Column:
    """Date or timestamp → text such as ``2024-03-01T00:00:00.000Z``.

    Built from the parts of the wall-clock value, so no time zone rule (and no
    daylight-saving gap) can move it.
    """
    ts = _col(c).cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), ts)
    whole = F.floor(seconds)
    millis = F.floor((seconds - whole) * 1000)
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%04d-%02d-%02dT%02d:%02d:%02d.%03dZ",
            F.year(ts),
            F.month(ts),
            F.dayofmonth(ts),
            F.hour(ts),
            F.minute(ts),
            whole.cast("int"),
            millis.cast("int"),
        ),
    )


def wall_clock_literal(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock instant.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it (a Python ``datetime`` literal would be a zoned instant).
    """
    instant = as_instant(value)
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant (zoned timestamp) as its UTC wall-clock ``timestamp_ntz``,
    whatever the session time zone."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)


def as_date(value: _dt.date | str | None) -> _dt.date | None:
    """A day parameter given as a date or ``yyyy-MM-dd`` text."""
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def as_instant(value: _dt.datetime | str | None) -> _dt.datetime | None:
    """An instant parameter given as a datetime or ISO text (UTC wall clock)."""
    if value is None or isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value.replace("Z", ""))
