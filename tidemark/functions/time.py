"""Time conversion and epoch-aligned window arithmetic.

All functions here are independent of the session time zone: instants are
built from epoch values, and text is parsed and rendered as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col: Column | str, divisor: int) -> Column:
    """Integer division rounding toward the past, also for negative values."""
    c = _c(col)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def align_ms(col: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding an epoch-ms value."""
    c = _c(col)
    return c - F.pmod(c - F.lit(offset_ms), F.lit(size_ms))


def ms_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(col))


def ms_to_date(col: Column | str) -> Column:
    """The UTC day of an epoch-ms value, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(_c(col), 86_400_000).cast("int"))


def micros_to_ms(col: Column | str) -> Column:
    """A timestamp as whole epoch milliseconds, microseconds dropped toward the past."""
    return floor_div(F.unix_micros(_c(col)), 1000)


def epoch_ms_text(col: Column | str) -> Column:
    """Epoch milliseconds rendered as UTC text ``yyyy-MM-dd HH:mm:ss.SSS``.

    Built from the day number (a ``DATE``, which has no zone) and the time of
    day by arithmetic, so no session time zone or daylight-saving gap can
    shift it.
    """
    c = _c(col)
    day_ms = 86_400_000
    days = floor_div(c, day_ms).cast("int")
    tod = F.pmod(c, F.lit(day_ms))
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    def pad(v: Column, width: int) -> Column:
        return F.lpad(v.cast("string"), width, "0")

    hours = (tod / 3_600_000).cast("long")
    minutes = F.pmod((tod / 60_000).cast("long"), F.lit(60))
    seconds = F.pmod((tod / 1_000).cast("long"), F.lit(60))
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), pad(hours, 2), F.lit(":"),
                    pad(minutes, 2), F.lit(":"), pad(seconds, 2), F.lit("."),
                    pad(F.pmod(tod, F.lit(1000)), 3))


def parse_utc_seconds(col: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as UTC; anything else gives null.

    An hour of 25, a ``T`` separator or stray spaces fail.
    """
    return F.try_to_timestamp(F.concat(_c(col), F.lit(" +00:00")),
                              F.lit("yyyy-MM-dd HH:mm:ss xxx"))
