"""Text functions with the exact splitting and length rules of the event jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character as the jobs define it: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def split_tokens(col: Column | str, delimiter: str, regex: bool = False) -> Column:
    """Split on every single occurrence of a delimiter, like ``String.split``.

    Leading and inner empty tokens are kept and trailing empty ones dropped, so
    ``a##b`` gives ``[a, "", b]``, ``a##`` gives ``[a]``, an empty string gives
    ``[""]`` and a string of delimiters only gives ``[]``.  A null gives null.
    ``delimiter`` is a literal unless ``regex`` is set, in which case it must
    match exactly one character.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = delimiter if regex else re.escape(delimiter)
    trimmed = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, pattern, -1)))


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units: an emoji counts 2, an accented letter 1."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def double_text(col: Column | str) -> Column:
    """A double in shortest round-trip decimal form with at least one digit after
    the point (``65.0``, ``44.23``, ``-999.0``), as the JVM renders it."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def digits_int(col: Column | str) -> Column:
    """Text of digits only that fits a 32-bit integer, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


def whole_long(col: Column | str) -> Column:
    """A whole number with an optional leading minus that fits 64 bits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast("bigint"))


def decimal_double(col: Column | str) -> Column:
    """A plain decimal number (digits, optional sign and point), else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"), c.try_cast("double"))
