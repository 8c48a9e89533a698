"""Lenient parsers for the text money, date, count and timestamp columns.

Each parser turns junk into NULL with ``try_*`` built-ins, so results are the
same with ANSI mode on or off and with any datetime-parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import col_of

# A leading calendar date: optional spaces, 4-digit year, 1-2 digit month and
# day, not followed by another digit. Whatever follows (a time of day) is ignored.
DATE_PREFIX = r"^ *(\d{4}-\d{1,2}-\d{1,2})(?!\d)"

_POS_INF = float("inf")

# Digits with an optional fraction, sign and decimal exponent.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def money(c: str | Column) -> Column:
    """Double from pay text: every ``$`` and comma removed, surrounding white space ignored.

    Unparsable text, and the non-finite NaN and Infinity, become NULL. No range
    check is made: zero and negative amounts pass through.
    """
    text = F.regexp_replace(F.translate(col_of(c), "$,", ""), r"^\s+|\s+$", "")
    return finite(F.when(text.rlike(DECIMAL), text.try_cast("double")))


def finite(value: Column) -> Column:
    """The value when it is a finite double, else NULL (NaN compares above infinity)."""
    return F.when(F.abs(value) < F.lit(_POS_INF), value)


def leading_date(c: str | Column) -> Column:
    """Date from text that starts with ``yyyy-M-d``; an invalid calendar date or junk is NULL."""
    return F.regexp_extract(col_of(c), DATE_PREFIX, 1).try_cast("date")


def digits_int(c: str | Column) -> Column:
    """Integer made of the ASCII digits in the text; no digits or overflow gives NULL."""
    return F.regexp_replace(col_of(c), "[^0-9]", "").try_cast("int")


def utc_timestamp19(c: str | Column) -> Column:
    """UTC timestamp read from the first 19 characters, ``yyyy-MM-ddTHH:mm:ss``.

    The offset is written into the text before parsing, so the instant does not
    depend on the session time zone. NULL or unparsable text gives NULL.
    """
    text = F.concat(F.substring(col_of(c), 1, 19), F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def is_job_id(c: str | Column) -> Column:
    """True when the value is 1 to 18 ASCII digits (so it fits a signed 64-bit integer)."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]{1,18}$"), F.lit(False))


def job_number(c: str | Column) -> Column:
    """A job id read as a number, for numeric ordering; NULL when it is not all digits."""
    return F.when(is_job_id(c), col_of(c).cast("bigint"))
