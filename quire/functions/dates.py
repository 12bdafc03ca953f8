"""Strict calendar-date parsing of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four year digits, '-', one or two month digits, '-', one or two day digits.
# \z anchors at the very end, so a trailing newline does not pass.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strict_date(text: Column) -> Column:
    """The DATE named by ``text`` in the form above, a real date with year >= 1; else null.

    ``try_to_date(..., 'yyyy-M-d')`` alone also accepts three-digit months
    and year 0, hence the shape and year guards in front of it.
    """
    shaped = text.rlike(DATE_TEXT_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(text, "yyyy-M-d"))


def is_real_date(text: Column) -> Column:
    """True when ``text`` names a real date as in ``strict_date`` (never null)."""
    return strict_date(text).isNotNull()


def utc_month(instant: Column) -> Column:
    """First day of the UTC month of ``instant``, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int")), "month")
