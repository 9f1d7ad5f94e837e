"""Date arithmetic on admission and discharge timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def elapsed_days(start: Column, end: Column) -> Column:
    """Elapsed time in days as a double; fractional for times other than midnight."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(86400.0)


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_start_monday(day: Column) -> Column:
    """The Monday on or before ``day`` (ISO weeks)."""
    return F.to_date(F.date_trunc("week", day))


def text_date_year(text: Column) -> Column:
    """Year in characters 5-8 of a ``ddMMyyyy`` text date; NULL when not a number."""
    return F.substring(text, 5, 4).try_cast("int")
