"""Calendar arithmetic on dates, independent of the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    last_day,
    lit,
    month,
    sequence,
    transform,
    trunc,
    year,
)


def month_of(date_col: Column | str) -> Column:
    """Truncate ``date_col`` to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def days_in_month(date_col: Column | str) -> Column:
    """Return the number of days in the month of ``date_col``."""
    return dayofmonth(last_day(date_col))


def in_years(column: str, start_year: int, end_year: int | None = None) -> Column:
    """Check whether a date falls in the given years, using a range to allow predicate pushdown."""
    return col(column).between(
        date(start_year, 1, 1), date(end_year or start_year, 12, 31)
    )


def months_spanning(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the first day of each month from ``start_date`` to ``end_date``, inclusive."""
    offsets = sequence(lit(0), month_number(end_date) - month_number(start_date))
    return transform(offsets, lambda offset: add_months(month_of(start_date), offset))
