"""Helpers for reservation calls: requests to book a room or cancel a booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, greatest, least, when

BOOK = "book"
CANCEL = "cancel"

# Date range columns for requests and bookings. End dates are exclusive.
REQUESTED_DATE_COLUMNS = ("asked_from", "asked_until")
STAY_DATE_COLUMNS = ("check_in_date", "check_out_date")


def filter_calls_by_type(calls: DataFrame, *call_types: str) -> DataFrame:
    """Return the requests whose ``call_type`` is in ``call_types``."""
    return calls.filter(col("call_type").isin(*call_types))


def with_asked_nights(calls: DataFrame) -> DataFrame:
    """Add ``REQUESTED_DATE_COLUMNS``, swapping reversed dates and treating equal ones as one night.

    Both columns are null if either input date is null.
    """
    start = least("check_in", "check_out")
    end = greatest("check_in", "check_out", date_add(start, 1))
    has_dates = col("check_in").isNotNull() & col("check_out").isNotNull()
    return calls.withColumns(
        {
            REQUESTED_DATE_COLUMNS[0]: when(has_dates, start),
            REQUESTED_DATE_COLUMNS[1]: when(has_dates, end),
        }
    )
