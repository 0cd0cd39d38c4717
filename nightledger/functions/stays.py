"""Column expressions for the business definitions of bookings, payments and booking changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff


def is_cancelled() -> Column:
    """Check whether a booking is cancelled. Any other status keeps the room reserved."""
    return col("booking_status") == "cancelled"


def is_paid() -> Column:
    """Check whether a payment counts as revenue."""
    return col("payment_status") == "paid"


def nights() -> Column:
    """Return the length of stay in nights, excluding the check-out date."""
    return datediff("check_out_date", "check_in_date").cast("bigint")


def has_nights() -> Column:
    """Check whether check-out is after check-in, so the stay covers at least one night."""
    return col("check_out_date") > col("check_in_date")


def lead_days() -> Column:
    """Return the days from booking to check-in; negative for bookings entered late."""
    return datediff("check_in_date", "booking_date")


def payment_delay() -> Column:
    """Return the days from booking to payment."""
    return datediff("payment_date", "booking_date")


def is_confirmation() -> Column:
    """Check whether a change event inserts a confirmed booking."""
    return (col("op") == "INSERT") & (col("new_status") == "confirmed")


def is_cancellation() -> Column:
    """Check whether a change event cancels a booking with a known, non-cancelled prior status."""
    return (
        (col("op") == "UPDATE")
        & (col("new_status") == "cancelled")
        & (col("old_status") != "cancelled")
    )
