"""Apply cancellation requests to bookings and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from nightledger.functions.money import to_money_or_zero
from nightledger.functions.stays import is_paid
from nightledger.operators.joins import splittable_join


def cancel_matching_bookings(
    cancel_requests: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return matching bookings marked as cancelled, with their previous status in ``old_status``.

    Each booking has the ``request_seq`` of the request that created it, or null if it predates
    all ``cancel_requests``. Only the first cancellation after creation takes effect; its
    ``request_seq`` and ``requested_at`` replace the booking's.
    """
    request_columns = ["request_seq", "requested_at"]
    booking_columns = [name for name in bookings.columns if name not in request_columns]
    created_bookings = bookings.select(
        *booking_columns, col("request_seq").alias("made_at")
    )
    return (
        splittable_join(
            cancel_requests.select("booking_id", *request_columns),
            created_bookings,
            ["booking_id"],
        )
        .filter("made_at IS NULL OR made_at < request_seq")
        .groupBy(*booking_columns)
        .agg(
            F.min("request_seq").alias("request_seq"),
            min_by("requested_at", "request_seq").alias("requested_at"),
        )
        .withColumns(
            {"old_status": col("booking_status"), "booking_status": lit("cancelled")}
        )
    )


def refund_payments(cancelled_bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the bookings' paid payments as refunded, with ``hotel_id`` and ``request_seq``."""
    return (
        payments.filter(is_paid())
        .join(
            cancelled_bookings.select("booking_id", "hotel_id", "request_seq"),
            "booking_id",
        )
        .withColumn("payment_status", lit("refunded"))
        .select(*payments.columns, "hotel_id", "request_seq")
    )


def with_cancel_outcomes(
    cancel_requests: DataFrame, cancelled_bookings: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Add ``amount_refunded`` and ``outcome`` to each cancellation request.

    The outcome is ``cancelled``, ``repeat`` if the booking was already cancelled, or ``ignored`` if
    the booking did not exist when the request was processed.
    """
    effective_cancellations = cancelled_bookings.select(
        "booking_id", "old_status", col("request_seq").alias("effective")
    )
    refund_totals = refunds.groupBy("request_seq").agg(
        F.sum("amount").alias("refunded")
    )
    is_effective = col("request_seq") == col("effective")
    outcome = (
        when(is_effective & (col("old_status") != "cancelled"), "cancelled")
        .when(col("request_seq") >= col("effective"), "repeat")
        .otherwise("ignored")
    )
    return (
        cancel_requests.join(effective_cancellations, "booking_id", "left")
        .join(refund_totals, "request_seq", "left")
        .select(
            *cancel_requests.columns,
            outcome.alias("outcome"),
            to_money_or_zero("refunded").alias("amount_refunded"),
        )
    )
