"""Payment delay and pending payment aging reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, when

from nightledger.functions.money import to_money, ratio
from nightledger.functions.stays import payment_delay
from nightledger.reports.facts import (
    REPORT_DATE,
    get_active_bookings,
    get_booking_payments,
    join_hotels,
)
from nightledger.sources.tables import Source, read_table


def payment_delay_by_hotel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average days from booking to payment per hotel, longest delay first.

    Includes payments of any status.
    """
    delays = (
        get_booking_payments(spark, source)
        .groupBy("hotel_id")
        .agg(ratio(F.sum(payment_delay()), count("*")).alias("avg_payment_delay_days"))
    )
    return (
        join_hotels(spark, source, delays)
        .select("hotel_id", "name", "avg_payment_delay_days")
        .orderBy(desc("avg_payment_delay_days"), "hotel_id")
    )


def pending_payment_aging(
    spark: SparkSession, source: Source, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate pending payments for active bookings by hotel and 30-day aging bucket."""
    age_days = datediff(lit(as_of), "payment_date")
    age_band = (
        when(age_days <= 30, "up_to_30")
        .when(age_days <= 60, "31_to_60")
        .when(age_days <= 90, "61_to_90")
        .otherwise("over_90")
    )
    pending_by_booking = (
        read_table(spark, source, "payments")
        .filter(col("payment_status") == "pending")
        .groupBy("booking_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            F.min("payment_date").alias("payment_date"),
        )
    )
    return (
        pending_by_booking.join(get_active_bookings(spark, source), "booking_id")
        .groupBy("hotel_id", "age_band")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("booking_count"),
            to_money(F.sum("amount")).alias("pending_amount"),
            F.min("payment_date").alias("oldest_payment_date"),
        )
    )
