"""Joins and aggregations shared by several reports.

Facts are aggregated by id before being joined to dimension tables. There are no broadcast hints:
every table grows with the business, so Spark chooses the join strategy from measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from nightledger.functions.dates import month_of
from nightledger.functions.money import to_money
from nightledger.functions.stays import is_cancelled, is_paid
from nightledger.sources.tables import Source, read_table

# Default reporting date and year.
REPORT_DATE = date(2025, 12, 31)
REPORT_YEAR = REPORT_DATE.year

# Keys under which a source may provide precomputed results shared by several reports.
BOOKING_PAYMENTS = "booking_payments"
HOTEL_BOOKING_COUNTS = "hotel_booking_counts"
HOTEL_RATINGS = "hotel_ratings"
GUEST_SPEND = "guest_spend"


def has_precomputed(source: Source, name: str) -> bool:
    """Return whether ``source`` contains a precomputed result called ``name``."""
    return isinstance(source, Mapping) and name in source


def get_active_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bookings that are not cancelled."""
    return read_table(spark, source, "bookings").filter(~is_cancelled())


def get_booking_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Join each payment to its booking.

    This is the one join of two large tables that most reports need, so a source may provide it
    precomputed as ``booking_payments``.
    """
    if has_precomputed(source, BOOKING_PAYMENTS):
        return source[BOOKING_PAYMENTS]
    bookings = read_table(spark, source, "bookings")
    return read_table(spark, source, "payments").join(bookings, "booking_id")


def get_paid_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payments that count as revenue, joined to their bookings of any status."""
    return get_booking_payments(spark, source).filter(is_paid())


def sum_revenue_by(
    spark: SparkSession, source: Source, key: str, alias: str
) -> DataFrame:
    """Sum revenue grouped by the bookings column ``key`` into a column named ``alias``."""
    return (
        get_paid_payments(spark, source)
        .groupBy(key)
        .agg(to_money(F.sum("amount")).alias(alias))
    )


def sum_paid_by_booking(payments: DataFrame) -> DataFrame:
    """Return ``booking_id, paid_amount`` for each booking with at least one paid payment."""
    return (
        payments.filter(is_paid())
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("paid_amount"))
    )


def sum_revenue_by_month(paid_payments: DataFrame) -> DataFrame:
    """Return ``hotel_id, revenue_month, payment_count, revenue`` per hotel and payment month."""
    return paid_payments.groupBy(
        "hotel_id", month_of("payment_date").alias("revenue_month")
    ).agg(count("*").alias("payment_count"), to_money(F.sum("amount")).alias("revenue"))


def get_rooms_with_types(spark: SparkSession, source: Source) -> DataFrame:
    """Join each room to its room type, keeping ``hotel_id`` from the rooms table."""
    room_types = read_table(spark, source, "room_types").drop("hotel_id")
    return read_table(spark, source, "rooms").join(room_types, "room_type_id")


def join_hotels(spark: SparkSession, source: Source, df: DataFrame) -> DataFrame:
    """Inner join ``df`` to the hotels table, dropping rows with no matching hotel."""
    return df.join(read_table(spark, source, "hotels"), "hotel_id")


def join_guests(spark: SparkSession, source: Source, df: DataFrame) -> DataFrame:
    """Inner join ``df`` to the guests table, dropping rows with no matching guest."""
    return df.join(read_table(spark, source, "guests"), "guest_id")
