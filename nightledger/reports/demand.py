"""Demand reports: booking volume, booking pace, length of stay and cancellation rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    desc,
    first,
    get,
    greatest,
    lit,
    posexplode,
)

from nightledger.functions.dates import in_years, month_number, month_of
from nightledger.functions.money import percent, ratio
from nightledger.functions.stays import is_cancelled, lead_days, nights
from nightledger.reports.facts import (
    HOTEL_BOOKING_COUNTS,
    REPORT_YEAR,
    get_active_bookings,
    has_precomputed,
    get_rooms_with_types,
    join_hotels,
)
from nightledger.sources.tables import Source, read_table


def bookings_by_room_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings of any status per room type name across all hotels, highest first."""
    return (
        read_table(spark, source, "bookings")
        .groupBy("room_id")
        .count()
        .join(get_rooms_with_types(spark, source), "room_id")
        .groupBy("type_name")
        .agg(F.sum("count").alias("times_booked"))
        .orderBy(desc("times_booked"), "type_name")
    )


def bookings_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings of any status per city and state, highest first."""
    return (
        join_hotels(spark, source, hotel_booking_counts(spark, source))
        .groupBy("city", "state")
        .agg(F.sum("total_bookings").alias("total_bookings"))
        .orderBy(desc("total_bookings"), "city", "state")
    )


def bookings_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings of any status per check-in month."""
    return (
        read_table(spark, source, "bookings")
        .groupBy(month_of("check_in_date").alias("booking_month"))
        .agg(count("*").alias("total_bookings"))
        .orderBy("booking_month")
    )


def running_bookings_by_hotel(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Count each hotel's bookings per check-in date in ``year``, with a running total."""
    ytd_window = (
        Window.partitionBy("hotel_id")
        .orderBy("check_in_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        read_table(spark, source, "bookings")
        .filter(in_years("check_in_date", year))
        .groupBy("hotel_id", "check_in_date")
        .agg(count("*").alias("bookings_that_day"))
        .withColumn(
            f"running_total_{year}", F.sum("bookings_that_day").over(ytd_window)
        )
        .orderBy("hotel_id", "check_in_date")
    )


def count_cancellations(bookings: DataFrame) -> DataFrame:
    """Return ``hotel_id, total_bookings, cancelled_bookings`` for each hotel in ``bookings``."""
    return bookings.groupBy("hotel_id").agg(
        count("*").alias("total_bookings"),
        count_if(is_cancelled()).alias("cancelled_bookings"),
    )


def hotel_booking_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return :func:`count_cancellations` for all bookings, reusing any precomputed result."""
    if has_precomputed(source, HOTEL_BOOKING_COUNTS):
        return source[HOTEL_BOOKING_COUNTS]
    return count_cancellations(read_table(spark, source, "bookings"))


def with_cancellation_rate(counts: DataFrame) -> DataFrame:
    """Add ``cancellation_rate_pct`` to the output of :func:`count_cancellations`."""
    return counts.withColumn(
        "cancellation_rate_pct", percent("cancelled_bookings", "total_bookings")
    )


def cancellation_rate_by_hotel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hotel's cancellation rate, highest first."""
    return (
        join_hotels(spark, source, hotel_booking_counts(spark, source))
        .select("hotel_id", "name", "total_bookings", "cancelled_bookings")
        .transform(with_cancellation_rate)
        .orderBy(desc("cancellation_rate_pct"), "hotel_id")
    )


def average_stay_by_hotel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hotel's average length of stay, excluding cancellations, longest first."""
    hotel_averages = (
        get_active_bookings(spark, source)
        .groupBy("hotel_id")
        .agg(ratio(F.sum(nights()), count("*")).alias("avg_nights_stayed"))
    )
    return (
        join_hotels(spark, source, hotel_averages)
        .select("hotel_id", "name", "avg_nights_stayed")
        .orderBy(desc("avg_nights_stayed"), "hotel_id")
    )


def booking_pace(
    spark: SparkSession, source: Source, days_before: Sequence[int] = (60, 30, 14, 7, 0)
) -> DataFrame:
    """Compare each hotel's booking pace per check-in month with the same month a year earlier.

    ``booked_so_far`` counts the month's stays with a lead time of at least ``days_before`` days.
    """
    lead_time = greatest(lead_days(), lit(0))
    prior_year_window = (
        Window.partitionBy("hotel_id")
        .orderBy(month_number("arrival_month"))
        .rangeBetween(-12, -12)
    )
    thresholds = lit(list(days_before)).cast("array<bigint>")
    return (
        get_active_bookings(spark, source)
        .groupBy("hotel_id", month_of("check_in_date").alias("arrival_month"))
        .agg(
            array(*(count_if(lead_time >= days) for days in days_before)).alias(
                "booked"
            )
        )
        .withColumn("last_year", first("booked").over(prior_year_window))
        .select("*", posexplode(thresholds).alias("mark", "days_before"))
        .select(
            "hotel_id",
            "arrival_month",
            "days_before",
            get("booked", "mark").alias("booked_so_far"),
            get("last_year", "mark").alias("booked_last_year"),
        )
    )
