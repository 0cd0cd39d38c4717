"""Room occupancy, yield and vacancy reports."""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from nightledger.functions.dates import days_in_month, in_years, month_number, month_of
from nightledger.functions.money import percent
from nightledger.functions.stays import has_nights, nights
from nightledger.operators.intervals import find_gaps
from nightledger.operators.joins import splittable_join
from nightledger.reports.facts import (
    REPORT_YEAR,
    get_active_bookings,
    sum_paid_by_booking,
    join_hotels,
)
from nightledger.sources.tables import Source, read_table


def occupancy_rate_by_hotel(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute booked room nights as a percentage of each hotel's declared capacity in ``year``.

    All nights of a stay are attributed to its check-in year. Use
    :func:`monthly_occupancy_clipped` to attribute each night to its own month instead.
    """
    booked_nights = (
        get_active_bookings(spark, source)
        .filter(in_years("check_in_date", year))
        .groupBy("hotel_id")
        .agg(F.sum(nights()).alias("total_room_nights_booked"))
    )
    capacity = col("total_rooms") * (366 if calendar.isleap(year) else 365)
    return (
        join_hotels(spark, source, booked_nights)
        .select(
            "hotel_id",
            "name",
            col("total_rooms").cast("bigint"),
            "total_room_nights_booked",
        )
        .withColumn("occupancy_rate_pct", percent("total_room_nights_booked", capacity))
        .orderBy(desc_nulls_first("occupancy_rate_pct"), "hotel_id")
    )


def _split_by_month(stays: DataFrame) -> DataFrame:
    """Explode stays by month, adding ``stay_month``, its ``first_night`` and ``month_nights``."""
    max_month_offset = month_number(date_sub("check_out_date", 1)) - month_number(
        "check_in_date"
    )
    segment_end = least("check_out_date", add_months("stay_month", 1))
    return (
        stays.filter(has_nights())
        .withColumn("step", explode(sequence(lit(0), max_month_offset)))
        .withColumn("stay_month", add_months(month_of("check_in_date"), "step"))
        .withColumn("first_night", greatest("check_in_date", "stay_month"))
        .withColumn("month_nights", datediff(segment_end, "first_night"))
    )


def _month_capacity() -> Column:
    return col("total_rooms").cast("bigint") * days_in_month("stay_month")


def monthly_occupancy_clipped(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hotel's monthly occupancy and peak night, counting double-booked rooms once.

    Each room's monthly occupancy is a bitmask with one bit per night, which avoids exploding
    stays into one row per night.
    """
    night_bitmask = expr(
        "shiftleft(shiftleft(1L, month_nights) - 1, day(first_night) - 1)"
    )
    rooms_by_night = ", ".join(f"sum(getbit(occupied, {night}))" for night in range(31))
    monthly_occupancy = (
        _split_by_month(get_active_bookings(spark, source))
        .groupBy("hotel_id", "stay_month", "room_id")
        .agg(bit_or(night_bitmask).alias("occupied"))
        .groupBy("hotel_id", "stay_month")
        .agg(
            F.sum(bit_count("occupied")).alias("room_nights"),
            expr(f"array({rooms_by_night})").alias("rooms_by_night"),
        )
        .withColumn("peak_rooms", array_max("rooms_by_night"))
    )
    peak_day = array_position("rooms_by_night", col("peak_rooms")).cast("int")
    monthly_occupancy = monthly_occupancy.withColumn(
        "peak_night", date_add("stay_month", peak_day - 1)
    )
    return join_hotels(spark, source, monthly_occupancy).select(
        "hotel_id",
        "stay_month",
        "room_nights",
        percent("room_nights", _month_capacity()).alias("occupancy_rate_pct"),
        "peak_rooms",
        "peak_night",
    )


def nightly_rate_and_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute average nightly rate and revenue per available room (RevPAR) by hotel and month.

    The amount paid for a stay is prorated evenly across its nights, regardless of payment date.
    """
    paid_by_booking = sum_paid_by_booking(read_table(spark, source, "payments"))
    stays = get_active_bookings(spark, source).join(
        paid_by_booking, "booking_id", "left"
    )
    prorated_revenue = (
        col("paid_amount").cast("double") * col("month_nights") / nights()
    )
    monthly_totals = (
        _split_by_month(stays)
        .groupBy("hotel_id", "stay_month")
        .agg(
            F.sum("month_nights").alias("nights_sold"),
            coalesce(F.sum(prorated_revenue), lit(0.0)).alias("earned_revenue"),
        )
    )
    return join_hotels(spark, source, monthly_totals).select(
        *monthly_totals.columns,
        try_divide("earned_revenue", "nights_sold").alias("avg_nightly_rate"),
        try_divide("earned_revenue", _month_capacity()).alias(
            "revenue_per_available_room"
        ),
    )


def longest_idle_gaps(spark: SparkSession, source: Source, top: int = 20) -> DataFrame:
    """Return the ``top`` longest gaps between consecutive bookings of the same room.

    Bookings are ordered by check-in date, then booking ID, and only adjacent ones are compared;
    see :func:`room_vacancy_periods` for actual vacancies. The window runs over a room's distinct
    check-in dates rather than its bookings: the last booking on a date is paired with the next
    check-in date, and any other booking with its own check-in date.
    """
    room_day_keys = ["room_id", "check_in_date"]
    stays = get_active_bookings(spark, source).select(
        *room_day_keys, "booking_id", "check_out_date"
    )
    next_day = lead("check_in_date").over(
        Window.partitionBy("room_id").orderBy("check_in_date")
    )
    check_in_days = stays.groupBy(*room_day_keys).agg(
        F.max("booking_id").alias("last_id")
    )
    is_last = col("booking_id") == col("last_id")
    next_check_in = when(is_last, col("next_day")).otherwise(col("check_in_date"))
    return (
        splittable_join(
            stays, check_in_days.withColumn("next_day", next_day), room_day_keys
        )
        .select(
            "room_id",
            "booking_id",
            "check_out_date",
            next_check_in.alias("next_check_in"),
        )
        .filter(col("next_check_in").isNotNull())
        .withColumn(
            "idle_days", datediff("next_check_in", "check_out_date").cast("bigint")
        )
        .orderBy(desc("idle_days"), "booking_id")
        .limit(top)
        .drop("booking_id")
    )


def room_vacancy_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each room's vacant periods between stays, accounting for overlapping bookings."""
    stays = get_active_bookings(spark, source).filter(has_nights())
    return find_gaps(stays, "room_id", ("check_in_date", "check_out_date")).select(
        "room_id",
        col("gap_start").alias("vacant_from"),
        col("gap_end").alias("next_check_in"),
        datediff("gap_end", "gap_start").cast("bigint").alias("idle_days"),
    )
