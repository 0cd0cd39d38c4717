"""Seasonal pricing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    when,
)

from nightledger.functions.money import to_money, to_money_or_zero, ratio
from nightledger.functions.stays import has_nights, nights
from nightledger.operators.joins import splittable_join
from nightledger.reports.facts import (
    get_active_bookings,
    get_paid_payments,
    sum_paid_by_booking,
    get_rooms_with_types,
)
from nightledger.sources.tables import Source, read_table


def peak_season_premium(
    spark: SparkSession, source: Source, season: str = "Peak"
) -> DataFrame:
    """Compare average payment and base price by room type name for check-ins during ``season``.

    A payment counts once for each of the season's date ranges that contains the check-in date.
    Both sides are pre-aggregated before the join: payments are summed by room type and check-in
    date, and duplicate date ranges are counted.
    """
    daily_totals = (
        get_paid_payments(spark, source)
        .join(get_rooms_with_types(spark, source).drop("hotel_id"), "room_id")
        .groupBy("room_type_id", "type_name", "check_in_date")
        .agg(
            count("*").alias("payments"),
            to_money(F.sum("amount")).alias("paid"),
            to_money(F.sum(to_money(col("base_price") * nights()))).alias("base"),
        )
    )
    season_ranges = (
        read_table(spark, source, "seasonal_pricing")
        .filter(col("season_name") == season)
        .groupBy("room_type_id", "start_date", "end_date")
        .agg(count("*").alias("copies"))
    )
    weighted_sums = (
        F.sum(col(name) * col("copies")).alias(name)
        for name in ("payments", "paid", "base")
    )
    return (
        daily_totals.join(season_ranges, "room_type_id")
        .filter(col("check_in_date").between(col("start_date"), col("end_date")))
        .groupBy("type_name")
        .agg(*weighted_sums)
        .select(
            "type_name",
            col("payments").alias("peak_bookings_count"),
            ratio("paid", "payments").alias("avg_actual_paid"),
            ratio("base", "payments").alias("avg_base_price_revenue"),
            ratio(col("paid") - col("base"), "payments").alias("avg_peak_premium"),
        )
        .orderBy(desc("avg_peak_premium"), "type_name")
    )


def build_price_periods(seasons: DataFrame) -> DataFrame:
    """Split each room type's overlapping seasonal date ranges into disjoint price periods.

    Returns ``room_type_id, period_start, period_end, multiplier``, where the end is exclusive
    and the multiplier is the maximum across the ranges covering the period. Dates outside all
    ranges have no period.
    """
    season_ranges = seasons.groupBy(
        "room_type_id", "start_date", date_add("end_date", 1).alias("day_after")
    ).agg(F.max("price_multiplier").alias("multiplier"))
    period_window = Window.partitionBy("room_type_id").orderBy("period_start")
    return (
        season_ranges.select(
            "room_type_id",
            explode(array("start_date", "day_after")).alias("period_start"),
        )
        .distinct()
        .withColumn("period_end", lead("period_start").over(period_window))
        .join(season_ranges, "room_type_id")
        .filter("start_date <= period_start AND period_end <= day_after")
        .groupBy("room_type_id", "period_start", "period_end")
        .agg(F.max("multiplier").alias("multiplier"))
    )


def seasonal_stay_price(spark: SparkSession, source: Source) -> DataFrame:
    """Price each stay with nightly seasonal multipliers, alongside its base and paid amounts.

    A stay joins only to the disjoint price periods it overlaps, so it produces at most one
    intermediate row per night, regardless of how many seasonal date ranges cover those nights.
    """
    rooms = get_rooms_with_types(spark, source).select(
        "room_id", "room_type_id", "base_price"
    )
    stays = (
        get_active_bookings(spark, source).filter(has_nights()).join(rooms, "room_id")
    )
    periods = build_price_periods(read_table(spark, source, "seasonal_pricing"))
    overlaps_period = expr(
        "check_in_date < period_end AND period_start < check_out_date"
    )
    overlap_nights = when(
        col("multiplier").isNotNull(),
        datediff(
            least("check_out_date", "period_end"),
            greatest("check_in_date", "period_start"),
        ),
    )
    charged_nights = col("nights") - col("season_nights") + col("weighted_nights")
    return (
        splittable_join(stays, periods, ["room_type_id"], "left", also=overlaps_period)
        .groupBy("booking_id")
        .agg(
            F.max(nights()).alias("nights"),
            F.max("base_price").alias("base_price"),
            coalesce(F.sum(overlap_nights), lit(0)).alias("season_nights"),
            to_money_or_zero(F.sum(overlap_nights * col("multiplier"))).alias(
                "weighted_nights"
            ),
        )
        .join(
            sum_paid_by_booking(read_table(spark, source, "payments")),
            "booking_id",
            "left",
        )
        .select(
            "booking_id",
            "nights",
            "season_nights",
            to_money(col("base_price") * col("nights")).alias("base_amount"),
            to_money(F.round(col("base_price") * charged_nights, 2)).alias(
                "seasonal_amount"
            ),
            to_money_or_zero("paid_amount").alias("paid_amount"),
        )
    )
