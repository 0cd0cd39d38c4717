"""Revenue reports by hotel, room type, geography and time period.

Revenue is the sum of paid payments, regardless of booking status: a cancelled stay
counts until its payments are refunded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lag,
    lead,
    when,
)

from nightledger.functions.dates import in_years, months_spanning
from nightledger.functions.money import (
    growth_percent,
    to_money,
    to_money_or_zero,
    percent,
)
from nightledger.functions.stays import is_paid
from nightledger.operators.ordered import with_rank
from nightledger.reports.facts import (
    REPORT_YEAR,
    get_paid_payments,
    sum_revenue_by,
    sum_revenue_by_month,
    get_rooms_with_types,
    join_hotels,
)
from nightledger.sources.tables import Source, read_table


def revenue_by_hotel(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue per hotel, highest first."""
    return (
        join_hotels(
            spark, source, sum_revenue_by(spark, source, "hotel_id", "total_revenue")
        )
        .select("hotel_id", "name", "total_revenue")
        .orderBy(desc("total_revenue"), "hotel_id")
    )


def _sum_revenue_by_type_name(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue by hotel and room type name, using the hotel that owns the booked room."""
    revenue_by_type = (
        sum_revenue_by(spark, source, "room_id", "revenue")
        .join(get_rooms_with_types(spark, source), "room_id")
        .groupBy("hotel_id", "type_name")
        .agg(to_money(F.sum("revenue")).alias("revenue"))
    )
    return join_hotels(spark, source, revenue_by_type).select(
        "hotel_id", col("name").alias("hotel_name"), "type_name", "revenue"
    )


def revenue_by_room_type(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue by hotel name and room type. Hotels with the same name are combined."""
    return (
        _sum_revenue_by_type_name(spark, source)
        .groupBy("hotel_name", "type_name")
        .agg(to_money(F.sum("revenue")).alias("revenue"))
        .orderBy("hotel_name", desc("revenue"), "type_name")
    )


def room_type_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each room type's revenue and its share of the hotel's total.

    Hotels with the same name are reported separately.
    """
    hotel_revenue = F.sum("revenue").over(Window.partitionBy("hotel_id"))
    return _sum_revenue_by_type_name(spark, source).withColumn(
        "share_pct", percent("revenue", hotel_revenue)
    )


def revenue_rank_in_state(spark: SparkSession, source: Source) -> DataFrame:
    """Rank hotels by revenue within each state. Ties share a rank and leave a gap."""
    hotels = join_hotels(
        spark, source, sum_revenue_by(spark, source, "hotel_id", "revenue")
    ).select("hotel_id", "state", "name", "revenue")
    return (
        with_rank(
            hotels, key="state", score="revenue", row_id="hotel_id", name="state_rank"
        )
        .select("state", "name", "revenue", "state_rank")
        .orderBy("state", "state_rank", "name")
    )


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each hotel's month-over-month revenue growth, skipping months with no payments."""
    month_window = Window.partitionBy("hotel_id").orderBy("revenue_month")
    return (
        sum_revenue_by_month(get_paid_payments(spark, source))
        .drop("payment_count")
        .withColumn("prev_month_revenue", lag("revenue").over(month_window))
        .withColumn("mom_growth_pct", growth_percent("revenue", "prev_month_revenue"))
        .orderBy("hotel_id", "revenue_month")
    )


def calendar_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth, zero-filling missing months."""
    month_window = Window.partitionBy("hotel_id").orderBy("revenue_month")
    fill_end_month = add_months(lead("revenue_month").over(month_window), -1)
    observed_revenue = when(col("month") == col("revenue_month"), col("revenue"))
    return (
        sum_revenue_by_month(get_paid_payments(spark, source))
        .withColumn("fill_until", coalesce(fill_end_month, "revenue_month"))
        .withColumn("month", explode(months_spanning("revenue_month", "fill_until")))
        .select(
            "hotel_id",
            col("month").alias("revenue_month"),
            to_money_or_zero(observed_revenue).alias("revenue"),
        )
        .withColumns(
            {
                "mom_growth_pct": growth_percent(
                    "revenue", lag("revenue", 1).over(month_window)
                ),
                "yoy_growth_pct": growth_percent(
                    "revenue", lag("revenue", 12).over(month_window)
                ),
            }
        )
    )


def yearly_revenue_decline(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Return hotels whose revenue fell year over year, largest percentage decline first.

    Only hotels with paid payments in both ``year`` and the previous year are included.
    """
    prev_year_col = f"revenue_{year - 1}"
    curr_year_col = f"revenue_{year}"
    in_latest_year = F.year("payment_date") == year
    declining_hotels = (
        get_paid_payments(spark, source)
        .filter(in_years("payment_date", year - 1, year))
        .groupBy("hotel_id")
        .agg(
            to_money(F.sum(when(~in_latest_year, col("amount")))).alias(prev_year_col),
            to_money(F.sum(when(in_latest_year, col("amount")))).alias(curr_year_col),
        )
        .filter(col(curr_year_col) < col(prev_year_col))
    )
    yoy_change = growth_percent(curr_year_col, prev_year_col).alias("yoy_change_pct")
    return (
        join_hotels(spark, source, declining_hotels)
        .select("hotel_id", "name", prev_year_col, curr_year_col, yoy_change)
        .orderBy(asc_nulls_last("yoy_change_pct"), "hotel_id")
    )


def revenue_by_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly revenue, bookings and paying guests to city, state, country and grand totals.

    Distinct guests are counted by first aggregating to one row per location and guest. This
    avoids skew from sending all rows for an agency account or the grand total to a single task.
    """
    revenue_by_booking = (
        read_table(spark, source, "payments")
        .filter(is_paid())
        .groupBy(
            "booking_id", F.year("payment_date").cast("bigint").alias("revenue_year")
        )
        .agg(to_money(F.sum("amount")).alias("revenue"))
        .join(read_table(spark, source, "bookings"), "booking_id")
    )
    geo_cols = ["country", "state", "city"]
    grouping_sets = [
        ["revenue_year", "guest_id", *geo_cols[:depth]]
        for depth in range(len(geo_cols) + 1)
    ]
    level_name = (
        when(grouping("country") == 1, "all")
        .when(grouping("state") == 1, "country")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        join_hotels(spark, source, revenue_by_booking)
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            level_name.alias("geo_level"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("bookings"),
        )
        .groupBy("revenue_year", "geo_level", *geo_cols)
        .agg(
            to_money(F.sum("revenue")).alias("revenue"),
            F.sum("bookings").alias("paid_bookings"),
            count("*").alias("paying_guests"),
        )
    )
