"""Guest booking frequency, spend and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_set,
    count,
    datediff,
    dense_rank,
    desc,
    explode,
)

from nightledger.functions.dates import month_number, month_of
from nightledger.functions.money import to_money, percent
from nightledger.functions.stays import nights
from nightledger.operators.ordered import (
    ordered_groups,
    position,
    previous_row,
    running_sum,
    with_tile,
)
from nightledger.reports.facts import (
    GUEST_SPEND,
    get_active_bookings,
    has_precomputed,
    sum_revenue_by,
    sum_paid_by_booking,
    join_guests,
)
from nightledger.sources.tables import Source, read_table


def compute_guest_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paying guest with their ``total_spend``."""
    if has_precomputed(source, GUEST_SPEND):
        return source[GUEST_SPEND]
    return join_guests(
        spark, source, sum_revenue_by(spark, source, "guest_id", "total_spend")
    )


def frequent_guests(
    spark: SparkSession, source: Source, more_than: int = 3
) -> DataFrame:
    """Return guests with more than ``more_than`` bookings of any status, highest count first."""
    frequent_guest_counts = (
        read_table(spark, source, "bookings")
        .groupBy("guest_id")
        .agg(count("*").alias("total_bookings"))
        .filter(col("total_bookings") > more_than)
    )
    return (
        join_guests(spark, source, frequent_guest_counts)
        .select("guest_id", "full_name", "total_bookings")
        .orderBy(desc("total_bookings"), "guest_id")
    )


def top_spenders_by_country(
    spark: SparkSession, source: Source, levels: int = 5
) -> DataFrame:
    """Return the guests in each country's top ``levels`` dense ranks by total spend.

    Spark applies the rank limit in every task before the shuffle, so even the largest
    country's window partition receives only the top-ranked guests from each task.
    """
    spend_window = Window.partitionBy("country").orderBy(desc("total_spend"))
    return (
        compute_guest_spend(spark, source)
        .select("guest_id", "full_name", "country", "total_spend")
        .withColumn("spend_rank", dense_rank().over(spend_window))
        .filter(col("spend_rank") <= levels)
        .withColumn("spend_rank", col("spend_rank").cast("bigint"))
        .orderBy(asc_nulls_last("country"), "spend_rank", "guest_id")
    )


def _with_quartile(guests: DataFrame, figure: str, name: str) -> DataFrame:
    return with_tile(guests, [desc(figure), "guest_id"], tiles=4, name=name)


def guest_spend_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each paying guest a spend quartile, with the highest spenders in quartile 1."""
    return (
        compute_guest_spend(spark, source)
        .select("guest_id", "full_name", "total_spend")
        .transform(_with_quartile, "total_spend", "spend_quartile")
    )


def guest_loyalty_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each paying guest's recency, frequency and spend (RFM) quartiles; 1 is best."""
    rfm_metrics = (
        read_table(spark, source, "bookings")
        .join(sum_paid_by_booking(read_table(spark, source, "payments")), "booking_id")
        .groupBy("guest_id")
        .agg(
            F.max("booking_date").alias("last_booking_date"),
            count("*").alias("paid_bookings"),
            to_money(F.sum("paid_amount")).alias("total_spend"),
        )
    )
    return (
        join_guests(spark, source, rfm_metrics)
        .select(*rfm_metrics.columns)
        .transform(_with_quartile, "last_booking_date", "recency_quartile")
        .transform(_with_quartile, "paid_bookings", "frequency_quartile")
        .transform(_with_quartile, "total_spend", "spend_quartile")
    )


def guest_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by first booking month."""
    active_months = (
        get_active_bookings(spark, source)
        .groupBy("guest_id")
        .agg(collect_set(month_of("booking_date")).alias("months"))
    )
    months_since = (month_number("month") - month_number("cohort_month")).cast("bigint")
    # Every guest is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_guests").over(Window.partitionBy("cohort_month"))
    return (
        join_guests(spark, source, active_months)
        .withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_guests"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_guests"),
            "active_guests",
        )
        .withColumn("retention_pct", percent("active_guests", "cohort_guests"))
    )


def guest_return_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Number each guest's stays, adding days since the previous stay and cumulative nights."""
    stays = get_active_bookings(spark, source).select(
        "booking_id", "guest_id", "hotel_id", "check_in_date", "check_out_date"
    )
    history = ordered_groups(
        stays, "guest_id", ["check_in_date", "booking_id"]
    ).measure(
        stay_no=position(),
        last_stay=previous_row("hotel_id", "check_out_date"),
        nights_to_date=running_sum(nights()),
    )
    gap_days = datediff("check_in_date", "last_stay.check_out_date").cast("bigint")
    return history.rows.select(
        "booking_id",
        "guest_id",
        "stay_no",
        gap_days.alias("days_since_last_stay"),
        (col("hotel_id") == col("last_stay.hotel_id")).alias("same_hotel"),
        "nights_to_date",
    )
