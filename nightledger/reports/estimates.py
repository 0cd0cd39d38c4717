"""Approximate metrics that use mergeable sketches to avoid a full sort or distinct count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from nightledger.functions.stays import payment_delay
from nightledger.reports.facts import (
    get_active_bookings,
    get_booking_payments,
    join_hotels,
)
from nightledger.reports.guests import compute_guest_spend
from nightledger.sources.tables import Source

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_distinct_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct guests per hotel, per state and overall from one HLL sketch per hotel."""
    hotel_sketches = (
        get_active_bookings(spark, source)
        .groupBy("hotel_id")
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg("guest_id", _REGISTER_BITS).alias("guests"),
        )
    )
    geo_level = (
        when(grouping("state") == 1, "all")
        .when(grouping("hotel_id") == 1, "state")
        .otherwise("hotel")
    )
    return (
        join_hotels(spark, source, hotel_sketches)
        .rollup("state", "hotel_id")
        .agg(
            geo_level.alias("geo_level"),
            F.sum("bookings").alias("total_bookings"),
            hll_sketch_estimate(hll_union_agg("guests")).alias("approx_guests"),
        )
        .select("geo_level", "state", "hotel_id", "total_bookings", "approx_guests")
    )


def _approx_percentiles(
    value: Column, points: Sequence[int], rank_error: float
) -> Column:
    """Build an aggregate that maps each percentile in ``points`` to its approximate value."""
    quantiles = [point / 100 for point in points]
    estimates = percentile_approx(value, quantiles, round(1 / rank_error))
    return map_from_arrays(lit(list(points)).cast("array<bigint>"), estimates)


def approx_spend_cutoffs(
    spark: SparkSession,
    source: Source,
    points: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate the spend percentiles that separate loyalty tiers without ranking the guests."""
    return (
        compute_guest_spend(spark, source)
        .agg(
            count("*").alias("guest_count"),
            _approx_percentiles(col("total_spend"), points, rank_error).alias(
                "cutoffs"
            ),
        )
        .select(
            "guest_count", explode("cutoffs").alias("percent_point", "spend_cutoff")
        )
        .select("percent_point", "guest_count", "spend_cutoff")
    )


def approx_payment_delay_percentiles(
    spark: SparkSession,
    source: Source,
    points: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each hotel's median and tail payment delays in days, which the mean hides."""
    hotel_delays = (
        get_booking_payments(spark, source)
        .groupBy("hotel_id")
        .agg(
            count("*").alias("payment_count"),
            _approx_percentiles(
                payment_delay().cast("bigint"), points, rank_error
            ).alias("delays"),
        )
    )
    return (
        join_hotels(spark, source, hotel_delays)
        .select("*", explode("delays").alias("percent_point", "delay_days"))
        .select("hotel_id", "percent_point", "payment_count", "delay_days")
    )
