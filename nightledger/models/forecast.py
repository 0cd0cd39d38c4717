"""Forecast next year's arrivals from each hotel's level and seasonality and platform growth."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    make_date,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
)

from nightledger.functions.dates import month_number
from nightledger.reports.facts import REPORT_YEAR, get_active_bookings, join_hotels
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import Source

# The weight of a year of history relative to the year after it.
_DECAY_FACTOR = 0.8
# The weight of each adjacent month when smoothing a month's seasonal factor.
_NEIGHBOUR_WEIGHT = 0.75
# Pseudo-count that shrinks estimates from a short history towards the platform's seasonality.
_PRIOR_ARRIVALS = 5.0
# A hotel is treated as closed if more than this many arrivals were expected since its last one.
_MISSED_ARRIVALS = 10.0


@dataclass(frozen=True)
class _PlatformTrend:
    """Platform-wide annual growth and twelve monthly seasonal factors with a mean of 1."""

    growth: float
    seasons: list[float]


def _monthly_hotel_arrivals(
    spark: SparkSession, source: Source, year: int
) -> DataFrame:
    """Return ``hotel_id, month, arrivals``, where ``month`` is 0 for January of ``year``.

    ``opened`` and ``last_seen`` are the hotel's first and last month with arrivals before ``year``.
    """
    month_offset = (month_number("check_in_date") - (year * 12 + 1)).alias("month")
    counts = (
        get_active_bookings(spark, source)
        .groupBy("hotel_id", month_offset)
        .agg(count("*").alias("arrivals"))
        .filter("month < 12")
    )
    window = Window.partitionBy("hotel_id")
    past_month = when(col("month") < 0, col("month"))
    return (
        join_hotels(spark, source, counts)
        .select(counts.columns)
        .withColumns(
            {
                "opened": F.min(past_month).over(window),
                "last_seen": F.max(past_month).over(window),
            }
        )
        .filter(col("opened").isNotNull())
    )


def _fit_platform_trend(history: DataFrame) -> _PlatformTrend:
    """Estimate platform-wide growth and seasonality.

    Growth is measured on the hotels that were open throughout the last two years.
    """
    is_established = "opened <= -24 AND last_seen >= -3"
    per_calendar_month = (
        history.groupBy(pmod("month", 12))
        .agg(
            F.sum("arrivals").alias("ever"),
            expr(f"sum(IF({is_established} AND month >= -12, arrivals, 0)) AS latest"),
            expr(
                f"sum(IF({is_established} AND month BETWEEN -24 AND -13, arrivals, 0)) AS earlier"
            ),
        )
        .collect()
    )
    totals = [_PRIOR_ARRIVALS] * 12
    latest_total = previous_total = sum(totals)
    for row in per_calendar_month:
        totals[row[0]] += row.ever
        latest_total = latest_total + row.latest
        previous_total = previous_total + row.earlier
    return _PlatformTrend(
        latest_total / previous_total, [12 * total / sum(totals) for total in totals]
    )


def _smooth_adjacent_months(col_name: str) -> Column:
    """Add the weighted adjacent months to each month's value, wrapping from December to January."""
    window = Window.partitionBy("hotel_id").orderBy("calendar_month")
    prev_value = coalesce(
        lag(col_name, 1).over(window), lead(col_name, 11).over(window)
    )
    next_value = coalesce(
        lead(col_name, 1).over(window), lag(col_name, 11).over(window)
    )
    return col(col_name) + _NEIGHBOUR_WEIGHT * (prev_value + next_value)


def _sum_over_months(value: Column | str) -> Column:
    """Sum ``value`` over a hotel's twelve months, in a fixed order for deterministic results."""
    window = (
        Window.partitionBy("hotel_id").orderBy("calendar_month").rowsBetween(-11, 11)
    )
    return F.sum(value).over(window)


def _sum_over_past_years(term: Callable[[Column], Column]) -> Column:
    """Sum ``term(years_ago)`` over the past years the hotel was open in this calendar month."""
    years_open = expr("int((calendar_month - opened) div 12)")
    year_offsets = array_remove(sequence(lit(0), years_open), 0)
    return aggregate(
        year_offsets, lit(0.0), lambda acc, years_ago: acc + term(years_ago)
    )


def _aggregate_calendar_months(
    monthly_arrivals: DataFrame, trend: _PlatformTrend
) -> DataFrame:
    """Return twelve rows per hotel, with each month's decay-weighted past arrivals as ``observed``.

    ``exposure`` is the expected arrivals over the same months for a hotel of level ``unit``. Its
    terms are computed in log space and scaled by the largest to avoid overflow on long histories.
    """

    def arrivals(years_ago: Column | int) -> Column:
        return coalesce(col("by_month")[col("calendar_month") - 12 * years_ago], lit(0))

    log_decay = math.log(_DECAY_FACTOR / trend.growth)
    log_unit = least(col("opened") / 12 * log_decay, lit(0.0))

    def exposure(years_ago: Column) -> Column:
        return exp(years_ago * log_decay + log_unit) / _DECAY_FACTOR

    platform_seasonality = lit(trend.seasons)[col("calendar_month")]
    return (
        monthly_arrivals.groupBy("hotel_id", "opened", "last_seen")
        .agg(
            map_from_entries(collect_list(struct("month", "arrivals"))).alias(
                "by_month"
            )
        )
        .withColumn("calendar_month", explode(sequence(lit(0), lit(11))))
        .withColumns(
            {
                "usual_season": platform_seasonality,
                "observed": _sum_over_past_years(
                    lambda years_ago: _DECAY_FACTOR ** (years_ago - 1)
                    * arrivals(years_ago)
                ),
                "exposure": platform_seasonality * _sum_over_past_years(exposure),
                "unit": exp(log_unit),
                "actual_arrivals": arrivals(0),
            }
        )
    )


def arrivals_forecast(
    spark: SparkSession, source: Source, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast each hotel's monthly arrivals for ``year`` using only earlier years.

    Past arrivals are compared with a baseline of platform seasonality and growth. The ratio over
    the full year gives the hotel's level, and the ratio around each month gives its seasonality.
    """
    monthly_arrivals = materialize(_monthly_hotel_arrivals(spark, source, year))
    trend = _fit_platform_trend(monthly_arrivals.filter("month < 0"))

    level = _sum_over_months("observed") / _sum_over_months("exposure")
    hotel_seasonality = (_smooth_adjacent_months("observed") + _PRIOR_ARRIVALS) / (
        _smooth_adjacent_months("exposure") * level + _PRIOR_ARRIVALS
    )
    inactive_years = expr("(calendar_month - last_seen - 1) div 12")
    has_closed = _sum_over_months(col("forecast") * inactive_years) > _MISSED_ARRIVALS
    return (
        _aggregate_calendar_months(monthly_arrivals, trend)
        .withColumn(
            "forecast", level * col("unit") * col("usual_season") * hotel_seasonality
        )
        .select(
            "hotel_id",
            make_date(lit(year), col("calendar_month") + 1, lit(1)).alias(
                "arrival_month"
            ),
            "actual_arrivals",
            when(has_closed, 0.0).otherwise(col("forecast")).alias("forecast_arrivals"),
        )
    )
