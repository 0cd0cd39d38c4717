"""Pre-aggregated summaries shared by reports that run in the same job.

Each summary is exposed only to its declared readers, since it omits data they do not need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trunc

from nightledger.functions.money import to_money
from nightledger.reports import demand, facts, guests, revenue, service
from nightledger.sources.tables import Source

Report = Callable[[SparkSession, Source], DataFrame]


@dataclass(frozen=True)
class Summary:
    """An aggregate built by ``compute`` that ``readers`` look up in their source by ``name``."""

    name: str
    compute: Report
    readers: tuple[Report, ...]


def _compute_spend_for_rankings(spark: SparkSession, source: Source) -> DataFrame:
    spend = guests.compute_guest_spend(spark, source)
    return spend.select("guest_id", "full_name", "country", "total_spend")


def _aggregate_yearly_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate paid payments by hotel and year, for reports that only sum over whole years."""
    return (
        facts.get_paid_payments(spark, source)
        .groupBy("hotel_id", trunc("payment_date", "year").alias("payment_date"))
        .agg(to_money(F.sum("amount")).alias("amount"))
        .withColumn("payment_status", lit("paid"))
    )


SUMMARIES = (
    Summary(
        facts.HOTEL_BOOKING_COUNTS,
        demand.hotel_booking_counts,
        (
            demand.bookings_by_city,
            demand.cancellation_rate_by_hotel,
            service.bookings_per_staff,
        ),
    ),
    Summary(
        facts.HOTEL_RATINGS,
        service.hotel_ratings,
        (service.average_rating_by_hotel, service.most_low_rated_hotels),
    ),
    Summary(
        facts.GUEST_SPEND,
        _compute_spend_for_rankings,
        (guests.top_spenders_by_country, guests.guest_spend_quartiles),
    ),
    Summary(
        facts.BOOKING_PAYMENTS,
        _aggregate_yearly_payments,
        (
            revenue.revenue_by_hotel,
            revenue.revenue_rank_in_state,
            revenue.yearly_revenue_decline,
        ),
    ),
)


def get_shared_summaries(reports: Sequence[Report]) -> list[Summary]:
    """Return the summaries used by at least two of ``reports``."""
    return [
        summary for summary in SUMMARIES if len(set(reports) & set(summary.readers)) > 1
    ]
