"""Data marts published for dashboards and ad-hoc reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from nightledger.functions.dates import month_of
from nightledger.functions.money import to_money, to_money_or_zero
from nightledger.functions.stays import nights
from nightledger.operators.joins import semi_join
from nightledger.reports.facts import (
    get_paid_payments,
    sum_paid_by_booking,
    sum_revenue_by_month,
    get_rooms_with_types,
)
from nightledger.reservations.calls import CANCEL, filter_calls_by_type
from nightledger.sources.merge import merge_sums, get_new_records
from nightledger.sources.scratch import scratch_space
from nightledger.sources.store import Append, Replace, Upsert, open_store
from nightledger.sources.tables import Source, read_table


def booking_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build a denormalized fact table with one row per booking.

    Payments and reviews are aggregated before the join to avoid fan-out.
    """
    review_stats = (
        read_table(spark, source, "reviews")
        .groupBy("booking_id")
        .agg(
            count("*").alias("reviews"),
            max_by("rating", struct("review_date", "review_id")).alias("latest_rating"),
        )
    )
    hotels = read_table(spark, source, "hotels").select("hotel_id", "name")
    guests = read_table(spark, source, "guests").select("guest_id", "country")
    return (
        read_table(spark, source, "bookings")
        .join(
            sum_paid_by_booking(read_table(spark, source, "payments")),
            "booking_id",
            "left",
        )
        .join(review_stats, "booking_id", "left")
        .join(guests, "guest_id", "left")
        .join(
            get_rooms_with_types(spark, source).select("room_id", "type_name"),
            "room_id",
            "left",
        )
        .join(hotels, "hotel_id", "left")
        .select(
            "booking_id",
            "hotel_id",
            "guest_id",
            "booking_status",
            month_of("check_in_date").alias("check_in_month"),
            nights().alias("nights"),
            col("name").alias("hotel_name"),
            col("country").alias("guest_country"),
            "type_name",
            to_money_or_zero("paid_amount").alias("paid_amount"),
            coalesce("reviews", lit(0)).alias("review_count"),
            "latest_rating",
        )
    )


def publish_booking_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish :func:`booking_facts` partitioned by check-in month and return the stored table.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    facts = booking_facts(spark, source).hint("rebalance", "check_in_month")
    store = open_store(spark, output, "booking-facts")
    store.publish({"booking_facts": Replace(facts, partition_by="check_in_month")})
    return store["booking_facts"].select(facts.columns)


def refresh_revenue_after_refunds(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish monthly revenue, then incrementally subtract refunds for cancellation requests.

    Only the affected months are upserted. The refunded booking ids are published with them, so
    rerunning the job with the same ``output`` is idempotent.
    """
    merge_keys = ["hotel_id", "revenue_month"]
    zero = to_money(lit(0))
    revenue = col("revenue")
    measures = ["revenue_before", "amount_refunded", "revenue"]
    store = open_store(spark, output, "monthly-revenue")
    if "monthly_revenue" not in store:
        gross_revenue = sum_revenue_by_month(get_paid_payments(spark, source))
        initial_load = gross_revenue.select(*merge_keys, revenue, zero, revenue).toDF(
            *merge_keys, *measures
        )
        store.publish({"monthly_revenue": Replace(initial_load)})

    requests = read_table(spark, source, "booking_requests")
    cancelled_ids = filter_calls_by_type(requests, CANCEL).select("booking_id").dropna()
    new_cancellations = get_new_records(
        store, "refunded_bookings", cancelled_ids, ["booking_id"]
    )
    filtered_source = {
        name: semi_join(
            read_table(spark, source, name), new_cancellations, ["booking_id"]
        )
        for name in ("bookings", "payments")
    }
    with scratch_space(spark) as scratch:
        refunds = scratch.stage(
            sum_revenue_by_month(get_paid_payments(spark, filtered_source))
        )
        deltas = refunds.select(*merge_keys, zero, revenue, -revenue).toDF(
            *merge_keys, *measures
        )
        updates = merge_sums(store, "monthly_revenue", deltas, merge_keys)
        store.publish(
            {
                "monthly_revenue": Upsert(updates, merge_keys),
                "refunded_bookings": Append(new_cancellations),
            }
        )
    return store["monthly_revenue"]
