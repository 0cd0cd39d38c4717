"""Incremental revenue aggregation over the payments stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.functions.stays import is_paid
from nightledger.reports.facts import sum_revenue_by_month
from nightledger.sources.merge import merge_sums
from nightledger.sources.scratch import Scratch
from nightledger.sources.store import Change, Replace, Upsert, open_store
from nightledger.sources.tables import Source, read_stream, read_table
from nightledger.streaming.runner import run_stream


def monthly_revenue_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sum paid payments by hotel and month, no matter how late they arrive."""
    key_cols = ["hotel_id", "revenue_month"]
    store = open_store(spark, output, "monthly-revenue")
    store.keep_sorted(booking_hotels="booking_id", monthly_revenue=key_cols)
    # Refresh the lookup table on every start, so a restart picks up newly created bookings.
    booking_hotels_df = read_table(spark, source, "bookings").select(
        "booking_id", "hotel_id"
    )
    store.publish({"booking_hotels": Replace(booking_hotels_df)})

    def process_batch(payments_df: DataFrame, scratch: Scratch) -> dict[str, Change]:
        bookings_df = store.lookup("booking_hotels", payments_df.select("booking_id"))
        deltas_df = scratch.stage(
            sum_revenue_by_month(payments_df.join(bookings_df, "booking_id"))
        )
        totals_df = merge_sums(store, "monthly_revenue", deltas_df, key_cols)
        return {"monthly_revenue": Upsert(totals_df, key_cols)}

    paid_df = read_stream(spark, source, "payments").filter(is_paid())
    run_stream(
        paid_df.select("booking_id", "payment_date", "amount"),
        store,
        process_batch,
        every,
    )
    return store["monthly_revenue"]
