"""Stream processing of reservation calls, with the same rules and tables as the batch jobs.

Book calls must arrive in processing order across micro-batches. Redelivered calls are
deduplicated, no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from nightledger.functions.money import to_money_or_zero
from nightledger.functions.stays import is_cancelled
from nightledger.plans.front_desk import FrontDesk
from nightledger.reports.facts import sum_paid_by_booking
from nightledger.reservations.admission import ACCEPTED
from nightledger.reservations.calls import BOOK, CANCEL
from nightledger.sources.store import open_store
from nightledger.sources.tables import BATCH_BYTES, Source, read_stream
from nightledger.streaming.runner import run_stream


def _process_call_stream(
    front_desk: FrontDesk, source: Source, every: str | None
) -> None:
    # Backlogged files may be out of order. Ordering only matters for book calls, so when those
    # are processed the whole backlog is read as a single micro-batch.
    batch_bytes = None if BOOK in front_desk.call_types else BATCH_BYTES
    calls_df = read_stream(
        front_desk.store.spark, source, "booking_requests", batch_bytes
    )
    front_desk.prepare_for_small_batches()
    run_stream(calls_df, front_desk.store, front_desk.serve, every)


def book_rooms_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Accept or reject book calls, tracking reserved nights and used ids. Decisions are final."""
    front_desk = FrontDesk(source, open_store(spark, output, "front-desk"), [BOOK])
    _process_call_stream(front_desk, source, every)
    is_accepted = (col("outcome") == ACCEPTED).alias("accepted")
    return front_desk.store["call_log"].select(
        "request_seq", "booking_id", "room_id", is_accepted
    )


def cancel_bookings_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Cancel bookings as calls arrive, in any order, and return the refund ledger."""
    store = open_store(spark, output, "front-desk")
    front_desk = FrontDesk(source, store, [CANCEL], tables=["bookings", "payments"])
    _process_call_stream(front_desk, source, every)
    refunds_df = store["refunds"]
    return refunds_df.select(
        "payment_id", "booking_id", "hotel_id", "amount", "payment_method"
    )


def reservation_calls_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process book and cancel calls; return each room's status, active bookings and paid amount."""
    store = open_store(spark, output, "front-desk")
    front_desk = FrontDesk(source, store)
    _process_call_stream(front_desk, source, every)
    room_totals_df = (
        store["bookings"]
        .join(sum_paid_by_booking(store["payments"]), "booking_id", "left")
        .groupBy("room_id")
        .agg(
            count_if(~is_cancelled()).alias("active"),
            F.sum("paid_amount").alias("paid"),
        )
    )
    return (
        store["rooms"]
        .join(room_totals_df, "room_id", "left")
        .select(
            "room_id",
            "status",
            coalesce("active", lit(0)).alias("active_bookings"),
            to_money_or_zero("paid").alias("paid_amount"),
        )
    )
