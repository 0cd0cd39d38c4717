"""Streaming jobs on the booking CDC feed, whose events can be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
)

from nightledger.functions.stays import is_cancellation, is_confirmation
from nightledger.operators.keyed import latest_per_key
from nightledger.plans.change_feed import room_changes
from nightledger.reports.demand import count_cancellations, with_cancellation_rate
from nightledger.reservations.changes import (
    changes_to_bookings,
    get_latest_room_statuses,
    with_null_last_seq,
)
from nightledger.sources.merge import merge_sums, get_new_records
from nightledger.sources.scratch import Scratch, materialize
from nightledger.sources.store import Append, Change, Upsert, open_store
from nightledger.sources.tables import Source, read_stream, read_table
from nightledger.streaming.runner import run_stream


def sync_room_status_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each room's status from its latest confirmation or cancellation."""
    store = open_store(spark, output, "room-status")
    store.start_from({"rooms": with_null_last_seq(read_table(spark, source, "rooms"))})
    store.keep_sorted(rooms="room_id")
    statuses_df = get_latest_room_statuses(
        read_stream(spark, source, "booking_changes")
    )
    run_stream(
        statuses_df,
        store,
        lambda batch_df, _scratch: room_changes(store, batch_df),
        every,
    )
    return store["rooms"].select("room_id", "status", "last_seq")


def cancellation_rate_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each hotel's cancellation rate as bookings change status or hotel.

    A changed booking's previous state is retracted from the counts and its new state is added,
    so unchanged bookings are never recounted.
    """
    bookings_df = read_table(spark, source, "bookings")
    store = open_store(spark, output, "cancellation-rates")
    store.keep_sorted(booking_states="booking_id", cancellation_rates="hotel_id")
    store.start_from(
        {
            "booking_states": with_null_last_seq(
                bookings_df.select("booking_id", "hotel_id", "booking_status")
            ),
            "cancellation_rates": with_cancellation_rate(
                count_cancellations(bookings_df)
            ),
        }
    )

    def process_batch(changes_df: DataFrame, scratch: Scratch) -> dict[str, Change]:
        before_df = materialize(
            store.lookup("booking_states", changes_df.select("booking_id"))
        )
        versions_df = before_df.union(
            changes_to_bookings(changes_df).select(before_df.columns)
        )
        after_df = materialize(latest_per_key(versions_df, ["booking_id"], "last_seq"))
        retractions_df = count_cancellations(before_df).selectExpr(
            "hotel_id", "-total_bookings", "-cancelled_bookings"
        )
        deltas_df = scratch.stage(count_cancellations(after_df).union(retractions_df))
        counts_df = merge_sums(store, "cancellation_rates", deltas_df, ["hotel_id"])
        rates_upsert = Upsert(
            with_cancellation_rate(counts_df),
            ["hotel_id"],
            kept_if="total_bookings > 0",
        )
        return {
            "booking_states": Upsert(after_df, ["booking_id"]),
            "cancellation_rates": rates_upsert,
        }

    run_stream(
        read_stream(spark, source, "booking_changes"), store, process_batch, every
    )
    return store["cancellation_rates"]


def _aggregate_daily_activity(changes_df: DataFrame) -> DataFrame:
    is_late = col("received_at") - col("changed_at") > expr("INTERVAL 24 HOURS")
    return changes_df.groupBy(
        "hotel_id", col("changed_at").cast("date").alias("activity_date")
    ).agg(
        count("*").alias("change_count"),
        count_if(col("op") == "INSERT").alias("new_bookings"),
        count_if(is_cancellation()).alias("cancellations"),
        count_if(is_late).alias("late_changes"),
    )


def daily_activity_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count changes per hotel and commit date, and how many arrived more than 24 hours late."""
    key_cols = ["hotel_id", "activity_date"]
    store = open_store(spark, output, "daily-activity")
    store.keep_sorted(counted_changes="seq", daily_activity=key_cols)

    def process_batch(changes_df: DataFrame, _scratch: Scratch) -> dict[str, Change]:
        new_df = materialize(
            get_new_records(store, "counted_changes", changes_df, ["seq"])
        )
        counts_df = merge_sums(
            store, "daily_activity", _aggregate_daily_activity(new_df), key_cols
        )
        return {
            "counted_changes": Append(new_df.select("seq")),
            "daily_activity": Upsert(counts_df, key_cols),
        }

    run_stream(
        read_stream(spark, source, "booking_changes"), store, process_batch, every
    )
    return store["daily_activity"]


def _find_quick_cancellations(changes_df: DataFrame) -> DataFrame:
    """Join confirmations to cancellations in the next 24 hours, where either side ``is_new``.

    The join key includes the calendar day to avoid a cross product of a hot booking's history.
    """
    change_date = col("changed_at").cast("date")
    confirmations_df = changes_df.filter(is_confirmation()).select(
        "booking_id",
        col("seq").alias("insert_seq"),
        "guest_id",
        "hotel_id",
        col("changed_at").alias("made_at"),
        col("is_new").alias("newly_made"),
        explode(array(change_date, date_add(change_date, 1))).alias("day"),
    )
    cancellations_df = changes_df.filter(is_cancellation()).select(
        "booking_id",
        col("seq").alias("cancel_seq"),
        "changed_at",
        "is_new",
        change_date.alias("day"),
    )
    seconds_held = (
        (col("changed_at") - col("made_at")).cast("bigint").alias("seconds_held")
    )
    return (
        confirmations_df.join(cancellations_df, ["booking_id", "day"])
        .filter("(newly_made OR is_new) AND insert_seq < cancel_seq")
        .filter("changed_at BETWEEN made_at AND made_at + INTERVAL 24 HOURS")
        .select(
            "booking_id",
            "insert_seq",
            "cancel_seq",
            "guest_id",
            "hotel_id",
            seconds_held,
        )
    )


def quick_cancellations_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on bookings cancelled within 24 hours of creation, once both events have arrived."""
    store = open_store(spark, output, "quick-cancellations")
    store.keep_sorted(watched_changes="booking_id")

    def process_batch(changes_df: DataFrame, _scratch: Scratch) -> dict[str, Change]:
        new_df = materialize(
            get_new_records(store, "watched_changes", changes_df, ["booking_id", "seq"])
        )
        candidates_df = new_df.withColumn("is_new", lit(True))
        if "watched_changes" in store:
            history_df = store.lookup(
                "watched_changes", changes_df.select("booking_id")
            )
            candidates_df = candidates_df.unionByName(
                history_df.withColumn("is_new", lit(False))
            )
        return {
            "watched_changes": Append(new_df),
            "alerts": Append(_find_quick_cancellations(candidates_df)),
        }

    relevant_changes_df = (
        read_stream(spark, source, "booking_changes")
        .filter(is_confirmation() | is_cancellation())
        .drop(
            "room_id", "booking_date", "check_in_date", "check_out_date", "num_guests"
        )
    )
    run_stream(relevant_changes_df, store, process_batch, every)
    return store["alerts"]
