"""Derive booking and room state from the booking change data capture (CDC) feed.

Changes may be late, duplicated or missing. All functions use the commit order, ``seq``, so
results do not depend on arrival order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, min_by, when

from nightledger.functions.stays import is_cancellation, is_confirmation
from nightledger.operators.ordered import (
    next_row,
    ordered_groups,
    previous_row,
    running_max,
)
from nightledger.schema import BOOKINGS
from nightledger.sources.tables import Source, read_table


def with_null_last_seq(df: DataFrame) -> DataFrame:
    """Add a null ``last_seq`` to stored rows, indicating that no change has been applied yet."""
    return df.withColumn("last_seq", lit(None).cast("bigint"))


def changes_to_bookings(changes: DataFrame) -> DataFrame:
    """Convert each insert or update to the resulting booking row, with its ``last_seq``."""
    bookings = changes.withColumnsRenamed(
        {"new_status": "booking_status", "seq": "last_seq"}
    )
    return bookings.select(*BOOKINGS.columns, "last_seq")


def get_latest_room_statuses(changes: DataFrame) -> DataFrame:
    """Return ``room_id, status, last_seq`` from each room's latest confirmation or cancellation.

    A confirmation marks the room occupied and a cancellation marks it available, regardless of
    stay dates or other bookings. Also supports streaming, with one state row per room.
    """
    return (
        changes.filter(is_confirmation() | is_cancellation())
        .groupBy("room_id")
        .agg(
            when(max_by(is_confirmation(), "seq"), "occupied")
            .otherwise("available")
            .alias("status"),
            F.max("seq").alias("last_seq"),
        )
    )


def get_updated_rooms(rooms: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return full updated rows for the ``rooms`` that have a newer entry in ``statuses``."""
    return (
        rooms.drop("status")
        .withColumnRenamed("last_seq", "seen")
        .join(statuses, "room_id")
        .filter("seen IS NULL OR seen < last_seq")
        .select(rooms.columns)
    )


def booking_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each booking's SCD Type 2 status history. ``valid_to`` is null for the current period.

    ``broken_links`` counts changes whose ``old_status`` differs from the previous change's
    ``new_status``, which indicates missing changes in the feed.
    """
    changes = (
        read_table(spark, source, "booking_changes")
        .select("booking_id", "seq", "old_status", "new_status", "changed_at")
        .distinct()
    )
    previous_status = col("before.new_status")
    is_period_start = ~previous_status.eqNullSafe(col("new_status"))
    has_status_mismatch = previous_status.isNotNull() & ~previous_status.eqNullSafe(
        col("old_status")
    )
    return (
        ordered_groups(changes, "booking_id", ["seq"])
        .measure(before=previous_row("new_status"), after=next_row("changed_at"))
        .measure(from_seq=running_max(when(is_period_start, col("seq"))))
        .rows.groupBy(
            "booking_id", "from_seq", col("new_status").alias("booking_status")
        )
        .agg(
            min_by("changed_at", "seq").alias("valid_from"),
            max_by("after.changed_at", "seq").alias("valid_to"),
            count("*").alias("change_count"),
            count_if(has_status_mismatch).alias("broken_links"),
        )
    )
