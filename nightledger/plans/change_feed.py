"""Apply the booking change feed to published copies of rooms and bookings.

Each published row stores the ``last_seq`` applied to it, so the feed can be replayed, or applied
in batches in any order, against the same ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.reservations.changes import (
    changes_to_bookings,
    get_latest_room_statuses,
    with_null_last_seq,
    get_updated_rooms,
)
from nightledger.sources.merge import merge_latest
from nightledger.sources.store import Change, TableStore, Upsert, open_store
from nightledger.sources.tables import Source, read_table


def room_changes(store: TableStore, statuses_df: DataFrame) -> dict[str, Change]:
    """Build the upsert that applies the latest statuses in ``statuses_df`` to the rooms table."""
    rooms_df = store.lookup("rooms", statuses_df.select("room_id"))
    return {"rooms": Upsert(get_updated_rooms(rooms_df, statuses_df), ["room_id"])}


def sync_room_status(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update each room's status from its latest confirmation or cancellation."""
    store = open_store(spark, output, "room-status")
    store.start_from({"rooms": with_null_last_seq(read_table(spark, source, "rooms"))})
    statuses_df = get_latest_room_statuses(read_table(spark, source, "booking_changes"))
    store.publish(room_changes(store, statuses_df))
    return store["rooms"].select("room_id", "status", "last_seq")


def merge_booking_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the bookings table and return the full table."""
    store = open_store(spark, output, "bookings")
    store.start_from(
        {"bookings": with_null_last_seq(read_table(spark, source, "bookings"))}
    )
    changes_df = changes_to_bookings(read_table(spark, source, "booking_changes"))
    updated_df = merge_latest(store, "bookings", changes_df, ["booking_id"], "last_seq")
    store.publish({"bookings": Upsert(updated_df, ["booking_id"])})
    return store["bookings"]
