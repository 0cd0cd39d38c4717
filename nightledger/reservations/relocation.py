"""Resolve double bookings by reassigning the later booking to another room where possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    expr,
    inline,
    lead,
    lit,
    size,
    struct,
    when,
)

from nightledger.functions.stays import has_nights
from nightledger.operators.frames import union_all
from nightledger.operators.joins import semi_join, splittable_join
from nightledger.operators.ordered import ordered_groups, running_sum
from nightledger.operators.sweep import (
    ROWS_PER_SWEEP,
    compress_stay_ranges,
    split_earliest,
    sweep_groups,
)
from nightledger.reports.facts import get_active_bookings
from nightledger.reservations.calls import STAY_DATE_COLUMNS
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import Source, read_table

_PRIORITY_COLUMNS = ["booking_date", "booking_id"]
_ROOM_TYPE_KEYS = ["hotel_id", "room_type_id"]
_ROOM_BUCKET_KEYS = [*_ROOM_TYPE_KEYS, "wing"]
_DISPLACED_BOOKING_COLUMNS = [
    *_ROOM_BUCKET_KEYS,
    *_PRIORITY_COLUMNS,
    *STAY_DATE_COLUMNS,
]


def relocate_double_bookings(
    spark: SparkSession, source: Source, rows_per_sweep: int = ROWS_PER_SWEEP
) -> DataFrame:
    """Return bookings displaced by an earlier booking, with outcome ``moved`` or ``unplaced``.

    In booking order, each is assigned the lowest room ID of the same hotel and type that is free
    for the whole stay. ``rows_per_sweep`` limits the work per task and does not affect the result.
    """
    rooms = read_table(spark, source, "rooms").select("room_id", *_ROOM_TYPE_KEYS)
    stays = (
        get_active_bookings(spark, source)
        .filter(has_nights())
        .select("room_id", *_PRIORITY_COLUMNS, *STAY_DATE_COLUMNS)
    )
    displaced_stays = materialize(_find_displaced_stays(stays).join(rooms, "room_id"))
    retained_stays = stays.join(displaced_stays, "booking_id", "left_anti").select(
        "room_id", *STAY_DATE_COLUMNS
    )
    calendars = _build_room_calendars(
        semi_join(rooms, displaced_stays, _ROOM_TYPE_KEYS),
        retained_stays,
        rows_per_sweep,
    )
    reassignments = _reassign_rooms(displaced_stays, calendars, rows_per_sweep)
    outcome = when(col("new_room_id").isNull(), "unplaced").otherwise("moved")
    return displaced_stays.join(reassignments, "booking_id", "left").select(
        "booking_id", "room_id", outcome.alias("outcome"), "new_room_id"
    )


def _get_stay_slots(stays: list) -> list[range]:
    return compress_stay_ranges(
        [(stay.check_in_date, stay.check_out_date) for stay in stays]
    )


def _find_displaced_stays(stays: DataFrame) -> DataFrame:
    """Return the stays that overlap an earlier, retained booking for the same room.

    Among bookings with identical dates only the earliest can be retained, so the sweep input is
    deduplicated to one row per date range. Each run of overlapping stays is swept independently.
    Most date ranges have no conflicts and skip the sweep.
    """
    stay_keys = ["room_id", *STAY_DATE_COLUMNS]
    earliest_bookings = (
        stays.groupBy(*stay_keys)
        .agg(
            F.min(struct(*_PRIORITY_COLUMNS)).alias("first"),
            count("*").alias("bookings"),
        )
        .select(*stay_keys, "first.*", "bookings")
    )
    room_window = Window.partitionBy("room_id").orderBy(*STAY_DATE_COLUMNS)
    preceding_window = room_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps_preceding = F.max("check_out_date").over(preceding_window) > col(
        "check_in_date"
    )
    overlaps_next = lead("check_in_date").over(room_window) < col("check_out_date")
    overlapping_stays = (
        earliest_bookings.withColumns(
            {
                "clashes": (col("bookings") > 1) | overlaps_preceding | overlaps_next,
                "run": when(~overlaps_preceding.eqNullSafe(True), col("check_in_date")),
            }
        )
        .withColumn("run", F.max("run").over(room_window))
        .filter("clashes")
    )
    conflicts = (
        sweep_groups(
            overlapping_stays,
            ["room_id", "run"],
            _PRIORITY_COLUMNS,
            _select_retained_bookings,
            "keeper_id",
        )
        .filter("keeper_id IS NULL OR bookings > 1")
        .select(*stay_keys, "keeper_id")
    )
    is_retained = col("booking_id").eqNullSafe(col("keeper_id"))
    return stays.join(conflicts, stay_keys).filter(~is_retained).drop("keeper_id")


def _select_retained_bookings(stays: list) -> Iterator[int | None]:
    occupied_slots = set()
    for stay, slots in zip(stays, _get_stay_slots(stays)):
        if occupied_slots.isdisjoint(slots):
            occupied_slots.update(slots)
            yield stay.booking_id
        else:
            yield None


def _build_room_calendars(
    rooms: DataFrame, retained_stays: DataFrame, rows_per_sweep: int
) -> DataFrame:
    """Return retained stays in ``rooms``, split by room type and ID into task-sized buckets.

    ``wing`` is the bucket index. A room with no stays gets one zero-night placeholder stay.
    """
    placeholder_date = date_from_unix_date(lit(0))
    stay = struct(
        *(coalesce(name, placeholder_date).alias(name) for name in STAY_DATE_COLUMNS)
    )
    # Retained stays never overlap, so each room's list is bounded by the number of calendar days.
    stays_by_room = (
        rooms.join(retained_stays, "room_id", "left")
        .groupBy("room_id", *_ROOM_TYPE_KEYS)
        .agg(collect_list(stay).alias("stays"))
        .withColumn("kind", struct(_ROOM_TYPE_KEYS))
    )
    return (
        ordered_groups(stays_by_room, "kind", ["room_id"])
        .measure(so_far=running_sum(size("stays")))
        .rows.withColumn("wing", expr(f"(so_far - size(stays)) div {rows_per_sweep}"))
        .select(*_ROOM_BUCKET_KEYS, "room_id", inline("stays"))
    )


def _reassign_rooms(
    displaced_stays: DataFrame, calendars: DataFrame, rows_per_sweep: int
) -> DataFrame:
    """Return ``booking_id, new_room_id`` for the displaced bookings that can be reassigned.

    Bookings start in the first bucket, and unassigned ones are retried in the next, in priority
    order. Almost all room types have one bucket and few displaced bookings, so need only one pass.
    """
    calendars = materialize(calendars)
    last_buckets = calendars.groupBy(_ROOM_TYPE_KEYS).agg(
        F.max("wing").alias("last_wing")
    )
    pending = displaced_stays.withColumn("wing", lit(0)).select(
        _DISPLACED_BOOKING_COLUMNS
    )
    reassignments = []
    while True:
        batch, deferred = split_earliest(
            pending, _ROOM_BUCKET_KEYS, _PRIORITY_COLUMNS, rows_per_sweep
        )
        sweep_input = union_all([semi_join(calendars, batch, _ROOM_BUCKET_KEYS), batch])
        sweep_results = materialize(
            sweep_groups(
                sweep_input,
                _ROOM_BUCKET_KEYS,
                _PRIORITY_COLUMNS,
                _assign_first_fit,
                "new_room_id",
            )
            .filter(col("booking_id").isNotNull())
            .select(*_DISPLACED_BOOKING_COLUMNS, "new_room_id")
        )
        assigned = sweep_results.filter(col("new_room_id").isNotNull())
        reassignments.append(assigned.select("booking_id", "new_room_id"))
        calendars = calendars.union(
            assigned.select(*_ROOM_BUCKET_KEYS, "new_room_id", *STAY_DATE_COLUMNS)
        )

        unassigned = splittable_join(
            sweep_results.filter(col("new_room_id").isNull()),
            last_buckets,
            _ROOM_TYPE_KEYS,
        )
        retries = unassigned.filter("wing < last_wing").withColumn(
            "wing", col("wing") + 1
        )
        pending = retries.select(_DISPLACED_BOOKING_COLUMNS)
        if deferred is not None:
            # Availability only decreases, so prune later bookings whose dates already fit no bucket.
            unavailable_ranges = (
                unassigned.filter("wing = last_wing")
                .select(*_ROOM_TYPE_KEYS, *STAY_DATE_COLUMNS)
                .distinct()
            )
            remaining_deferred = splittable_join(
                deferred, unavailable_ranges, unavailable_ranges.columns, "left_anti"
            )
            pending = pending.unionByName(remaining_deferred)
        pending = materialize(pending)
        if pending.isEmpty():
            return union_all(reassignments)
        first_buckets = pending.groupBy(_ROOM_TYPE_KEYS).agg(
            F.min("wing").alias("first_wing")
        )
        is_remaining_bucket = col("wing") >= col("first_wing")
        calendars = materialize(
            splittable_join(
                calendars,
                first_buckets,
                _ROOM_TYPE_KEYS,
                "left_semi",
                is_remaining_bucket,
            )
        )


def _assign_first_fit(rows: list) -> Iterator[int | None]:
    """Assign each pending booking the bucket's lowest free room ID. Existing stays must come first.

    Sets of rooms are stored as bitmasks with one bit per room, so all rooms are checked at once.
    """
    room_ids = sorted({row.room_id for row in rows if row.booking_id is None})
    bit_index_by_room = {room_id: index for index, room_id in enumerate(room_ids)}
    all_rooms_mask = (1 << len(room_ids)) - 1
    occupied_masks = defaultdict(int)
    for row, slots in zip(rows, _get_stay_slots(rows)):
        free_mask = (
            1 << bit_index_by_room[row.room_id]
            if row.booking_id is None
            else all_rooms_mask
        )
        for slot in slots:
            free_mask &= ~occupied_masks[slot]
        lowest_bit = free_mask & -free_mask
        for slot in slots:
            occupied_masks[slot] |= lowest_bit
        yield room_ids[lowest_bit.bit_length() - 1] if lowest_bit else None
