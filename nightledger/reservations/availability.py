"""Read-only room availability queries. Each request is evaluated against stored bookings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from nightledger.functions.stays import has_nights
from nightledger.operators.intervals import block_index, find_gaps, with_overlap_totals
from nightledger.operators.joins import splittable_join
from nightledger.reports.facts import get_active_bookings, get_rooms_with_types
from nightledger.reservations.calls import (
    REQUESTED_DATE_COLUMNS,
    BOOK,
    STAY_DATE_COLUMNS,
    filter_calls_by_type,
    with_asked_nights,
)
from nightledger.sources.tables import Source, read_table

# Sentinel offset in days from the Unix epoch, beyond any real date in either direction.
_END_OF_TIME = 2_000_000_000


def request_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and lowest ID of conflicting active bookings for each booking request."""
    requests = (
        filter_calls_by_type(read_table(spark, source, "booking_requests"), BOOK)
        .transform(with_asked_nights)
        .select("request_seq", "room_id", *REQUESTED_DATE_COLUMNS)
        .distinct()
    )
    booked_stays = (
        get_active_bookings(spark, source)
        .groupBy("room_id", *STAY_DATE_COLUMNS)
        .agg(count("*").alias("bookings"), F.min("booking_id").alias("booking_id"))
    )
    conflict_count = F.sum("bookings").alias("conflict_count")
    first_conflict_id = F.min("booking_id").alias("first_conflict_id")
    return (
        with_overlap_totals(
            requests,
            booked_stays,
            "room_id",
            REQUESTED_DATE_COLUMNS,
            STAY_DATE_COLUMNS,
            conflict_count,
            first_conflict_id,
        )
        .select("request_seq", "room_id", "conflict_count", "first_conflict_id")
        .fillna(0, ["conflict_count"])
    )


def find_free_periods(rooms: DataFrame, stays: DataFrame) -> DataFrame:
    """Return each room's maximal free periods ``gap_start, gap_end``, including open-ended ones."""
    sentinel_dates = array(
        *(date_from_unix_date(lit(day)) for day in (-_END_OF_TIME, _END_OF_TIME))
    )
    sentinel_stays = rooms.select(
        "room_id", explode(sentinel_dates).alias(STAY_DATE_COLUMNS[0])
    ).withColumn(STAY_DATE_COLUMNS[1], col(STAY_DATE_COLUMNS[0]))
    occupied_periods = (
        stays.filter(has_nights())
        .select("room_id", *STAY_DATE_COLUMNS)
        .unionByName(sentinel_stays)
    )
    return find_gaps(occupied_periods, "room_id", STAY_DATE_COLUMNS).join(
        rooms, "room_id"
    )


def _aggregate_free_periods(free_periods: DataFrame, searches: DataFrame) -> DataFrame:
    """Aggregate free periods into room counts per hotel and block of searched check-in dates.

    Periods are clipped to the block's searched date range, so rooms that are equivalent for every
    search share one row. The row count per block depends on the calendar, not the number of rooms.
    """
    search_bounds = searches.groupBy("hotel_id", "block").agg(
        F.min("check_in").alias("first_arrival"),
        F.max("check_in").alias("last_arrival"),
        F.max("check_out").alias("last_departure"),
    )
    blocks_by_hotel = search_bounds.groupBy("hotel_id").agg(
        sort_array(collect_list("block")).alias("blocks")
    )
    first_block = block_index("gap_start")
    last_block = block_index("gap_end")
    overlaps_search_range = (first_block <= element_at("blocks", -1)) & (
        element_at("blocks", 1) <= last_block
    )
    return (
        splittable_join(
            free_periods, blocks_by_hotel, ["hotel_id"], also=overlaps_search_range
        )
        .withColumn(
            "block",
            explode(
                F.filter("blocks", lambda block: block.between(first_block, last_block))
            ),
        )
        .join(search_bounds, ["hotel_id", "block"])
        .filter("gap_start <= last_arrival AND first_arrival < gap_end")
        .groupBy(
            "hotel_id",
            "block",
            "max_occupancy",
            greatest("gap_start", "first_arrival").alias("free_from"),
            least("gap_end", "last_departure").alias("free_until"),
        )
        .agg(
            count("*").alias("rooms"),
            F.min(struct("base_price", "room_id")).alias("best"),
        )
    )


def room_availability_search(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hotel's matching room count and cheapest match for each booking request.

    A room matches if it has enough capacity and one of its free periods contains the stay. Distinct
    searches are joined to aggregated free periods to avoid joining requests to individual rooms.
    """
    search_keys = ["hotel_id", "check_in", "check_out", "num_guests"]
    requests = (
        filter_calls_by_type(read_table(spark, source, "booking_requests"), BOOK)
        .filter(
            "hotel_id IS NOT NULL AND num_guests IS NOT NULL AND check_in < check_out"
        )
        .select("request_seq", *search_keys)
    )
    searches = (
        requests.select(*search_keys)
        .distinct()
        .withColumn("block", block_index("check_in"))
    )
    free_periods = find_free_periods(
        get_rooms_with_types(spark, source), get_active_bookings(spark, source)
    )
    search_results = (
        searches.join(
            _aggregate_free_periods(free_periods, searches), ["hotel_id", "block"]
        )
        .filter(
            "free_from <= check_in AND check_out <= free_until AND num_guests <= max_occupancy"
        )
        .groupBy(*search_keys)
        .agg(F.sum("rooms").alias("rooms"), F.min("best").alias("best"))
    )
    return splittable_join(
        requests.distinct(), search_results, search_keys, "left"
    ).select(
        "request_seq",
        coalesce("rooms", lit(0)).alias("free_rooms"),
        col("best.room_id").alias("best_room_id"),
        col("best.base_price").alias("best_base_price"),
    )
