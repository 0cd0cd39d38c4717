"""Test the work per key on skewed synthetic data, where one hotel or room has most of the rows."""

from datetime import date, timedelta
from decimal import Decimal
from unittest import mock

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.classic.dataframe import DataFrame

from nightledger.models import recommendations
from nightledger.models.recommendations import hotel_recommendations
from nightledger.reservations import relocation
from nightledger.reservations.availability import room_availability_search
from nightledger.sources.tables import read_tables
from tests.awkward_data import write_tables
from tests.one_by_one import compute_expected_relocations
from tests.support import sort_rows, collect_sorted

OPENING = date(2024, 1, 1)


def stay(booking_id, day, guest_id=1, room_id=1, hotel_id=1):
    check_in = OPENING + timedelta(day)
    stay_dates = check_in, check_in + timedelta(1)
    return booking_id, guest_id, hotel_id, room_id, OPENING, *stay_dates, 1, "confirmed"


def rooms(count):
    return [(room_id, 1, 1, "1", 1, "available") for room_id in range(count)]


def capture_join_inputs(build_df, join_keys):
    """Call ``build_df`` and return its result and both sides of its last join on ``join_keys``."""
    with mock.patch.object(
        DataFrame, "join", autospec=True, side_effect=DataFrame.join
    ) as join_spy:
        result_df = build_df()
    join_args = [
        call.args for call in join_spy.call_args_list if isinstance(call.args[2], list)
    ]
    return result_df, *[args[:2] for args in join_args if args[2] == join_keys][-1]


def max_group_size(df, group_keys):
    return df.groupBy(group_keys).count().agg(F.max("count")).first()[0] or 0


def test_availability_search_bounds_join_fanout_for_large_hotel(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        room_types=[(1, 1, "Twin", Decimal(50), 2)],
        rooms=rooms(3000),
        bookings=[stay(n, day=n % 100, room_id=n) for n in range(3000)],
    )
    check_in = date_add(lit(OPENING), col("id").cast("int"))
    requests_df = spark.range(100).withColumns(
        {
            "request_seq": col("id"),
            "call_type": lit("book"),
            "hotel_id": lit(1).cast("long"),
            "num_guests": lit(2),
            "check_in": check_in,
            "check_out": check_in + 1,
        }
    )
    tables = read_tables(spark, data_dir) | {"booking_requests": requests_df}
    join_keys = ["hotel_id", "block"]
    result_df, searches_df, offers_df = capture_join_inputs(
        lambda: room_availability_search(spark, tables), join_keys
    )
    assert collect_sorted(result_df) == [(n, 2970, int(n == 0), 50) for n in range(100)]
    assert searches_df.join(offers_df, join_keys).count() <= 100 * 35


def test_fallback_list_lookups_are_distributed_across_join_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hotels=[(n, "Alder Inn", "Aston", "North", "USA", 3, 1) for n in range(30)],
        guests=[
            (n, "Ana Vale", None, None, None, None, None, OPENING) for n in range(3000)
        ],
        bookings=[
            stay(n, 0, guest_id=n, hotel_id=n % 30 if n % 3 else 0) for n in range(3000)
        ],
    )
    join_keys = ["favourite", "counted_from", "page", "copy"]
    result_df, lookups_df, _ = capture_join_inputs(
        lambda: hotel_recommendations(spark, data_dir), join_keys
    )
    assert result_df.count() == 5 * 3000
    assert max_group_size(lookups_df.filter("counted_from > 0"), join_keys) <= 30


def write_hub_hotel_tables(tmp_path):
    """Write tables where guest 0 visits hotels 0-6, guest 1 hotel 9, and all others hotel 0."""
    visits = (
        [(0, hotel) for hotel in range(6, -1, -1)]
        + [(1, 9)]
        + [(n, 0) for n in range(2, 300)]
    )
    return write_tables(
        tmp_path,
        hotels=[(n, "Alder Inn", "Aston", "North", "USA", 3, 1) for n in range(10)],
        guests=[
            (n, "Ana Vale", None, None, None, None, None, OPENING) for n in range(300)
        ],
        bookings=[
            stay(n, n, guest, hotel_id=hotel) for n, (guest, hotel) in enumerate(visits)
        ],
    )


def test_only_guests_with_too_few_candidates_use_fallback_list(spark, tmp_path):
    data_dir = write_hub_hotel_tables(tmp_path)
    join_keys = ["favourite", "counted_from", "page", "copy"]
    result_df, lookups_df, _ = capture_join_inputs(
        lambda: hotel_recommendations(spark, data_dir), join_keys
    )
    assert collect_sorted(result_df) == [
        (0, 1, 9),
        *((1, rank, rank - 1) for rank in range(1, 6)),
        *((guest, rank, rank) for guest in range(2, 300) for rank in range(1, 6)),
    ]
    assert {
        row.guest_id for row in lookups_df.filter("counted_from > 0").collect()
    } == {0, 1}


def test_partition_count_scales_with_candidate_hotels(spark, tmp_path):
    data_dir = write_hub_hotel_tables(tmp_path)
    join_keys = ["guest_id", "hotel_id"]
    with mock.patch.object(recommendations, "_CANDIDATES_PER_TASK", 40):
        _, *join_inputs = capture_join_inputs(
            lambda: hotel_recommendations(spark, data_dir), join_keys
        )
    assert all(df.rdd.getNumPartitions() >= 300 * 6 / 40 for df in join_inputs)


def test_sweep_group_size_is_bounded_for_overbooked_room(spark, tmp_path):
    bookings = [stay(n, day=n % 5, room_id=0) for n in range(3000)]
    data_dir = write_tables(tmp_path, rooms=rooms(4), bookings=bookings)
    with mock.patch.object(
        relocation, "sweep_groups", wraps=relocation.sweep_groups
    ) as sweep_spy:
        relocations_df = relocation.relocate_double_bookings(
            spark, data_dir, rows_per_sweep=50
        )
    assert collect_sorted(relocations_df) == sort_rows(
        compute_expected_relocations(data_dir)
    )
    assert (
        max(max_group_size(*call.args[:2]) for call in sweep_spy.call_args_list)
        <= 2 * 50
    )
