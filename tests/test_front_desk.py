"""Test that parallel and sequential call processing produce the same outcomes and tables."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import col

from nightledger.plans import front_desk
from nightledger.plans.change_feed import merge_booking_changes
from nightledger.reservations import admission
from nightledger.reservations.admission import decide_book_calls
from nightledger.reservations.calls import BOOK, CANCEL, filter_calls_by_type
from nightledger.sources.store import TableStore, open_store
from nightledger.sources.tables import read_tables
from nightledger.streaming.front_desk import book_rooms_stream, reservation_calls_stream
from tests.awkward_data import write_tables
from tests.one_by_one import SequentialDesk
from tests.support import (
    assert_store_matches_desk,
    sort_rows,
    collect_sorted,
    crash_before_publish,
)

NOON = datetime(2026, 1, 5, 12)
PRICE = Decimal("500.00")


def make_book_call(booking_id, room_id, day_offset, nights=2):
    check_in = date(2026, 5, 1) + timedelta(day_offset)
    return (
        BOOK,
        booking_id,
        1,
        1,
        room_id,
        check_in,
        check_in + timedelta(nights),
        2,
        PRICE,
        NOON,
    )


def make_cancel_call(booking_id):
    return (CANCEL, booking_id, *[None] * 7, NOON)


def write_small_hotel(data_dir, calls):
    return write_tables(
        data_dir,
        hotels=[(1, "Alder Inn", "Aston", "North", "USA", 3, 300)],
        guests=[(1, "Ana Vale", None, None, None, None, None, date(2025, 1, 1))],
        rooms=[
            (room_id, 1, 1, str(room_id), 1, "maintenance") for room_id in range(300)
        ],
        booking_requests=[(seq, *call) for seq, call in enumerate(calls)],
    )


def select_log_columns(log, *columns):
    return sort_rows([call[column] for column in columns] for call in log)


def assert_decided_in_order(spark, data_dir, call_types, **options):
    store = open_store(spark, None, "admission")
    store.start_from(read_tables(spark, data_dir))
    calls_df = store["booking_requests"].distinct()
    cancels_df = (
        filter_calls_by_type(calls_df, CANCEL) if CANCEL in call_types else None
    )
    outcomes_df = decide_book_calls(
        filter_calls_by_type(calls_df, BOOK), cancels_df, store, **options
    )
    expected = [
        c for c in SequentialDesk(data_dir, *call_types).log if c["call_type"] == BOOK
    ]
    columns = ["request_seq", "outcome"]
    assert collect_sorted(outcomes_df.select(columns)) == select_log_columns(
        expected, *columns
    )


def test_book_rooms(spark, tables, tmp_path):
    desk = SequentialDesk(tables, BOOK)
    result_df = front_desk.book_rooms(spark, tables, str(tmp_path))
    assert collect_sorted(result_df) == select_log_columns(
        desk.log, "request_seq", "booking_id", "room_id", "outcome"
    )
    assert_store_matches_desk(TableStore(spark, str(tmp_path)), desk)


def test_inserted_rows_match_accepted_bookings_and_payments(spark, tables):
    desk = SequentialDesk(tables, BOOK)
    accepted_ids = [
        call["booking_id"] for call in desk.log if call["outcome"] == "accepted"
    ]
    expected = sort_rows(
        {**desk.bookings[key], **desk.payments[key]}.values() for key in accepted_ids
    )
    assert (
        collect_sorted(front_desk.book_rooms_inserted_rows(spark, tables)) == expected
    )


def test_cancel_bookings_is_idempotent(spark, awkward_tables, tmp_path):
    first_run = collect_sorted(
        front_desk.cancel_bookings(spark, awkward_tables, str(tmp_path))
    )
    assert (
        collect_sorted(front_desk.cancel_bookings(spark, awkward_tables, str(tmp_path)))
        == first_run
    )
    assert_store_matches_desk(
        TableStore(spark, str(tmp_path)), SequentialDesk(awkward_tables, CANCEL)
    )


def test_replay(spark, tables, tmp_path):
    desk = SequentialDesk(tables, BOOK, CANCEL)
    result_df = front_desk.replay_reservation_calls(spark, tables, str(tmp_path))
    assert_store_matches_desk(TableStore(spark, str(tmp_path)), desk)
    for call in desk.log:
        if call["call_type"] == BOOK and call["outcome"] != "accepted":
            call["outcome"] = "rejected"
    assert collect_sorted(result_df) == select_log_columns(desk.log, *result_df.columns)


def test_status_lookup(spark, tables):
    desk = SequentialDesk(tables, BOOK, CANCEL)
    requested_ids = {call["booking_id"] for call in desk.log}
    assert collect_sorted(front_desk.replay_status_lookup(spark, tables)) == sort_rows(
        (
            key,
            booking["room_id"],
            booking["booking_status"],
            desk.total(key, "paid"),
            desk.total(key, "refunded"),
            desk.rooms.get(booking["room_id"], {}).get("status"),
        )
        for key, booking in desk.bookings.items()
        if key in requested_ids
    )


def test_book_rooms_stream(spark, tables):
    assert collect_sorted(book_rooms_stream(spark, tables)) == sort_rows(
        (
            call["request_seq"],
            call["booking_id"],
            call["room_id"],
            call["outcome"] == "accepted",
        )
        for call in SequentialDesk(tables, BOOK).log
    )


def test_reservation_calls_stream(spark, tables):
    desk = SequentialDesk(tables, BOOK, CANCEL)
    assert collect_sorted(reservation_calls_stream(spark, tables)) == sort_rows(
        (
            key,
            room["status"],
            sum(
                booking["booking_status"] != "cancelled"
                for booking in desk.bookings_of[key]
            ),
            sum(
                desk.total(booking["booking_id"], "paid")
                for booking in desk.bookings_of[key]
            ),
        )
        for key, room in desk.rooms.items()
    )


def test_booking_occupies_room_and_cancellation_releases_and_refunds(spark, tmp_path):
    calls = [make_book_call(900, 7, 0, nights=4), make_cancel_call(900)]
    output_dir = str(tmp_path / "desk")
    booked_df = front_desk.replay_status_lookup(
        spark, write_small_hotel(tmp_path / "a", calls[:1]), output_dir
    )
    assert collect_sorted(booked_df) == [(900, 7, "confirmed", PRICE, 0, "occupied")]
    cancelled_df = front_desk.replay_status_lookup(
        spark, write_small_hotel(tmp_path / "b", calls), output_dir
    )
    assert collect_sorted(cancelled_df) == [
        (900, 7, "cancelled", 0, PRICE, "available")
    ]


def test_mixed_call_sequence_produces_expected_outcomes(spark, tmp_path):
    cases = [
        (make_cancel_call(1), "ignored"),
        (make_book_call(1, 7, 0), "accepted"),
        (make_book_call(2, 7, 1), "conflict"),
        (make_book_call(2, 7, 2), "accepted"),
        (make_book_call(1, 8, 0), "duplicate"),
        (make_book_call(3, 7, 1, nights=-1), "conflict"),
        (make_cancel_call(1), "cancelled"),
        (make_book_call(3, 7, 1, nights=-1), "invalid"),
        (make_book_call(1, 7, 0), "duplicate"),
        (make_book_call(3, 7, 0), "accepted"),
        (make_cancel_call(1), "repeat"),
        (make_book_call(4, 7, 0), "conflict"),
        (make_book_call(4, 999, 0), "unknown"),
        (make_book_call(4, None, 0), "missing"),
        (make_book_call(4, 9, 0, nights=2_900_000), "accepted"),
    ]
    data_dir = write_small_hotel(tmp_path, [call for call, _ in cases])
    log_df = front_desk.process_all_calls(spark, data_dir, None, BOOK, CANCEL)[
        "call_log"
    ]
    assert [row.outcome for row in log_df.orderBy("request_seq").collect()] == [
        o for _, o in cases
    ]


def test_resolves_long_conflict_chain_across_rooms(spark, tmp_path):
    # Each call conflicts with the previous one, alternating between booking id and room.
    calls = [make_book_call(i // 2, (i + 1) // 2, 0) for i in range(400)]
    assert_decided_in_order(spark, write_small_hotel(tmp_path, calls), [BOOK])


def test_sweeps_conflict_chain_once_per_chunk_and_skips_independent_calls(
    spark, tmp_path
):
    chained_calls = [make_book_call(i // 2, (i + 1) // 2, 0) for i in range(60)]
    independent_calls = [make_book_call(1000 + i, 200, 2 * i) for i in range(50)]
    data_dir = write_small_hotel(tmp_path, chained_calls + independent_calls)
    with mock.patch.object(
        admission, "sweep_groups", wraps=admission.sweep_groups
    ) as sweep_spy:
        assert_decided_in_order(spark, data_dir, [BOOK], rows_per_sweep=6)
    assert sweep_spy.call_count <= 11
    assert sweep_spy.call_args_list[0].args[0].filter("room_id = 200").isEmpty()


def test_same_id_booked_and_cancelled_across_rooms(spark, tmp_path, many_partitions):
    calls = []
    for i in range(100):
        calls += [
            make_book_call(i, i % 9, 0),
            make_book_call(50, i % 11, 1),
            make_cancel_call(50),
            make_cancel_call(i - 20),
        ]
    assert_decided_in_order(spark, write_small_hotel(tmp_path, calls), [BOOK, CANCEL])


@pytest.mark.parametrize("call_types", [[BOOK], [BOOK, CANCEL]])
def test_chunked_processing_of_contended_rooms_matches_sequential(
    spark, tmp_path, call_types
):
    # Interleave 100 random scenarios, each with its own small set of rooms, ids and nights.
    rng, calls = random.Random(5), []
    for scenario in range(100):
        num_rooms = rng.randint(1, 3)
        num_ids = rng.randint(3, 25)
        num_days = rng.randint(2, 12)
        cancel_rate = rng.choice([0, 0.2, 0.5])
        for _ in range(30):
            booking_id = 100 * scenario + rng.randrange(num_ids)
            room_id = 3 * scenario + rng.randrange(num_rooms)
            call = make_book_call(
                booking_id,
                room_id,
                rng.randrange(num_days),
                rng.choice([1, 2, 3, 5, 0]),
            )
            calls.append(
                make_cancel_call(booking_id) if rng.random() < cancel_rate else call
            )
    rng.shuffle(calls)
    assert_decided_in_order(
        spark, write_small_hotel(tmp_path, calls), call_types, rows_per_sweep=6
    )


def test_failed_job_publishes_nothing_and_recovers_on_restart(
    spark, awkward_tables, tmp_path
):
    source = read_tables(spark, awkward_tables)
    output_dir = str(tmp_path)
    first_batch_df = source["booking_requests"].filter(col("request_seq") < 700)
    initial_store = front_desk.process_all_calls(
        spark, {**source, "booking_requests": first_batch_df}, output_dir, BOOK, CANCEL
    )
    with crash_before_publish():
        front_desk.replay_reservation_calls(spark, source, output_dir)
    assert TableStore(spark, output_dir).version == initial_store.version

    front_desk.replay_reservation_calls(spark, source, output_dir)
    assert_store_matches_desk(
        TableStore(spark, output_dir), SequentialDesk(awkward_tables, BOOK, CANCEL)
    )


def test_emitted_change_feed_rebuilds_bookings(spark, awkward_tables):
    store = front_desk.process_all_calls(spark, awkward_tables, None, BOOK, CANCEL)
    replica = {
        **read_tables(spark, awkward_tables),
        "booking_changes": store["booking_changes"],
    }
    rebuilt_df = merge_booking_changes(spark, replica).drop("last_seq")
    assert collect_sorted(rebuilt_df) == collect_sorted(store["bookings"])
