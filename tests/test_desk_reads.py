"""Test that a batch of calls limits its reads of stored tables for any key distribution."""

from datetime import date
from unittest import mock

import pytest

from nightledger.operators.keyed import key_range_filter
from nightledger.sources.store import TableStore
from nightledger.streaming.front_desk import reservation_calls_stream
from tests.awkward_data import write_tables
from tests.support import collect_sorted
from tests.test_front_desk import PRICE, make_book_call, make_cancel_call

DAY = date(2026, 5, 1)


def test_key_range_filter_stays_selective_for_large_contiguous_range(spark):
    predicate = key_range_filter(
        spark.range(500_000, 700_000).union(spark.range(7, 8)), "id"
    )
    assert spark.range(1_000_000).filter(predicate).count() == 200_001


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [-(2**63), -65, -1, None, 0, 5, 5, 64, 2**63 - 1],
        range(-9000, 9000, 37),
    ],
)
def test_key_range_filter_matches_all_non_null_keys(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "id bigint")
    assert collect_sorted(
        keys_df.filter(key_range_filter(keys_df, "id"))
    ) == collect_sorted(keys_df.dropna())


def test_book_and_cancel_calls_share_one_bookings_lookup(spark, tmp_path):
    # Synthetic data: every call and stored booking is duplicated, and two calls have a null id.
    cases = [
        (make_book_call(1, 8, 0), "duplicate"),
        (make_book_call(3, 7, 0), "conflict"),
        (make_cancel_call(2), "cancelled"),
        (make_book_call(3, 7, 0), "accepted"),
        (make_book_call(2, 8, 0), "duplicate"),
        (make_book_call(None, 8, 0), "missing"),
        (make_cancel_call(None), "ignored"),
    ]
    stay = (DAY, DAY, date(2026, 5, 3), 1, "confirmed")
    data_dir = write_tables(
        tmp_path / "tables",
        hotels=[(1, "Alder Inn", "Aston", "North", "USA", 3, 3)],
        guests=[(1, "Ana Vale", None, None, None, None, None, DAY)],
        rooms=[(room_id, 1, 1, "1", 1, "maintenance") for room_id in (6, 7, 8)],
        bookings=[(1, 1, 1, 6, *stay), (2, 1, 1, 7, *stay)] * 2,
        payments=[(10 + n, n, DAY, PRICE, "cash", "paid") for n in (1, 2)],
        booking_requests=[(seq, *call) for seq, (call, _) in enumerate(cases)] * 2,
    )
    output_dir = str(tmp_path / "desk")
    patcher = mock.patch.object(
        TableStore, "lookup", autospec=True, side_effect=TableStore.lookup
    )
    with patcher as lookup_spy:
        rooms_df = reservation_calls_stream(spark, data_dir, output_dir)
    log_df = TableStore(spark, output_dir)["call_log"].orderBy("request_seq")
    assert [call.outcome for call in log_df.collect()] == [
        outcome for _, outcome in cases
    ]
    assert collect_sorted(rooms_df) == [
        (6, "maintenance", 2, 2 * PRICE),
        (7, "occupied", 1, PRICE),
        (8, "maintenance", 0, 0),
    ]
    assert [call.args[1] for call in lookup_spy.call_args_list].count("bookings") == 1
