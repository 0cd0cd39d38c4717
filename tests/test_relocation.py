from datetime import date

import pytest

from nightledger.reservations.relocation import relocate_double_bookings
from tests.awkward_data import write_edge_case_tables, write_tables
from tests.one_by_one import compute_expected_relocations
from tests.support import sort_rows, collect_sorted


def test_relocation_matches_sequential_reference(spark, tables):
    assert collect_sorted(relocate_double_bookings(spark, tables)) == sort_rows(
        compute_expected_relocations(tables)
    )


@pytest.mark.parametrize(("seed", "rows_per_sweep"), [(4, 15), (5, 40)])
def test_result_is_independent_of_rows_per_sweep(spark, tmp_path, seed, rows_per_sweep):
    folder = write_edge_case_tables(tmp_path, seed)
    expected = sort_rows(compute_expected_relocations(folder))
    assert {outcome for _, _, outcome, _ in expected} == {"moved", "unplaced"}
    assert (
        collect_sorted(relocate_double_bookings(spark, folder, rows_per_sweep))
        == expected
    )


def test_overbookings_fill_rooms_of_same_type_in_order(
    spark, tmp_path, many_partitions
):
    stay_dates = date(2025, 6, 1), date(2025, 6, 2)
    folder = write_tables(
        tmp_path,
        rooms=[(room_id, 1, 1, "1", 1, "available") for room_id in range(10)],
        bookings=[
            (n, 1, 1, 0, date(2025, 1, 1), *stay_dates, 1, "confirmed")
            for n in range(500)
        ],
    )
    assert collect_sorted(
        relocate_double_bookings(spark, folder, rows_per_sweep=4)
    ) == [
        (n, 0, "moved", n) if n < 10 else (n, 0, "unplaced", None)
        for n in range(1, 500)
    ]
