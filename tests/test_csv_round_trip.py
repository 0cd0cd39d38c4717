"""Test that the CSV export scans its source once and counts rows that fail the round trip."""

from datetime import date
from unittest import mock

import pytest

from nightledger.plans.export import export_tables_csv
from nightledger.schema import GUESTS, TABLES
from nightledger.sources import store
from nightledger.sources.csv_files import read_csv
from nightledger.sources.tables import read_tables
from tests.awkward_data import EDGE_CASE_TEXTS, write_tables
from tests.support import collect_sorted, count_rows_read


def make_guest(guest_id, city=None, state=None):
    return guest_id, "Ana", None, None, city, state, None, date(2025, 1, 1)


def test_lossless_export_scans_source_and_output_once(spark, tmp_path):
    # Synthetic guests, each duplicated, with edge-case strings and a null id.
    guests = [
        make_guest(None),
        *(make_guest(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ] * 2
    data_dir = write_tables(tmp_path, guests=guests)
    stats = []
    rows_read = count_rows_read(
        spark, lambda: stats.extend(collect_sorted(export_tables_csv(spark, data_dir)))
    )
    values = [value for row in guests for value in row]
    char_count = sum(len(value) for value in values if isinstance(value, str))
    assert ("guests", len(guests), values.count(None), char_count, 0) in stats
    # Spark's input metrics also count each table's summary row and the header of an empty table.
    assert rows_read <= 2 * len(guests) + 2 * len(TABLES) < 3 * len(guests)


# Each case is an intentionally corrupted read-back of the synthetic guests 1, 1 and 2.
@pytest.mark.parametrize(
    ("read_back", "differing"),
    [
        ([make_guest(1), make_guest(1), make_guest(2, state="Aston")], 1),
        ([make_guest(1, ""), make_guest(1, ""), make_guest(2, "Aston")], 2),
        ([make_guest(1), make_guest(2, "Aston")], 0),
        ([], 3),
    ],
)
def test_counts_round_trip_mismatches(spark, tmp_path, read_back, differing):
    data_dir = write_tables(
        tmp_path / "sent", guests=[make_guest(1), make_guest(1), make_guest(2, "Aston")]
    )
    corrupted_df = read_tables(
        spark, write_tables(tmp_path / "damaged", guests=read_back)
    )["guests"]

    def read_corrupted_csv(*args):
        df = read_csv(*args)
        return corrupted_df if df.columns == GUESTS.columns else df

    with mock.patch.object(store, "read_csv", read_corrupted_csv):
        stats = (
            export_tables_csv(spark, data_dir).filter("table_name = 'guests'").first()
        )
    assert (stats.row_count, stats.differing_rows) == (len(read_back), differing)


def test_statically_empty_tables_report_zero_counts(spark, empty_tables):
    source = {
        name: df.limit(0) for name, df in read_tables(spark, empty_tables).items()
    }
    assert collect_sorted(export_tables_csv(spark, source)) == [
        (n, 0, 0, 0, 0) for n in sorted(TABLES)
    ]
