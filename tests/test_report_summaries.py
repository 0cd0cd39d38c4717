"""Test that reports run together share summaries and match their standalone results."""

from datetime import date
from decimal import Decimal

import pytest

from nightledger.plans.export import write_reports
from nightledger.reports.summaries import SUMMARIES, get_shared_summaries
from nightledger.sources.store import Draft, TableStore
from tests.awkward_data import write_tables
from tests.support import collect_sorted, count_rows_read

NUM_STAYS = 3000
DAYS = [
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 12, 31),
    date(2025, 12, 31),
    None,
]


@pytest.fixture(scope="module")
def gappy_tables(tmp_path_factory):
    """Write synthetic tables with null keys, null values and duplicate rows."""

    def cycle_value(n, *values):
        return values[n % len(values)]

    def generate_rows(make_row):
        return [make_row(n) for n in [*range(NUM_STAYS), *range(20)]]

    def make_booking(n):
        status = cycle_value(n // 2, "completed", "cancelled", None)
        return (
            n,
            cycle_value(n, 1, 2, None),
            cycle_value(n, 1, 2, 9, None),
            1,
            *DAYS[:3],
            1,
            status,
        )

    def make_payment(n):
        amount = cycle_value(n // 3, Decimal("10.05"), Decimal(n), None)
        return (
            n,
            n,
            cycle_value(n, *DAYS),
            amount,
            "cash",
            cycle_value(n // 7, "paid", "refunded", None),
        )

    return write_tables(
        tmp_path_factory.mktemp("gappy"),
        hotels=[
            (1, "Alder Inn", "Aston", "North", "USA", 3, 1),
            (2, None, None, "", "", None, 1),
        ],
        guests=[
            (n, "Ana Vale", None, None, None, None, None, DAYS[0]) for n in (1, 2, 2)
        ],
        staff=[(n, n, "Bo Lind", "manager", DAYS[0]) for n in (1, 2)],
        bookings=generate_rows(make_booking),
        payments=generate_rows(make_payment),
        reviews=generate_rows(
            lambda n: (n, n, 1, cycle_value(n, 1, 2, 4, 5, None), DAYS[0], None)
        ),
    )


@pytest.mark.parametrize(
    ("summary", "scans"), list(zip(SUMMARIES, [1, 2, 2, 3], strict=True))
)
def test_reports_sharing_a_summary_scan_fact_tables_once(
    spark, gappy_tables, tmp_path, summary, scans
):
    staged = Draft(TableStore(spark, str(tmp_path)))
    rows_read = count_rows_read(
        spark, lambda: write_reports(gappy_tables, staged, summary.readers)
    )
    for report in summary.readers:
        assert (
            collect_sorted(staged[report.__name__])
            == collect_sorted(report(spark, gappy_tables))
            != []
        )
    assert rows_read < (scans + 0.5) * NUM_STAYS


def test_summary_used_by_one_report_is_not_materialized():
    assert get_shared_summaries([summary.readers[0] for summary in SUMMARIES]) == []
