"""Test quality checks, audits and marts on small synthetic datasets with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from nightledger.plans import lookups, marts
from nightledger.quality import delivery, stored
from nightledger.quality.reconciliation import reconcile_report_totals
from tests.awkward_data import write_tables
from tests.support import collect_sorted
from tests.test_front_desk import make_cancel_call

MADE = date(2025, 6, 1)
EVE = date(2025, 12, 31)
NEW_YEAR = date(2026, 1, 1)
_HOTELS = ("hotels", "h.csv", "hotel_id,name,city,state,star_rating", 4)
_GUESTS = ("guests", "g.csv", "guest_id,full_name,email,signup_date", 3)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        hotels=[(1, "Alder Inn", "Aston", "North", "USA", 3, 1)],
        guests=[(1, "Ana Vale", None, None, None, None, None, MADE)],
        room_types=[(1, 1, "Twin", Decimal(50), 2)],
        rooms=[(1, 1, 1, "007", 1, "occupied")],
        staff=[(n, 1, "Bo", "manager", MADE) for n in (1, 2, 3)],
        bookings=[
            (1, 1, 1, 1, MADE, EVE, NEW_YEAR, 1, "confirmed"),
            (2, 1, 1, 1, MADE, EVE, NEW_YEAR, 1, "confirmed"),
            (3, 9, 1, 9, MADE, date(2019, 1, 1), EVE, 1, "completed"),
            (4, 1, 9, 1, MADE, MADE, NEW_YEAR, 1, "cancelled"),
        ],
        payments=[
            (1, 1, MADE, Decimal(1), "cash", "paid"),
            (2, 1, MADE, Decimal(1), "cash", "paid"),
            (3, 3, MADE, Decimal(10), "cash", "paid"),
            (4, 4, MADE, Decimal(100), "cash", "paid"),
            (5, 9, MADE, Decimal(1000), "cash", "paid"),
            (6, 2, MADE, Decimal(5), "cash", "pending"),
        ],
        reviews=[(1, 1, 1, 4, NEW_YEAR, None), (2, 9, 1, 4, NEW_YEAR, None)],
        booking_requests=[(1, *make_cancel_call(1))],
        # The data errors in these lines are intentional.
        import_lines=[
            (1, *_HOTELS, "1,Inn,Aston,North,3"),
            (2, *_HOTELS, "1,Inn,Aston,North,6"),
            (3, *_HOTELS, "x,,Aston,North,"),
            (4, *_HOTELS, "2,cut off"),
            (5, *_GUESTS, "1,Ana,a@example.org,2025-01-01"),
            (6, *_GUESTS, "2,Ann,a@example.org,2025-02-30"),
            (7, "staff", "s.csv", "staff_id,hotel_id", None, "1,5"),
        ],
    )


def test_report_totals_reconcile_on_every_dataset(spark, tables):
    assert reconcile_report_totals(spark, tables).count() == 11


def test_front_desk_lookup_lists_arrivals_and_departures(spark, example):
    assert collect_sorted(lookups.front_desk_lookup(spark, example)) == [
        (1, 1, 1, 1, "arrival", "007", "occupied", 2, 0),
        (2, 1, 1, 1, "arrival", "007", "occupied", 0, 5),
        (3, 1, 9, 9, "departure", None, None, 10, 0),
    ]


def test_missing_values_are_counted_on_well_formed_lines(spark, example):
    counts = collect_sorted(delivery.import_missing_values(spark, example))
    assert [row for row in counts if row[3]] == [
        ("hotels", "name", 3, 1, 3),
        ("staff", "hire_date", 1, 1, 7),
        ("staff", "name", 1, 1, 7),
        ("staff", "role", 1, 1, 7),
    ]
    assert {("hotels", "country", 3, 0, None), ("rooms", "room_id", 0, 0, None)} <= set(
        counts
    )


def test_defaults_apply_only_to_omitted_columns(spark, tmp_path):
    file_metadata = ("hotels", "h.csv", "hotel_id,country", 4)
    # The last line is intentionally truncated.
    lines = [
        (n, *file_metadata, line)
        for n, line in enumerate(["1, Peru", "2,", '3,""', "4"], start=1)
    ]
    filled_df = delivery.import_default_fill(
        spark, write_tables(tmp_path, import_lines=lines)
    )
    assert collect_sorted(filled_df.drop("table_name")) == [
        (1, "country", " Peru", False),
        (1, "total_rooms", "0", True),
        (2, "country", None, False),
        (2, "total_rooms", "0", True),
        (3, "country", "", False),
        (3, "total_rooms", "0", True),
    ]


def test_stored_constraint_audit_covers_each_constraint_type(spark, tmp_path):
    # The constraint violations in these rows are intentional.
    data_dir = write_tables(
        tmp_path,
        hotels=[
            (1, "x" * 100, "Aston", "North", "USA", 5, 1),
            (1, "x" * 101, None, "North", "USA", 6, 1),
            (1, "Alder Inn", "Aston", "North", "USA", None, 1),
        ],
        bookings=[(1, 1, 1, 1, MADE, EVE, EVE, 1, "Confirmed")],
    )
    assert collect_sorted(
        stored.stored_constraint_audit(spark, data_dir).filter("violations > 0")
    ) == [
        ("bookings", "booking_status", "domain", 1),
        ("bookings", "check_out_date", "date_order", 1),
        ("hotels", "city", "required", 1),
        ("hotels", "hotel_id", "unique", 2),
        ("hotels", "name", "length", 1),
        ("hotels", "star_rating", "range", 1),
    ]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (delivery.import_check_violations, "line_id column_name", [(2, "star_rating")]),
        (
            delivery.import_type_violations,
            "line_id column_name",
            [(3, "hotel_id"), (6, "signup_date")],
        ),
        (delivery.import_orphan_references, "line_id column_name", [(7, "hotel_id")]),
        (delivery.import_duplicate_emails, "email", [("a@example.org",)]),
        (delivery.import_duplicate_keys, "table_name", [("hotels",), ("hotels",)]),
        (stored.resubmitted_bookings, "booking_id", [(2,)]),
        (stored.double_charged_payments, "payment_id", [(2,)]),
        (marts.refresh_revenue_after_refunds, "hotel_id revenue", [(1, 10), (9, 100)]),
        (
            marts.publish_booking_facts,
            "booking_id type_name paid_amount review_count",
            [
                (1, "Twin", 2, 1),
                (2, "Twin", 0, 0),
                (3, None, 10, 0),
                (4, "Twin", 100, 0),
            ],
        ),
    ],
)
def test_job_returns_expected_rows_for_seeded_cases(
    spark, example, job, columns, expected
):
    assert collect_sorted(job(spark, example).select(columns.split())) == expected
