"""Test report edge cases and parameters against worked examples."""

from datetime import date
from decimal import Decimal

import pytest

from nightledger.reports import demand, guests, occupancy, payments, pricing, revenue
from tests.awkward_data import write_tables

day = date.fromisoformat


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write tables for four hotels: two named Alder, one with no declared rooms, one unbooked."""
    stays = [
        (1, 1, 1, "2024-06-01", "2024-06-03", "completed"),
        (2, 1, 1, "2024-12-30", "2025-01-20", "completed"),
        (3, 2, 1, "2025-01-01", "2025-01-03", "completed"),
        (4, 2, 1, "2025-02-01", "2025-02-02", "confirmed"),
        (5, 3, 2, "2025-03-01", "2025-03-02", "cancelled"),
        (6, 4, 3, "2025-12-31", "2026-01-05", "confirmed"),
    ]
    payment_rows = [
        (1, "2024-05-01", "300.00", "paid"),
        (2, "2024-07-01", "0.00", "paid"),
        (3, "2025-01-01", "50.00", "paid"),
        (3, "2025-01-01", "50.00", "paid"),
        (4, "2025-01-31", "70.00", "pending"),
        (5, "2025-02-01", "400.00", "paid"),
        (6, "2024-12-01", "10.00", "paid"),
        (6, "2025-12-01", "90.00", "refunded"),
    ]
    default_date = day("2024-05-01")
    return write_tables(
        tmp_path_factory.mktemp("example"),
        hotels=[
            (1, "Alder", "Aston", "North", "USA", 3, 1),
            (2, "Alder", "Brill", "North", "USA", 3, 2),
            (3, "Birch", "Aston", "North", "USA", None, 0),
            (4, "Cedar", "Aston", "South", "USA", 5, 9),
        ],
        guests=[
            (n, f"Guest {n}", None, None, None, None, "USA", default_date)
            for n in range(1, 5)
        ],
        room_types=[(n, n, "Twin", Decimal(100), 2) for n in range(1, 4)],
        rooms=[(n, n, n, "1", 1, "available") for n in range(1, 4)],
        staff=[
            (n, hotel, "Cy", "manager", default_date)
            for n, hotel in enumerate([1, 1, 2, 3])
        ],
        seasonal_pricing=[
            (1, 1, "Peak", day("2024-05-01"), day("2024-06-01"), Decimal("1.50")),
            (2, 1, "Peak", day("2024-06-01"), day("2024-06-30"), Decimal("1.20")),
            (3, 1, "Holiday", day("2025-01-01"), day("2025-01-01"), Decimal("2.00")),
        ],
        bookings=[
            (
                n,
                guest,
                hotel,
                hotel,
                default_date,
                day(check_in),
                day(check_out),
                1,
                status,
            )
            for n, guest, hotel, check_in, check_out, status in stays
        ],
        payments=[
            (n, booking, day(payment_date), Decimal(amount), "cash", status)
            for n, (booking, payment_date, amount, status) in enumerate(payment_rows)
        ],
        reviews=[
            *(
                (n, 1, 1, rating, default_date, None)
                for n, rating in enumerate([5, 5, 5, 5, 5, 5, 2, 1])
            ),
            (8, 6, 4, 3, default_date, None),
        ],
    )


@pytest.fixture
def run(spark, example):
    """Return a function that runs a report on the example tables and formats rows as strings."""

    def run_report(report, **parameters):
        return [
            " ".join(map(str, row))
            for row in report(spark, example, **parameters).collect()
        ]

    return run_report


def test_revenue_includes_paid_cancellations_and_groups_by_hotel_id_or_name(run):
    assert run(revenue.revenue_by_hotel) == [
        "1 Alder 400.00",
        "2 Alder 400.00",
        "3 Birch 10.00",
    ]
    assert run(revenue.revenue_by_room_type) == [
        "Alder Twin 800.00",
        "Birch Twin 10.00",
    ]


def test_state_revenue_uses_rank_and_top_spenders_use_dense_rank(run):
    ranks = run(revenue.revenue_rank_in_state)
    assert ranks == [
        "North Alder 400.00 1",
        "North Alder 400.00 1",
        "North Birch 10.00 3",
    ]
    assert run(guests.top_spenders_by_country, levels=2) == [
        "3 Guest 3 USA 400.00 1",
        "1 Guest 1 USA 300.00 2",
    ]


def test_monthly_growth_skips_empty_months_and_is_null_after_zero_revenue(run):
    assert run(revenue.monthly_revenue_growth)[:3] == [
        "1 2024-05-01 300.00 None None",
        "1 2024-07-01 0.00 300.00 -100.00",
        "1 2025-01-01 100.00 0.00 None",
    ]


def test_revenue_decline_requires_payments_in_both_years(run):
    assert run(revenue.yearly_revenue_decline) == ["1 Alder 300.00 100.00 -66.67"]
    assert run(revenue.yearly_revenue_decline, year=2024) == []


def test_occupancy_attributes_stay_to_check_in_year(run):
    assert run(occupancy.occupancy_rate_by_hotel) == [
        "3 Birch 0 5 None",
        "1 Alder 1 3 0.82",
    ]
    assert run(occupancy.occupancy_rate_by_hotel, year=2024) == ["1 Alder 1 23 6.28"]


def test_nested_stay_extends_idle_gap_but_not_vacancy_period(run):
    assert run(occupancy.longest_idle_gaps) == [
        "1 2024-06-03 2024-12-30 210",
        "1 2025-01-03 2025-02-01 29",
        "1 2025-01-20 2025-01-01 -19",
    ]
    assert (
        sorted(run(occupancy.room_vacancy_periods))[1] == "1 2025-01-20 2025-02-01 12"
    )


def test_overlapping_seasons_count_twice_in_the_premium_and_once_in_the_price(run):
    assert run(pricing.peak_season_premium) == ["Twin 2 300.00 200.00 100.00"]
    assert run(pricing.peak_season_premium, season="Holiday") == [
        "Twin 2 50.00 200.00 -150.00"
    ]
    assert sorted(run(pricing.seasonal_stay_price))[0] == "1 2 2 200.00 270.00 300.00"


def test_reports_apply_threshold_year_and_as_of_parameters(run):
    assert run(guests.frequent_guests, more_than=2) == []
    assert run(guests.frequent_guests, more_than=1) == ["1 Guest 1 2", "2 Guest 2 2"]
    running_totals = run(demand.running_bookings_by_hotel, year=2024)
    assert running_totals == ["1 2024-06-01 1 1", "1 2024-12-30 1 2"]
    assert run(payments.pending_payment_aging, as_of=day("2025-03-03")) == [
        "1 31_to_60 1 1 70.00 2025-01-31"
    ]
