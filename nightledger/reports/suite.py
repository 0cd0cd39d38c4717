"""Registry of the standard business reports, ordered by report number."""

from __future__ import annotations

from nightledger.reports import (
    demand,
    guests,
    occupancy,
    payments,
    pricing,
    revenue,
    service,
)

SECTIONS = {
    "basic": (
        revenue.revenue_by_hotel,
        demand.bookings_by_room_type,
        demand.bookings_by_city,
        service.average_rating_by_hotel,
        demand.bookings_by_month,
    ),
    "intermediate": (
        guests.frequent_guests,
        occupancy.occupancy_rate_by_hotel,
        revenue.revenue_by_room_type,
        service.most_low_rated_hotels,
        demand.cancellation_rate_by_hotel,
        demand.average_stay_by_hotel,
        service.completed_stays_without_review,
    ),
    "advanced": (
        revenue.revenue_rank_in_state,
        revenue.monthly_revenue_growth,
        guests.top_spenders_by_country,
        demand.running_bookings_by_hotel,
        occupancy.longest_idle_gaps,
        revenue.yearly_revenue_decline,
        payments.payment_delay_by_hotel,
        pricing.peak_season_premium,
        service.bookings_per_staff,
        guests.guest_spend_quartiles,
    ),
}

REPORTS = tuple(report for section in SECTIONS.values() for report in section)

# Reports that depend on the join between payments and bookings.
PAYMENT_REPORTS = {
    revenue.revenue_by_hotel,
    revenue.revenue_by_room_type,
    revenue.revenue_rank_in_state,
    revenue.monthly_revenue_growth,
    guests.top_spenders_by_country,
    revenue.yearly_revenue_decline,
    payments.payment_delay_by_hotel,
    pricing.peak_season_premium,
    guests.guest_spend_quartiles,
}


def get_section_reports(section: str | None) -> tuple:
    """Return the reports in ``section``, or all reports if it is ``"all"`` or ``None``."""
    return REPORTS if section in (None, "all") else SECTIONS[section]
