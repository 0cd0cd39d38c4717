"""Registry of jobs that can be run by name, grouped by package."""

from __future__ import annotations

from nightledger.models import (
    cancellation,
    complaints,
    forecast,
    ratings,
    recommendations,
    segments,
)
from nightledger.plans import change_feed, export, front_desk, load, lookups, marts
from nightledger.quality import delivery as delivery_checks
from nightledger.quality import guests as guest_checks
from nightledger.quality import reconciliation
from nightledger.quality import stored as stored_checks
from nightledger.reports import (
    demand,
    estimates,
    guests,
    occupancy,
    payments,
    pricing,
    revenue,
    service,
)
from nightledger.reservations import availability, changes, relocation
from nightledger.streaming import change_feed as change_streams
from nightledger.streaming import delivery as delivery_streams
from nightledger.streaming import front_desk as call_streams
from nightledger.streaming import revenue as revenue_streams

JOBS = {
    "reports": (
        demand.bookings_by_room_type,
        demand.bookings_by_city,
        demand.bookings_by_month,
        demand.running_bookings_by_hotel,
        demand.cancellation_rate_by_hotel,
        demand.average_stay_by_hotel,
        demand.booking_pace,
        estimates.approx_distinct_guests,
        estimates.approx_spend_cutoffs,
        estimates.approx_payment_delay_percentiles,
        guests.frequent_guests,
        guests.top_spenders_by_country,
        guests.guest_spend_quartiles,
        guests.guest_loyalty_scores,
        guests.guest_cohort_retention,
        guests.guest_return_gaps,
        occupancy.occupancy_rate_by_hotel,
        occupancy.monthly_occupancy_clipped,
        occupancy.nightly_rate_and_yield,
        occupancy.longest_idle_gaps,
        occupancy.room_vacancy_periods,
        payments.payment_delay_by_hotel,
        payments.pending_payment_aging,
        pricing.peak_season_premium,
        pricing.seasonal_stay_price,
        revenue.revenue_by_hotel,
        revenue.revenue_by_room_type,
        revenue.room_type_revenue_share,
        revenue.revenue_rank_in_state,
        revenue.monthly_revenue_growth,
        revenue.calendar_revenue_growth,
        revenue.yearly_revenue_decline,
        revenue.revenue_by_geography,
        service.average_rating_by_hotel,
        service.most_low_rated_hotels,
        service.completed_stays_without_review,
        service.bookings_per_staff,
        service.bookings_per_staff_corrected,
        service.hotel_scorecard,
    ),
    "quality": (
        delivery_checks.verify_row_counts,
        delivery_checks.import_duplicate_keys,
        delivery_checks.import_duplicate_emails,
        delivery_checks.import_orphan_references,
        delivery_checks.import_missing_values,
        delivery_checks.import_check_violations,
        delivery_checks.import_type_violations,
        delivery_checks.import_default_fill,
        guest_checks.duplicate_guest_groups,
        stored_checks.stored_reference_audit,
        stored_checks.business_rule_violations,
        stored_checks.payment_amount_audit,
        stored_checks.double_booked_stays,
        stored_checks.room_status_drift,
        stored_checks.stored_constraint_audit,
        stored_checks.resubmitted_bookings,
        stored_checks.double_charged_payments,
        reconciliation.reconcile_report_totals,
    ),
    "reservations": (
        availability.request_conflicts,
        availability.room_availability_search,
        changes.booking_status_history,
        relocation.relocate_double_bookings,
    ),
    "plans": (
        change_feed.sync_room_status,
        change_feed.merge_booking_changes,
        export.export_report_suite,
        export.export_tables_csv,
        front_desk.book_rooms,
        front_desk.book_rooms_inserted_rows,
        front_desk.cancel_bookings,
        front_desk.replay_reservation_calls,
        front_desk.replay_status_lookup,
        load.load_csv_tables,
        load.load_rejected_lines,
        load.load_and_report,
        load.validate_import_files,
        lookups.front_desk_lookup,
        marts.publish_booking_facts,
        marts.refresh_revenue_after_refunds,
    ),
    "streaming": (
        change_streams.sync_room_status_stream,
        change_streams.cancellation_rate_stream,
        change_streams.daily_activity_stream,
        change_streams.quick_cancellations_stream,
        delivery_streams.import_bookings_stream,
        call_streams.book_rooms_stream,
        call_streams.cancel_bookings_stream,
        call_streams.reservation_calls_stream,
        revenue_streams.monthly_revenue_stream,
    ),
    "models": (
        cancellation.cancellation_risk,
        complaints.complaint_themes,
        forecast.arrivals_forecast,
        ratings.expected_stay_rating,
        recommendations.hotel_recommendations,
        segments.guest_segments,
    ),
}
