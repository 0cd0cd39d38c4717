"""Test every check, job and stream that can be expressed in SQL against its SQL definition."""

import pytest

from nightledger.plans import change_feed, front_desk, load, lookups, marts
from nightledger.quality import delivery, guests, stored
from nightledger.reservations import availability, changes
from nightledger.streaming import change_feed as change_streams
from nightledger.streaming.delivery import import_bookings_stream
from nightledger.streaming.front_desk import cancel_bookings_stream
from nightledger.streaming.revenue import monthly_revenue_stream
from tests.support import assert_matches_sql

JOBS = [
    delivery.import_check_violations,
    delivery.import_default_fill,
    delivery.import_duplicate_emails,
    delivery.import_duplicate_keys,
    delivery.import_missing_values,
    delivery.import_orphan_references,
    delivery.import_type_violations,
    delivery.verify_row_counts,
    guests.duplicate_guest_groups,
    stored.business_rule_violations,
    stored.double_booked_stays,
    stored.double_charged_payments,
    stored.payment_amount_audit,
    stored.resubmitted_bookings,
    stored.room_status_drift,
    stored.stored_constraint_audit,
    stored.stored_reference_audit,
    availability.request_conflicts,
    availability.room_availability_search,
    changes.booking_status_history,
    change_feed.merge_booking_changes,
    change_feed.sync_room_status,
    front_desk.cancel_bookings,
    load.load_and_report,
    load.load_csv_tables,
    load.load_rejected_lines,
    load.validate_import_files,
    lookups.front_desk_lookup,
    marts.publish_booking_facts,
    marts.refresh_revenue_after_refunds,
    cancel_bookings_stream,
    change_streams.cancellation_rate_stream,
    change_streams.daily_activity_stream,
    change_streams.quick_cancellations_stream,
    import_bookings_stream,
    monthly_revenue_stream,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_definition(spark, tables, job):
    assert_matches_sql(job(spark, tables), job.__name__, tables)


def test_room_status_stream_matches_batch_definition(spark, tables):
    result_df = change_streams.sync_room_status_stream(spark, tables)
    assert_matches_sql(result_df, "sync_room_status", tables)
