"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from nightledger.catalog import JOBS
from nightledger.quality.stored import business_rule_violations
from nightledger.reports import demand, guests, occupancy, revenue
from nightledger.sources.warehouse import read_warehouse, write_warehouse
from tests.support import assert_matches_sql, get_query_plan, settings

# These jobs end in a global aggregate, whose single partition gets one partial result per task.
GLOBAL_AGGREGATE_JOBS = {"approx_spend_cutoffs", "stored_constraint_audit"}


@pytest.fixture
def plan(spark, awkward_tables, many_partitions):
    """Yield a function that returns a query's plan with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda query: get_query_plan(query(spark, awkward_tables))


@pytest.mark.parametrize("query", [*JOBS["reports"], *JOBS["quality"]])
def test_no_cross_join_single_partition_or_python_udf(plan, query):
    plan_text = plan(query)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan_text
    )
    assert ("SinglePartition" in plan_text) == (query.__name__ in GLOBAL_AGGREGATE_JOBS)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(revenue.revenue_by_hotel)
    assert "EqualTo(payment_status,paid)" in plan_text
    assert "ReadSchema: struct<booking_id:bigint,hotel_id:bigint>" in plan_text
    assert "BroadcastExchange" not in plan_text
    assert "GreaterThanOrEqual(check_in_date,2025-01-01)" in plan(
        demand.running_bookings_by_hotel
    )


def test_yearly_revenue_decline_scans_payments_once(plan):
    assert (
        plan(revenue.yearly_revenue_decline).count("EqualTo(payment_status,paid)") == 1
    )


def test_business_rule_booking_scans_share_only_the_key_column(plan):
    scans = re.findall(
        r"ReadSchema: struct<(booking_id.*)>", plan(business_rule_violations)
    )
    room_rule_columns, booking_rule_columns = (set(scan.split(",")) for scan in scans)
    assert room_rule_columns & booking_rule_columns == {"booking_id:bigint"}


def test_idle_gaps_aggregate_arrival_dates_once(plan):
    plan_text = plan(occupancy.longest_idle_gaps)
    assert (plan_text.count("partial_max("), plan_text.count("ReadSchema")) == (1, 2)


def test_spend_quartiles_need_no_shuffle_or_sort_after_row_numbering(plan):
    assert not re.search(r"\) (Exchange|Sort)", plan(guests.guest_spend_quartiles))


def test_bucketed_tables_join_without_a_shuffle(spark, plan, awkward_tables, tmp_path):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    write_warehouse(spark, awkward_tables, "bucketed", buckets=4)
    report_df = revenue.revenue_by_hotel(spark, read_warehouse(spark, "bucketed"))
    assert "hashpartitioning(booking_id" in plan(revenue.revenue_by_hotel)
    assert "hashpartitioning(booking_id" not in get_query_plan(report_df)
    assert_matches_sql(report_df, "revenue_by_hotel", awkward_tables)
