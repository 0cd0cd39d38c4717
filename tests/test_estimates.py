"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from nightledger.definitions import load_sql_definition
from nightledger.reports import estimates
from tests.support import sort_rows, collect_sorted, run_sql


def assert_near_percentile(estimate, percentile, values, tolerance):
    sorted_values = sorted(values)
    quantile = percentile / 100
    assert estimate in sorted_values
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + tolerance) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - tolerance) * len(sorted_values) - 1
    )


def test_distinct_guests(spark, tables):
    exact_sql = load_sql_definition("exact_distinct_guests")
    approx_rows = collect_sorted(estimates.approx_distinct_guests(spark, tables))
    for approx, exact in zip(
        approx_rows, sort_rows(run_sql(tables, exact_sql)), strict=True
    ):
        assert approx[:4] == exact[:4]
        assert abs(approx[4] - exact[4]) <= max(3, 0.05 * exact[4])


def test_spend_cutoffs(spark, tables):
    totals = [
        row[2] for row in run_sql(tables, load_sql_definition("guest_spend_quartiles"))
    ]
    cutoffs = collect_sorted(estimates.approx_spend_cutoffs(spark, tables))
    percentiles = [25, 50, 75, 90, 99] if totals else []
    assert [row[:2] for row in cutoffs] == [(pct, len(totals)) for pct in percentiles]
    for pct, _, cutoff in cutoffs:
        assert_near_percentile(cutoff, pct, totals, tolerance=0.001)


def test_payment_delay_percentiles(spark, tables):
    exact_sql = load_sql_definition("all_payment_delays")
    delays = dict(run_sql(tables, exact_sql))
    approx_rows = collect_sorted(
        estimates.approx_payment_delay_percentiles(spark, tables)
    )
    assert [row[:3] for row in approx_rows] == [
        (hotel, pct, len(delays[hotel]))
        for hotel in sorted(delays)
        for pct in (50, 90, 99)
    ]
    for hotel, pct, _, delay in approx_rows:
        assert_near_percentile(delay, pct, delays[hotel], tolerance=0.005)
