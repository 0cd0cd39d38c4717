"""Test that lookups and small micro-batches read a similar row count regardless of table size."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from nightledger.plans.lookups import look_up_guests_on_date, publish_lookup_tables
from nightledger.schema import TABLES, get_schema_ddl
from nightledger.streaming.change_feed import cancellation_rate_stream
from nightledger.streaming.front_desk import reservation_calls_stream
from nightledger.streaming.revenue import monthly_revenue_stream
from tests.awkward_data import to_arrow_table
from tests.support import count_rows_read
from tests.test_front_desk import NOON, PRICE, make_book_call, make_cancel_call

DAY = date(1970, 1, 11)
SIZES = (10_000, 100_000)


def make_history_tables(spark, size):
    """Build unsorted tables of ``size`` rows, where all ID columns in a row share one value."""
    exprs_by_type = {
        "bigint": "id",
        "date": "date_from_unix_date(int(id / 20))",
        "string": "'paid'",
    }
    ids_df = spark.range(size).selectExpr(f"id * 7919 % {size} AS id")
    return {
        name: ids_df.selectExpr(
            *(
                f"cast({exprs_by_type.get(f.type, 1)} AS {f.type}) AS {f.name}"
                for f in table.fields
            )
        )
        for name, table in TABLES.items()
    }


def _make_call(n):
    return (n, *(make_cancel_call(n) if n % 2 else make_book_call(10**9 + n, n, 0)))


def _make_change(n):
    return (
        n,
        "UPDATE",
        n,
        n,
        n,
        n,
        DAY,
        DAY,
        DAY,
        1,
        "confirmed",
        "cancelled",
        NOON,
        NOON,
    )


def _make_payment(n):
    return (n, n, DAY, PRICE, "cash", "paid")


@pytest.mark.parametrize(
    ("job", "feed", "row"),
    [
        (reservation_calls_stream, "booking_requests", _make_call),
        (cancellation_rate_stream, "booking_changes", _make_change),
        (monthly_revenue_stream, "payments", _make_payment),
    ],
)
def test_small_batch_does_not_scan_full_history(spark, tmp_path, job, feed, row):
    def count_second_batch_reads(size):
        landing_dir = tmp_path / f"landing-{size}"
        landing_dir.mkdir()
        stream_df = spark.readStream.schema(get_schema_ddl(feed)).parquet(
            str(landing_dir)
        )

        def run_job():
            job(
                spark,
                {**make_history_tables(spark, size), feed: stream_df},
                str(tmp_path / f"store-{size}"),
            )

        pq.write_table(
            to_arrow_table(feed, list(map(row, range(50)))), landing_dir / "0.parquet"
        )
        run_job()
        idle_reads = count_rows_read(spark, run_job)
        pq.write_table(
            to_arrow_table(feed, list(map(row, range(50, 100)))),
            landing_dir / "1.parquet",
        )
        return count_rows_read(spark, run_job) - idle_reads

    small_table_reads, large_table_reads = map(count_second_batch_reads, SIZES)
    assert 0 < large_table_reads < 1.5 * small_table_reads


def test_lookups_by_id_and_date_avoid_full_scans(spark):
    store = publish_lookup_tables(spark, make_history_tables(spark, SIZES[1]))
    for name, key in (
        ("bookings", "booking_id"),
        ("payments", "booking_id"),
        ("rooms", "room_id"),
    ):
        assert store[name].count() == SIZES[1]
        assert (
            0
            < count_rows_read(spark, store[name].filter(f"{key} = 54321").collect)
            <= 1000
        )
    assert look_up_guests_on_date(store, DAY).count() == 20
    assert (
        count_rows_read(spark, lambda: look_up_guests_on_date(store, DAY).collect())
        < 10_000
    )
