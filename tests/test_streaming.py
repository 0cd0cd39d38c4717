"""Test that streaming results across micro-batches and restarts match a single-batch run."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nightledger.schema import get_schema_ddl
from nightledger.sources.store import TableStore
from nightledger.sources.tables import read_tables
from nightledger.streaming import change_feed, delivery, front_desk, revenue
from tests.one_by_one import SequentialDesk
from tests.support import (
    assert_matches_sql,
    assert_store_matches_desk,
    crash_after_publish,
    crash_before_publish,
)


def run_with_crashes(spark, job, folder, feed, batches, work_dir: Path):
    """Run the job on three feed batches, crashing once before a publish and once after one."""
    landing_dir = work_dir / "landing"
    output_dir = str(work_dir / "output")
    landing_dir.mkdir()
    stream_reader = spark.readStream.schema(get_schema_ddl(feed)).option(
        "maxFilesPerTrigger", 1
    )
    source = {
        **read_tables(spark, folder),
        feed: stream_reader.parquet(str(landing_dir)),
    }

    pq.write_table(batches[0], landing_dir / "0.parquet")
    job(spark, source, output_dir)
    pq.write_table(batches[1], landing_dir / "1.parquet")
    with crash_before_publish():
        job(spark, source, output_dir)
    pq.write_table(batches[2], landing_dir / "2.parquet")
    with crash_after_publish():
        job(spark, source, output_dir)
    result_df = job(spark, source, output_dir)
    store = TableStore(spark, output_dir)
    assert store.last_batch_id == 2
    return result_df, store


def split_into_unordered_batches(folder, feed):
    table = pq.read_table(f"{folder}/{feed}.parquet")
    return [table.take(list(range(start, len(table), 3))) for start in range(3)]


@pytest.mark.parametrize(
    ("job", "feed", "definition"),
    [
        (change_feed.sync_room_status_stream, "booking_changes", "sync_room_status"),
        (change_feed.cancellation_rate_stream, "booking_changes", None),
        (change_feed.daily_activity_stream, "booking_changes", None),
        (change_feed.quick_cancellations_stream, "booking_changes", None),
        (delivery.import_bookings_stream, "import_lines", None),
        (front_desk.cancel_bookings_stream, "booking_requests", None),
        (revenue.monthly_revenue_stream, "payments", None),
    ],
)
def test_out_of_order_batches_match_sql(
    spark, awkward_tables, tmp_path, job, feed, definition
):
    batches = split_into_unordered_batches(awkward_tables, feed)
    result_df, store = run_with_crashes(
        spark, job, awkward_tables, feed, batches, tmp_path
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, definition or job.__name__, awkward_tables)
    if "quarantine" in store:
        quarantined_df = store["quarantine"].select("line_id")
        assert 0 < quarantined_df.count() == quarantined_df.distinct().count()


@pytest.mark.parametrize(
    ("job", "call_types"),
    [
        (front_desk.book_rooms_stream, ["book"]),
        (front_desk.reservation_calls_stream, ["book", "cancel"]),
    ],
)
def test_late_duplicates_of_ordered_calls_are_ignored(
    spark, awkward_tables, tmp_path, job, call_types
):
    calls = pq.read_table(f"{awkward_tables}/booking_requests.parquet").sort_by(
        "request_seq"
    )
    batches = [
        calls.slice(0, 200),
        calls.slice(190, 200),
        calls.take([*range(390, len(calls)), *range(0, 390, 7)]),
    ]
    _, store = run_with_crashes(
        spark, job, awkward_tables, "booking_requests", batches, tmp_path
    )
    assert_store_matches_desk(store, SequentialDesk(awkward_tables, *call_types))


def test_empty_feed_folder_returns_empty_table(spark, tmp_path):
    (tmp_path / "booking_changes.parquet").mkdir()
    assert change_feed.daily_activity_stream(spark, str(tmp_path)).collect() == []


def test_store_with_missing_checkpoint_is_rejected(spark, awkward_tables, tmp_path):
    TableStore(spark, str(tmp_path)).publish({}, batch_id=5)
    with pytest.raises(RuntimeError, match="missing"):
        change_feed.daily_activity_stream(spark, awkward_tables, str(tmp_path))


def test_running_stream_publishes_as_files_arrive(spark, awkward_tables, tmp_path):
    landing_dir = tmp_path / "booking_changes.parquet"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            change_feed.daily_activity_stream,
            spark,
            str(tmp_path),
            output_dir,
            "200 milliseconds",
        )
        try:
            for batch_id, batch in enumerate(
                split_into_unordered_batches(awkward_tables, "booking_changes")
            ):
                pq.write_table(batch, landing_dir / "_incomplete")
                (landing_dir / "_incomplete").rename(
                    landing_dir / f"{batch_id}.parquet"
                )
                while TableStore(spark, output_dir).last_batch_id < batch_id:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(future.result(), "daily_activity_stream", awkward_tables)


def test_stream_reads_multi_file_feed_folder(spark, awkward_tables, tmp_path):
    changes_df = read_tables(spark, awkward_tables)["booking_changes"]
    changes_df.repartition(3).write.parquet(str(tmp_path / "booking_changes.parquet"))
    result_df = change_feed.daily_activity_stream(spark, str(tmp_path))
    assert_matches_sql(result_df, "daily_activity_stream", awkward_tables)
