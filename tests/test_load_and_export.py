"""Test the on-disk output of the load and export jobs."""

import csv
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from nightledger.definitions import load_sql_definition
from nightledger.plans import change_feed, export, load, marts
from nightledger.quality.stored import stored_reference_audit
from nightledger.reports.suite import REPORTS
from nightledger.schema import TABLES
from nightledger.sources.csv_files import read_csv, write_csv
from nightledger.sources.store import TableStore
from nightledger.sources.tables import read_tables
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    read_records,
    collect_sorted,
    run_sql,
    crash_before_publish,
)


def collect_store_tables(spark, store_dir):
    return {
        name: collect_sorted(df)
        for name, df in TableStore(spark, str(store_dir)).items()
    }


def read_csv_records(csv_dir):
    """Return the distinct headers and the records in a CSV directory, without using Spark."""
    headers, records = set(), []
    for part in sorted(Path(csv_dir).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows = list(csv.reader(csv_file, strict=True))
        headers.update(map(tuple, rows[:1]))
        records += rows[1:]
    return headers, records


def test_csv_output_format(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " x "), (4, 'a,"b"'), (5, "a\nb"), (6, "c\\")]
    write_csv(
        spark.createDataFrame(rows, "n int, text string").coalesce(1),
        str(tmp_path / "out"),
    )
    [part] = (tmp_path / "out").glob("part-*")
    assert part.read_bytes() == (
        b'n,text\r\n1,\r\n2,""\r\n3, x \r\n4,"a,""b"""\r\n5,"a\nb"\r\n6,c\\\r\n'
    )


def test_csv_round_trip_preserves_edge_case_text_in_any_column(spark, tmp_path):
    rows = [(text, text, text) for text in [*EDGE_CASE_TEXTS, None]]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted(df)


def test_large_partition_is_split_into_files_with_headers(spark, tmp_path):
    df = spark.range(25, numPartitions=2)
    write_csv(df, str(tmp_path / "out"), rows_per_file=4)
    file_lines = [
        part.read_text().split() for part in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert [len(lines) - 1 for lines in file_lines] == [4, 4, 4, 4, 4, 4, 1]
    assert {lines[0] for lines in file_lines} == {"id"}
    assert [int(line) for lines in file_lines for line in lines[1:]] == list(range(25))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted(df)


def test_exported_tables_round_trip_unchanged(spark, tables):
    expected = []
    for name in TABLES:
        rows = read_records(tables, name)
        values = [value for row in rows for value in row.values()]
        char_count = sum(len(value) for value in values if isinstance(value, str))
        expected.append((name, len(rows), values.count(None), char_count, 0))
    assert collect_sorted(export.export_tables_csv(spark, tables)) == sorted(expected)


def test_exported_reports_match_sql_rows_and_order(spark, tables, tmp_path):
    index = collect_sorted(export.export_report_suite(spark, tables, str(tmp_path)))
    assert [row[:2] for row in index] == [
        (n, r.__name__) for n, r in enumerate(REPORTS, start=1)
    ]
    assert len(index) == 22
    store = TableStore(spark, str(tmp_path))
    for _, name, row_count in index:
        [report_dir] = store.folders(name)
        headers, records = read_csv_records(report_dir)
        expected = run_sql(tables, load_sql_definition(name))
        assert headers == {tuple(store[name].columns)}
        assert records == [
            ["" if value is None else str(value) for value in row] for row in expected
        ]
        assert row_count == len(expected)


def test_rerunning_one_section_replaces_its_reports(spark, awkward_tables, tmp_path):
    first_run, second_run = (
        collect_sorted(
            export.export_report_suite(
                spark, awkward_tables, str(tmp_path), "intermediate"
            )
        )
        for _ in range(2)
    )
    assert [row[0] for row in first_run] == list(range(6, 13))
    assert second_run == first_run
    paths = max(tmp_path.glob("current-*.txt")).read_text().split()
    row_counts = [
        (path.split("/")[0], len(read_csv_records(tmp_path / path)[1]))
        for path in paths
    ]
    assert row_counts == sorted(row[1:] for row in first_run)


def test_load_is_consistent_and_idempotent(
    spark, awkward_tables, empty_tables, tmp_path
):
    load.load_csv_tables(spark, awkward_tables, str(tmp_path))
    loaded_tables = collect_store_tables(spark, tmp_path)
    for name in TABLES:
        keys = [row[0] for row in loaded_tables[name]]
        assert 0 < len(keys) == len(set(keys))
    audit_df = stored_reference_audit(spark, TableStore(spark, str(tmp_path)))
    assert audit_df.filter("orphan_rows > 0").isEmpty()
    lines = read_records(awkward_tables, "import_lines")
    source_lines = {tuple(line.values())[:3]: line["csv_line"] for line in lines}
    assert all(source_lines[row[:3]] == row[3] for row in loaded_tables["quarantine"])
    assert len({row[4] for row in loaded_tables["quarantine"]}) == 7

    with crash_before_publish():
        load.load_csv_tables(spark, empty_tables, str(tmp_path))
    assert collect_store_tables(spark, tmp_path) == loaded_tables
    load.load_csv_tables(spark, awkward_tables, str(tmp_path))
    assert collect_store_tables(spark, tmp_path) == loaded_tables


def test_dry_run_overwrites_only_quarantine(
    spark, awkward_tables, empty_tables, tmp_path
):
    assert not load.load_rejected_lines(spark, awkward_tables, str(tmp_path)).isEmpty()
    load.load_rejected_lines(spark, empty_tables, str(tmp_path))
    assert collect_store_tables(spark, tmp_path) == {"quarantine": []}


def test_load_with_missing_rows_is_not_published(spark, awkward_tables, tmp_path):
    original_typed_rows = load.typed_rows

    def lossy_typed_rows(*args):
        return original_typed_rows(*args).filter("line_id > 500")

    with mock.patch.object(load, "typed_rows", lossy_typed_rows), pytest.raises(
        load.LoadError
    ):
        load.load_csv_tables(spark, awkward_tables, str(tmp_path))
    assert collect_store_tables(spark, tmp_path) == {}


def test_only_accepted_files_are_staged(spark, sample_tables, tmp_path):
    results = load.validate_import_files(spark, sample_tables, str(tmp_path)).collect()
    assert {result.accepted for result in results} == {True, False}
    staging_store = TableStore(spark, str(tmp_path))
    for name in TABLES:
        accepted_counts = [
            r.line_count for r in results if r.accepted and r.table_name == name
        ]
        assert staging_store[name].count() == sum(accepted_counts)


@pytest.mark.parametrize(
    "job", [change_feed.merge_booking_changes, change_feed.sync_room_status]
)
def test_handles_out_of_order_and_replayed_changes(
    spark, awkward_tables, tmp_path, job
):
    source = read_tables(spark, awkward_tables)
    for batch_filter in ("seq >= 2000", "seq < 1000", "seq < 2000", "seq < 1000"):
        changes_df = source["booking_changes"].filter(batch_filter)
        result_df = job(spark, {**source, "booking_changes": changes_df}, str(tmp_path))
    assert_matches_sql(result_df, job.__name__, awkward_tables)


def test_refunds_are_subtracted_once(spark, awkward_tables, tmp_path):
    source = read_tables(spark, awkward_tables)
    for batch_filter in ("request_seq > 900", "true", "true"):
        calls_df = source["booking_requests"].filter(batch_filter)
        result_df = marts.refresh_revenue_after_refunds(
            spark, {**source, "booking_requests": calls_df}, str(tmp_path)
        )
    assert_matches_sql(result_df, "refresh_revenue_after_refunds", awkward_tables)


def test_booking_facts_overwrite_and_partition_pruning(spark, awkward_tables, tmp_path):
    for _ in range(2):
        facts_df = marts.publish_booking_facts(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(facts_df, "publish_booking_facts", awkward_tables)
    month_df = facts_df.filter(col("check_in_month") == "2026-01-01")
    assert "PartitionFilters: [isnotnull(check_in_month" in get_final_plan(month_df)
