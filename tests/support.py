"""Shared assertions and helpers for the test suite."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from nightledger.definitions import load_sql_definition
from nightledger.schema import FEEDS, TABLES
from nightledger.sources.store import Draft, TableStore

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str):
    """Return a DuckDB connection with a view for every table and feed in ``data_dir``."""
    connection = duckdb.connect()
    for name in [*TABLES, *FEEDS]:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).sql(query).fetchall()


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final plan after adaptive query execution."""
    df.collect()
    return get_query_plan(df)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input rows read by the stages of ``action``, using Spark task metrics."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def assert_matches_sql(
    result_df: DataFrame, definition_name: str, data_dir: str
) -> None:
    """Assert that schema and rows match a SQL definition, including order if it has ORDER BY."""
    query = load_sql_definition(definition_name)
    connection = connect(data_dir)
    schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in schema
    ]
    actual, expected = (
        list(map(tuple, result_df.collect())),
        connection.sql(query).fetchall(),
    )
    if not re.search(r"^ORDER BY", query, re.MULTILINE):
        actual, expected = sort_rows(actual), sort_rows(expected)
    if "double" in dict(result_df.dtypes).values():
        expected = [
            tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]
    assert actual == expected


def assert_store_matches_desk(store: TableStore, desk) -> None:
    """Assert that the published tables match the result of processing the calls sequentially."""
    assert collect_sorted(store["call_log"]) == sort_rows(
        call.values() for call in desk.log
    )
    for name in ("bookings", "payments", "rooms"):
        expected = getattr(desk, name).values()
        assert collect_sorted(store[name]) == sort_rows(
            row.values() for row in expected
        )


@contextmanager
def _crash_at_publish(let_through: bool) -> Iterator[None]:
    original_publish = Draft.publish

    def failing_publish(staged: Draft, batch_id: int | None = None) -> None:
        if let_through:
            original_publish(staged, batch_id)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Draft, "publish", failing_publish):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def crash_before_publish():
    """Inject and expect a failure after the job writes its files but before it publishes them."""
    return _crash_at_publish(let_through=False)


def crash_after_publish():
    """Inject and expect a failure immediately after the job's next publish."""
    return _crash_at_publish(let_through=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
