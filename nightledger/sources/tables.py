"""Batch and streaming readers for the source tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from nightledger.schema import FEEDS, TABLES, get_schema_ddl
from nightledger.sources.files import Folder

# A folder containing ``NAME.parquet`` for each table, or a mapping of table name to DataFrame.
Source = str | Mapping[str, DataFrame]

# Streams process a backlog in micro-batches of this size, so a restart loses little progress.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a stored table or an entire feed with its declared schema."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(get_schema_ddl(name)).parquet(f"{source}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    source: Source,
    name: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read a feed as a file stream, or return its stream if ``source`` is a mapping."""
    if isinstance(source, Mapping):
        return source[name]
    reader = spark.readStream.schema(get_schema_ddl(name))
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a plain path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{source}/{{{name}}}.parquet")


def read_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read all tables and feeds in ``source`` into a dict that can be merged with other tables."""
    if isinstance(source, Mapping):
        return dict(source)
    folder = Folder(spark, source)
    existing_names = [
        name for name in (*TABLES, *FEEDS) if folder.has(f"{name}.parquet")
    ]
    return {name: read_table(spark, source, name) for name in existing_names}


def register_views(spark: SparkSession, source: Source) -> None:
    """Register each table and feed in ``source`` as a temporary view for ``spark.sql``."""
    for name, df in read_tables(spark, source).items():
        df.createOrReplaceTempView(name)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Build a small DataFrame of metadata, such as table names, without starting Python workers."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(records))
