"""The stored tables in the Spark catalog, bucketed for common report joins.

Bookings, payments and reviews are bucketed and sorted by ``booking_id``, which acts like a
database index on the join key: the data is shuffled once on write, and every later join between
them reads matching buckets. Each bucket is read by one task, so leave the tables unbucketed if
payments or reviews are heavily skewed toward a single booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.frames import run_concurrently
from nightledger.schema import TABLES
from nightledger.sources.tables import Source, read_table


def read_warehouse(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read the nine tables from a catalog database, as a source for any report."""
    return {name: spark.table(f"{database}.{name}") for name in TABLES}


def write_warehouse(
    spark: SparkSession, source: Source, database: str, buckets: int
) -> None:
    """Save the nine tables to an existing ``database`` that does not contain them yet.

    Choose ``buckets`` so that each holds a few hundred megabytes of bookings.
    """

    def save_table(name: str) -> None:
        df = read_table(spark, source, name)
        writer = df.write
        if "booking_id" in df.columns:
            repartitioned_df = df.repartition(
                buckets, "booking_id"
            )  # One file per bucket.
            writer = repartitioned_df.write.bucketBy(buckets, "booking_id").sortBy(
                "booking_id"
            )
        writer.saveAsTable(f"{database}.{name}", format="parquet")

    run_concurrently(spark, save_table, TABLES)
