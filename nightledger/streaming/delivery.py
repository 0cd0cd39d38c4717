"""Streaming ingestion of CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col

from nightledger.schema import BOOKINGS
from nightledger.sources.delivery import validate_lines, typed_rows
from nightledger.sources.merge import merge_latest
from nightledger.sources.scratch import Scratch
from nightledger.sources.store import Append, Change, Upsert, open_store
from nightledger.sources.tables import Source, read_stream
from nightledger.streaming.runner import run_stream


def import_bookings_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep each booking's earliest valid line, even if it arrives last; quarantine invalid lines.

    Foreign keys are not checked, because a booking's guest, hotel or room may arrive after it.
    """
    store = open_store(spark, output, "booking-import")
    store.keep_sorted(bookings="booking_id")

    def process_batch(
        validated_lines_df: DataFrame, _scratch: Scratch
    ) -> dict[str, Change]:
        valid_df = typed_rows(validated_lines_df, BOOKINGS, "line_id")
        reverse_line_order = bitwise_not("line_id")
        earliest_df = merge_latest(
            store, "bookings", valid_df, ["booking_id"], reverse_line_order
        )
        invalid_df = validated_lines_df.filter(col("fault").isNotNull()).selectExpr(
            "line_id", "table_name", "file_name", "csv_line", "fault AS reason"
        )
        return {
            "bookings": Upsert(earliest_df, ["booking_id"]),
            "quarantine": Append(invalid_df),
        }

    lines_df = read_stream(spark, source, "import_lines").filter(
        col("table_name") == BOOKINGS.name
    )
    run_stream(validate_lines(lines_df), store, process_batch, every)
    return store["bookings"]
