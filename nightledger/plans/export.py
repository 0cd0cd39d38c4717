"""Publishing tables and reports as CSV, one folder each.

A rerun with the same ``output`` publishes new folders in place of the old ones, all at once.
``TableStore.folders`` tells where the current ones are, and so does, for any other reader, the
plain list in the last ``current-*.txt`` file. Earlier folders are never deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from nightledger.operators.frames import run_concurrently, union_all
from nightledger.reports.facts import BOOKING_PAYMENTS, get_booking_payments
from nightledger.reports.suite import PAYMENT_REPORTS, REPORTS, get_section_reports
from nightledger.reports.summaries import Report, get_shared_summaries
from nightledger.schema import TABLES, Table
from nightledger.sources.scratch import materialize, scratch_space
from nightledger.sources.store import Draft, Replace, open_store
from nightledger.sources.tables import Source, create_literal_df, read_table


def write_reports(
    source: Source, draft: Draft, reports: Sequence[Report] = REPORTS
) -> None:
    """Write each report as sorted CSV. Joins and summaries that several need are made once."""
    spark = draft.spark
    tables = {name: read_table(spark, source, name) for name in TABLES}
    unused = "payment_id", "payment_method", "num_guests", "booking_status"
    joined = get_booking_payments(spark, source).drop(*unused)
    with scratch_space(spark) as scratch:
        if len(PAYMENT_REPORTS.intersection(reports)) > 2:
            tables[BOOKING_PAYMENTS] = scratch.stage(joined)
        summaries = run_concurrently(
            spark,
            lambda summary: materialize(summary.compute(spark, tables)),
            get_shared_summaries(reports),
        )

        def write(report: Report) -> None:
            offered = {
                s.name: rows for s, rows in summaries.items() if report in s.readers
            }
            draft.write(
                report.__name__, Replace(report(spark, tables | offered), "csv")
            )

        run_concurrently(spark, write, reports)


def export_report_suite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Publish all standard reports, or one ``section``, and count the records of each."""
    reports = get_section_reports(section)
    store = open_store(spark, output, "reports")
    draft = Draft(store)
    write_reports(source, draft, reports)
    draft.publish()
    store.write_folder_list()

    index = [
        dict(report_no=REPORTS.index(r) + 1, report_name=r.__name__) for r in reports
    ]
    records = union_all(
        store[name].select(lit(name).alias("report_name")) for name in draft
    )
    counts = records.groupBy("report_name").agg(count("*").alias("row_count"))
    return (
        create_literal_df(spark, index, "report_no bigint, report_name string")
        .join(counts, "report_name", "left")
        .select("report_no", "report_name", "row_count")
        .fillna(0)
    )


def _checksum(rows: DataFrame) -> list[Column]:
    """Aggregates that agree for the same rows in any order: ``row_count`` and ``checksum``."""
    # The hash passes over nulls, so their places are hashed as well.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    total = F.sum(row_hash.cast("decimal(28,0)"))
    return [count("*").alias("row_count"), total.alias("checksum")]


def _count_missing(original: DataFrame, read_back: DataFrame, characters: str) -> int:
    """How many original rows have no identical row among those read back."""
    # Rows are compared by digest, so no text is shuffled.
    row = [
        "unhex(sha2(to_json(struct(*)), 256)) AS digest",
        f"{characters} AS characters",
    ]
    return (
        original.selectExpr(*row, "1 AS sent", "0 AS received")
        .unionByName(read_back.selectExpr(*row, "0 AS sent", "1 AS received"))
        .groupBy("digest", "characters")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
        .selectExpr("sum(IF(received = 0, sent, 0))")
        .first()[0]
    )


def _round_trip_metrics(
    table: Table, original: DataFrame, read_back: DataFrame, sent: Observation
) -> DataFrame:
    """Describe the rows read back, and count the original rows that are not among them.

    ``sent`` holds the :func:`_checksum` of the original rows. They are read again, and matched
    one by one, only if that of the rows read back differs.
    """
    nulls = " + ".join(f"bigint(`{name}` IS NULL)" for name in table.columns)
    characters = " + ".join(
        f"bigint(coalesce(length(`{field.name}`), 0))"
        for field in table.fields
        if field.type == "string"
    )
    received = read_back.agg(
        *_checksum(read_back),
        expr(f"sum({nulls}) AS null_values"),
        expr(f"sum({characters}) AS text_chars"),
    ).first()
    is_intact = sent.get == dict(
        row_count=received.row_count, checksum=received.checksum
    )
    figures = dict(
        table_name=table.name,
        row_count=received.row_count,
        null_values=received.null_values,
        text_chars=received.text_chars,
        differing_rows=(
            0 if is_intact else _count_missing(original, read_back, characters)
        ),
    )
    return create_literal_df(
        read_back.sparkSession,
        [figures],
        "table_name string, row_count bigint, null_values bigint, text_chars bigint, "
        "differing_rows bigint",
    )


def export_tables_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the nine tables as CSV, and show per table that they read back unchanged."""
    originals = {name: read_table(spark, source, name) for name in TABLES}
    store = open_store(spark, output, "csv-export")
    sent = {name: Observation() for name in TABLES}
    store.publish(
        {
            name: Replace(rows.observe(sent[name], *_checksum(rows)), "csv")
            for name, rows in originals.items()
        }
    )
    store.write_folder_list()
    figures = run_concurrently(
        spark,
        lambda name: _round_trip_metrics(
            TABLES[name], originals[name], store[name], sent[name]
        ),
        TABLES,
    )
    return union_all(figures.values()).fillna(0)
