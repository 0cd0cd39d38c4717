"""Load a CSV delivery into nine typed tables, enforcing every declared constraint.

Each load is a full refresh. It reconciles row counts, then atomically publishes all tables
together with the ``quarantine`` table. Until then, readers see the previous load.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, min_by, when

from nightledger.operators.frames import run_concurrently, union_all
from nightledger.operators.joins import splittable_join, with_match
from nightledger.plans.export import write_reports
from nightledger.reports.revenue import revenue_by_hotel
from nightledger.reports.suite import get_section_reports
from nightledger.schema import TABLES, Table
from nightledger.sources.delivery import validate_lines, filter_known_tables, typed_rows
from nightledger.sources.delivery_files import fill_manifest_defaults, read_delivery
from nightledger.sources.scratch import scratch_space
from nightledger.sources.store import Draft, Replace, open_store
from nightledger.sources.tables import Source, create_literal_df, read_table


class LoadError(RuntimeError):
    """Raised when loaded and quarantined row counts do not add up to the input line count."""


def _dependency_levels() -> Iterator[tuple[str, ...]]:
    """Yield groups of tables in topological order, with all parents in earlier groups."""
    sorter = TopologicalSorter(
        {
            name: [field.parent for field in table.foreign_keys]
            for name, table in TABLES.items()
        }
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)


def _with_rejection_reasons(
    rows: DataFrame, table: Table, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reason`` column that flags foreign key and unique constraint violations."""
    reason = col("reason")
    rows = rows.withColumn("reason", lit(None).cast("string"))
    for field in table.foreign_keys:
        parent_ids_df = loaded_tables[field.parent].select(
            col(TABLES[field.parent].key).alias(field.name)
        )
        rows = (
            with_match(rows, parent_ids_df, "resolves")
            .withColumn("reason", when(col("resolves"), reason).otherwise("orphan"))
            .drop("resolves")
        )

    for column in table.unique_columns:
        duplicate_reason = (
            "duplicate_key" if column == table.key else f"duplicate_{column}"
        )
        duplicates_df = (
            rows.filter(reason.isNull())
            .groupBy(column)
            .agg(
                F.min("line_id").alias("first_line"),
                F.max("line_id").alias("last_line"),
            )
            .filter("first_line < last_line")
        )
        is_duplicate = col("line_id") > col("first_line")
        rows = (
            splittable_join(rows, duplicates_df, [column], "left")
            .withColumn(
                "reason", coalesce(reason, when(is_duplicate, duplicate_reason))
            )
            .drop("first_line", "last_line")
        )
    return rows


def _validate_and_quarantine(
    lines_df: DataFrame, staged: Draft, write_tables: bool
) -> None:
    """Validate the tables in dependency order and write all rejected lines to quarantine."""
    loaded_tables, checked_tables = {}, {}
    lineage_cols = ["line_id", "table_name", "file_name", "csv_line"]
    with scratch_space(staged.spark) as scratch:
        validated_df = scratch.stage(
            validate_lines(lines_df), partition_by="table_name"
        )

        def load_table(name: str) -> DataFrame:
            table = TABLES[name]
            typed_df = typed_rows(validated_df, table, *lineage_cols)
            checked_tables[name] = scratch.stage(
                _with_rejection_reasons(typed_df, table, loaded_tables)
            )
            return (
                checked_tables[name]
                .filter(col("reason").isNull())
                .select(table.columns)
            )

        for level in _dependency_levels():
            loaded_tables.update(run_concurrently(staged.spark, load_table, level))
            if write_tables:
                staged.write_all({name: Replace(loaded_tables[name]) for name in level})
        result_dfs = [
            validated_df.withColumnRenamed("fault", "reason"),
            *checked_tables.values(),
        ]
        reasons_df = union_all(df.select(*lineage_cols, "reason") for df in result_dfs)
        quarantine_df = reasons_df.filter(col("reason").isNotNull())
        staged.write("quarantine", Replace(quarantine_df))


def _reconcile_counts(lines_df: DataFrame, staged: Draft) -> DataFrame:
    """Return read, loaded and rejected counts per table, raising if they do not reconcile."""
    metrics = ["lines_read", "rows_loaded", "rows_rejected"]
    tagged_df = union_all(
        [
            filter_known_tables(lines_df).selectExpr(
                "table_name", "'lines_read' AS figure"
            ),
            staged["quarantine"].selectExpr("table_name", "'rows_rejected' AS figure"),
            *(
                staged[name].selectExpr(
                    f"'{name}' AS table_name", "'rows_loaded' AS figure"
                )
                for name in TABLES
            ),
        ]
    )
    all_counts = {
        row[:2]: row[2]
        for row in tagged_df.groupBy("table_name", "figure").count().collect()
    }
    summary = []
    for step, name in enumerate(TABLES, start=1):
        counts = {metric: all_counts.get((name, metric), 0) for metric in metrics}
        if counts["lines_read"] != counts["rows_loaded"] + counts["rows_rejected"]:
            raise LoadError(f"rows of {name} are unaccounted for: {counts}")
        summary.append({"table_name": name, "load_step": step, **counts})
    ddl = ", ".join(
        ["table_name string", *(f"{name} bigint" for name in ["load_step", *metrics])]
    )
    return create_literal_df(staged.spark, summary, ddl)


def load_delivery(lines_df: DataFrame, staged: Draft) -> DataFrame:
    """Load ``lines_df`` into ``staged`` and return the reconciled row counts per table.

    A line is rejected with the first reason that applies: a line-level validation error,
    ``orphan``, ``duplicate_key`` or ``duplicate_email``. Deduplication keeps the earliest line,
    and the children of a rejected line are rejected as orphans.
    """
    _validate_and_quarantine(lines_df, staged, write_tables=True)
    return _reconcile_counts(lines_df, staged)


def load_csv_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Recreate the nine tables from the delivery and return the row counts for each."""
    staged = Draft(open_store(spark, output, "load"))
    counts_df = load_delivery(read_table(spark, source, "import_lines"), staged)
    staged.publish()
    return counts_df


def load_rejected_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Dry-run the load, publishing only the quarantined lines and their rejection reasons."""
    staged = Draft(open_store(spark, output, "quarantine"))
    _validate_and_quarantine(
        read_table(spark, source, "import_lines"), staged, write_tables=False
    )
    staged.publish()
    return staged["quarantine"].select("line_id", "table_name", "reason")


def load_files(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame,
    output: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Load a folder of raw CSV files and compare loaded and expected row counts per file.

    ``manifest`` holds the expected counts; see :func:`read_delivery`. ``reports`` may name a
    section of the standard reports, or ``"all"``, to publish with the tables. A file that is in
    the manifest but is empty or missing is listed with zero records read.
    """
    staged = Draft(open_store(spark, output, "load"))
    file_cols = ["table_name", "file_name"]
    with scratch_space(spark) as scratch:
        lines_df = scratch.stage(read_delivery(spark, folder, manifest))
        load_delivery(lines_df, staged)
        tagged_df = union_all(
            [
                fill_manifest_defaults(manifest),
                lines_df.select(*file_cols, lit(1).alias("read")),
                staged["quarantine"].select(*file_cols, lit(1).alias("rejected")),
            ]
        )
        # load_delivery has already verified per table that loaded = read - rejected.
        loaded_count = count("read") - count("rejected")
        counts_df = (
            filter_known_tables(tagged_df)
            .groupBy(file_cols)
            .agg(
                F.max("expected_rows").alias("expected_rows"),
                count("read").alias("records_read"),
                loaded_count.alias("rows_loaded"),
                count("rejected").alias("rows_rejected"),
                loaded_count.eqNullSafe(F.max("expected_rows")).alias("verified"),
            )
        )
        staged.write("file_counts", Replace(counts_df))
    if reports:
        write_reports(staged, staged, get_section_reports(reports))
    staged.publish()
    return staged["file_counts"]


def load_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Load the delivery and publish it with the standard reports, or with one ``section``.

    The ``revenue_by_hotel`` report is always included, and is returned.
    """
    staged = Draft(open_store(spark, output, "load"))
    load_delivery(read_table(spark, source, "import_lines"), staged)
    write_reports(
        staged,
        staged,
        list(dict.fromkeys([revenue_by_hotel, *get_section_reports(section)])),
    )
    staged.publish()
    return staged["revenue_by_hotel"].orderBy(desc("total_revenue"), "hotel_id")


def validate_import_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Accept or reject each file as a whole, and stage the typed rows of the accepted files.

    Any line-level validation error rejects the file. Unique and foreign key constraints are
    checked later, during the load.
    """
    bad_line_id = when(col("fault").isNotNull(), col("line_id"))
    lines_df = read_table(spark, source, "import_lines")
    store = open_store(spark, output, "staging")
    with scratch_space(spark) as scratch:
        validated_df = scratch.stage(
            validate_lines(lines_df).drop("csv_line"), partition_by="table_name"
        )
        file_results_df = scratch.stage(
            validated_df.groupBy("table_name", "file_name").agg(
                count("*").alias("line_count"),
                count(bad_line_id).alias("bad_lines"),
                F.min(bad_line_id).alias("first_bad_line_id"),
                min_by("fault", bad_line_id).alias("first_fault"),
                (count(bad_line_id) == 0).alias("accepted"),
            )
        )
        accepted_df = validated_df.join(
            file_results_df.filter("accepted"), ["table_name", "file_name"], "left_semi"
        )
        tables = {
            name: Replace(typed_rows(accepted_df, table))
            for name, table in TABLES.items()
        }
        store.publish({**tables, "file_verdicts": Replace(file_results_df)})
    return store["file_verdicts"]
