"""Pre-load data quality checks for a CSV delivery, one per violation type.

Each check covers all well-formed lines, even those that fail other checks, so the sender gets
a complete list of violations from a single run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    length,
    when,
)

from nightledger.functions.csv_text import parse_value
from nightledger.operators.joins import splittable_join
from nightledger.schema import TABLES, Field, Table
from nightledger.sources.delivery import (
    FieldFilter,
    explode_cells,
    get_field_text,
    filter_known_tables,
    split_lines,
)
from nightledger.sources.tables import Source, create_literal_df, read_table


def _read_cells(
    spark: SparkSession, source: Source, field_filter: FieldFilter
) -> DataFrame:
    return explode_cells(read_table(spark, source, "import_lines"), field_filter)


def _is_key(table: Table, field: Field) -> bool:
    return field.name == table.key


def _parse_id(text: Column) -> Column:
    return parse_value(text, "bigint")


def verify_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each table's received row counts with the counts the sender declared per file."""
    received = col("received")
    expected = col("expected")
    totals = (
        filter_known_tables(read_table(spark, source, "import_lines"))
        .groupBy("table_name", "file_name")
        .agg(count("*").alias("received"), F.max("declared_rows").alias("expected"))
        .groupBy("table_name")
        .agg(
            count("*").alias("file_count"),
            F.sum(received).alias("received_rows"),
            F.sum(expected).alias("expected_rows"),
            count_if(expected.isNull()).alias("undeclared_files"),
            count_if(received != expected).alias("mismatched_files"),
            bool_and(received.eqNullSafe(expected)).alias("verified"),
        )
    )
    tables = create_literal_df(
        spark, ({"table_name": name} for name in TABLES), "table_name string"
    )
    return tables.join(totals, "table_name", "left").fillna(0).fillna(False)


def import_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys per table, grouping missing or unparseable keys under null.

    ``distinct_lines`` is 1 when the lines are exact duplicates.
    """
    return (
        _read_cells(spark, source, _is_key)
        .groupBy("table_name", _parse_id(col("text")).alias("key_value"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("csv_line").alias("distinct_lines"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(col("key_value").isNull() | (col("line_count") > 1))
    )


def import_duplicate_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Find guest emails that appear on more than one line, using exact matching."""
    lines = read_table(spark, source, "import_lines").filter(
        col("table_name") == "guests"
    )
    return (
        split_lines(lines)
        .filter("well_formed")
        .select(
            "line_id",
            get_field_text("email").alias("email"),
            _parse_id(get_field_text("guest_id")).alias("guest_id"),
        )
        .filter(col("email").isNotNull())
        .groupBy("email")
        .agg(
            count("*").alias("line_count"),
            count_distinct("guest_id").alias("guest_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(col("line_count") > 1)
    )


def import_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values with no matching primary key in the delivered parent table."""
    parent_tables = {
        field.parent for table in TABLES.values() for field in table.foreign_keys
    }
    parsed_id = _parse_id(col("text")).alias("missing_id")
    parent_keys = (
        _read_cells(
            spark,
            source,
            lambda table, field: table.name in parent_tables and _is_key(table, field),
        )
        .select(col("table_name").alias("parent"), parsed_id)
        .distinct()
    )
    references = (
        _read_cells(spark, source, lambda _table, field: field.parent)
        .select("line_id", "table_name", "column_name", "parent", parsed_id)
        .filter(col("missing_id").isNotNull())
    )
    return splittable_join(
        references, parent_keys, parent_keys.columns, "left_anti"
    ).drop("parent")


def import_missing_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each required column after defaults are applied."""
    line_id_if_null = when(col("text").isNull(), col("line_id"))
    counts = (
        _read_cells(spark, source, lambda _table, field: field.required)
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("lines_checked"),
            count(line_id_if_null).alias("null_count"),
            F.min(line_id_if_null).alias("first_line_id"),
        )
    )
    required_columns = (
        {"table_name": table.name, "column_name": field.name}
        for table in TABLES.values()
        for field in table.fields
        if field.required
    )
    return (
        create_literal_df(
            spark, required_columns, "table_name string, column_name string"
        )
        .join(counts, ["table_name", "column_name"], "left")
        .fillna(0, ["lines_checked", "null_count"])
    )


def import_check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find all violations of range, allowed-value and date-order constraints."""
    return (
        _read_cells(spark, source, lambda _table, field: field.has_row_rule)
        .filter(col("rule_kind").isNotNull())
        .select("line_id", "table_name", "column_name", "rule_kind")
    )


def import_type_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that are too long, out of range or malformed for their data type."""
    return (
        _read_cells(spark, source, lambda _table, _field: True)
        .filter(col("problem").isNotNull())
        .select(
            "line_id",
            "table_name",
            "column_name",
            "problem",
            length("text").cast("bigint").alias("value_length"),
        )
    )


def import_default_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resolved value of every column that has a default.

    Defaults apply only to omitted columns, not to explicit nulls.
    """
    return _read_cells(spark, source, lambda _table, field: field.default).select(
        "line_id",
        "table_name",
        "column_name",
        col("text").alias("filled_value"),
        "defaulted",
    )
