"""Parse and validate a delivery: raw CSV records for the nine tables, each with its file's header.

All tables are processed in one pass. Each record's field specs are looked up in a constant map,
which keeps the query plan small and avoids scanning the delivery once per table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    date_add,
    explode,
    from_json,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from nightledger.functions.csv_text import (
    parse_value,
    split_raw_fields,
    type_error_reason,
    unquote,
)
from nightledger.functions.money import MONEY
from nightledger.schema import TABLES, Field, Table

FieldFilter = Callable[[Table, Field], object]

_FIELD_SPEC_SCHEMA = (
    "struct<name string, type string, max_length int, required boolean, default string,"
    f" parent string, minimum {MONEY}, maximum {MONEY}, allowed array<string>,"
    " follows string, min_days int>"
)
_NUMBER_TYPES = sorted(
    {field.type for table in TABLES.values() for field in table.fields}
    - {"string", "date"}
)
# Line-level validation errors in priority order. Only the first that applies is reported.
_ERROR_KINDS = ["malformed", "bad_type", "missing", "bad_value"]


def _with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent the optimizer from inlining the expressions."""
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(record)))


def _get_field_specs(field_filter: FieldFilter) -> Column:
    specs_by_table = {
        name: [asdict(field) for field in table.fields if field_filter(table, field)]
        for name, table in TABLES.items()
    }
    spec_map = from_json(
        lit(json.dumps(specs_by_table)), f"map<string, array<{_FIELD_SPEC_SCHEMA}>>"
    )
    return spec_map[col("table_name")]


def _check_type(text: Column, declared: Column) -> Column:
    return type_error_reason(
        text, declared["type"], declared["max_length"], _NUMBER_TYPES
    )


def _check_row_rules(text: Column, declared: Column) -> Column:
    """Return the kind of row rule that ``text`` violates, or null. Assumes its type is valid."""
    number = text.try_cast(MONEY)
    preceding_date = parse_value(get_field_text(declared["follows"]), "date")
    min_date = date_add(preceding_date, declared["min_days"])
    out_of_range = (number < declared["minimum"]) | (declared["maximum"] < number)
    checks = [
        ("minimum", when(out_of_range, "range")),
        ("allowed", when(~array_contains(declared["allowed"], text), "domain")),
        ("follows", when(text.try_cast("date") < min_date, "date_order")),
    ]
    return coalesce(
        *(when(declared[rule].isNotNull(), check) for rule, check in checks)
    )


def get_field_text(name: Column | str, default: Column | None = None) -> Column:
    """Return a split line's first field named ``name``, or ``default`` if not in the header."""
    position = array_position("header", name).cast("int")
    return when(position > 0, get("fields", position - 1)).otherwise(default)


def filter_known_tables(lines: DataFrame) -> DataFrame:
    """Return the lines whose ``table_name`` is in ``TABLES``."""
    return lines.filter(col("table_name").isin(*TABLES))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the ``header`` and ``fields`` arrays and a ``well_formed`` flag."""
    return _with_columns_once(
        filter_known_tables(lines),
        header=split("header_line", ","),
        fields=transform(split_raw_fields(col("csv_line")), unquote),
    ).withColumn("well_formed", array_size("fields").eqNullSafe(array_size("header")))


def explode_cells(lines: DataFrame, field_filter: FieldFilter) -> DataFrame:
    """Explode each well-formed line into one row per table column matching ``field_filter``.

    Keeps the input columns and adds ``column_name``, ``text`` with defaults applied, a
    ``defaulted`` flag, the referenced ``parent`` table, and either the type error (``problem``) or
    the violated rule (``rule_kind``), if any.
    """
    matching_tables = [
        name
        for name, table in TABLES.items()
        if any(field_filter(table, field) for field in table.fields)
    ]
    field_spec = col("declared")
    text = col("text")
    type_error = _check_type(text, field_spec)
    return (
        split_lines(lines.filter(col("table_name").isin(matching_tables)))
        .filter("well_formed")
        .withColumn("declared", explode(_get_field_specs(field_filter)))
        .transform(
            _with_columns_once,
            text=get_field_text(field_spec["name"], field_spec["default"]),
        )
        .select(
            *lines.columns,
            field_spec["name"].alias("column_name"),
            text,
            (~array_contains("header", field_spec["name"])).alias("defaulted"),
            field_spec["parent"].alias("parent"),
            type_error.alias("problem"),
            when(type_error.isNull(), _check_row_rules(text, field_spec)).alias(
                "rule_kind"
            ),
        )
    )


def _get_error_code(text: Column, declared: Column) -> Column:
    return (
        when(text.isNull(), when(declared["required"], _ERROR_KINDS.index("missing")))
        .when(_check_type(text, declared).isNotNull(), _ERROR_KINDS.index("bad_type"))
        .when(
            _check_row_rules(text, declared).isNotNull(),
            _ERROR_KINDS.index("bad_value"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line independently.

    Returns ``line_id, table_name, file_name, csv_line``, the field values (``texts``) in schema
    order, and ``fault``: the first applicable error among ``malformed``, ``bad_type``,
    ``missing`` and ``bad_value``, or null if the line is valid.
    """
    field_specs = _get_field_specs(lambda _table, _field: True)
    field_values = transform(
        field_specs, lambda spec: get_field_text(spec["name"], spec["default"])
    )
    error_code = when(
        col("well_formed"), array_min(zip_with("texts", field_specs, _get_error_code))
    ).otherwise(_ERROR_KINDS.index("malformed"))
    return (
        split_lines(lines)
        .transform(_with_columns_once, texts=field_values)
        .withColumn("fault", get(lit(_ERROR_KINDS), error_code))
        .select("line_id", "table_name", "file_name", "csv_line", "texts", "fault")
    )


def typed_rows(judged: DataFrame, table: Table, *also: str) -> DataFrame:
    """Cast the valid lines for ``table`` to its schema and append the columns in ``also``."""
    cast_exprs = (
        f"try_cast(texts[{index}] AS {field.type}) AS `{field.name}`"
        for index, field in enumerate(table.fields)
    )
    is_valid = (col("table_name") == table.name) & col("fault").isNull()
    return judged.filter(is_valid).selectExpr(*cast_exprs, *also)
