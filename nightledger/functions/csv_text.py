"""Column expressions for strict CSV parsing.

Spark's built-in CSV reader is lenient: it accepts stray quotes, ``2025-1-5`` and ``1e2``. It also
cannot handle a header that varies by row. Loads that report exact validation errors to the sender
need the strict parsers below.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Matches a quoted or unquoted field. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+)'

# Accepted value formats. Surrounding spaces are allowed; year 0000 is rejected.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(\.[0-9]++)? *+\z"
_DATE_PATTERN = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"


def split_raw_fields(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null if it is malformed."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    terminated = concat(line, lit(","))
    return when(is_plain, split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        regexp_extract_all(terminated, lit(f"{_FIELD_PATTERN},"), 1),
    )


def unquote(field: Column) -> Column:
    """Unquote a raw field. An empty unquoted field becomes null; ``""`` becomes an empty string."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def _pattern_for_type(data_type: str) -> str:
    if data_type == "date":
        return _DATE_PATTERN
    return _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a number or date, returning null if invalid. Decimals are rounded."""
    return when(text.rlike(_pattern_for_type(data_type)), text.try_cast(data_type))


def type_error_reason(
    text: Column, data_type: Column, max_length: Column, numeric_types: Iterable[str]
) -> Column:
    """Return ``too_long``, ``bad_format`` or ``out_of_range`` for invalid ``text``, else null.

    ``data_type`` may vary by row: string, date or one of ``numeric_types``.
    """
    is_numeric = when(
        data_type.startswith("decimal"), text.rlike(_DECIMAL_PATTERN)
    ).otherwise(text.rlike(_INTEGER_PATTERN))
    reason = (
        when(text.isNull(), lit(None))
        .when(data_type == "string", when(length(text) > max_length, "too_long"))
        .when(
            data_type == "date", when(parse_value(text, "date").isNull(), "bad_format")
        )
        .when(~is_numeric, "bad_format")
    )
    for type_name in numeric_types:
        overflow = when(text.try_cast(type_name).isNull(), "out_of_range")
        reason = reason.when(data_type == type_name, overflow)
    return reason
