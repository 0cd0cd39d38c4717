"""Exact decimal arithmetic for money. Results are rounded once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when

MONEY = "decimal(18,2)"
_OPERAND = "decimal(30,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(value: Column | str) -> Column:
    """Cast ``value`` to the decimal type used for all reported amounts."""
    return _to_column(value).cast(MONEY)


def to_money_or_zero(value: Column | str) -> Column:
    """Cast ``value`` like :func:`to_money`, replacing null with 0."""
    return coalesce(_to_column(value), lit(0)).cast(MONEY)


def ratio(
    numerator: Column | str, denominator: Column | str, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` to two decimals, or null if dividing by 0.

    Decimal division rounds its last digit, so rounding its result would cause double rounding.
    Integer division truncates to three decimals instead, which never affects rounding to two.
    """
    divisor = _to_column(denominator).cast(_OPERAND)
    thousandths = call_function(
        "div",
        _to_column(numerator).cast(_OPERAND) * (1000 * factor),
        when(divisor != 0, divisor),
    )
    return F.round(thousandths * expr("0.001"), 2).cast(MONEY)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return ratio(part, total, factor=100)


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return percent(_to_column(current) - _to_column(previous), previous)
