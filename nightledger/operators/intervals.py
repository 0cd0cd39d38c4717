"""Overlap joins and gap detection for date ranges, given as ``[start, end)`` column pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, sequence, unix_date

from nightledger.operators.joins import splittable_join

Range = tuple[str, str]

# A few times the typical stay length, so most ranges fall in one block and each block produces
# few non-overlapping candidate pairs.
BLOCK_DAYS = 16


def block_index(day: Column | str, block_days: int = BLOCK_DAYS) -> Column:
    """Return the index of the fixed-length date block that contains ``day``."""
    return floor(unix_date(day) / block_days)


def _explode_blocks(date_range: Range, block_days: int) -> Column:
    return explode(
        sequence(
            block_index(date_range[0], block_days),
            block_index(date_range[1], block_days),
        )
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_range: Range,
    right_range: Range,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Join rows that have the same ``key`` and overlapping date ranges.

    The date block is part of the join key, so a hot key is partitioned by time instead of
    producing a cross product of its whole history. To avoid duplicates, a pair is kept only in the
    block of its later start date. ``key`` must be the only column name the two sides share.
    """
    (left_start, left_end), (right_start, right_end) = left_range, right_range
    return (
        left.withColumn("_block", _explode_blocks(left_range, block_days))
        .join(
            right.withColumn("_block", _explode_blocks(right_range, block_days)),
            [key, "_block"],
        )
        .filter(
            (col(left_start) < col(right_end))
            & (col(right_start) < col(left_end))
            & (
                col("_block")
                == block_index(greatest(left_start, right_start), block_days)
            )
        )
        .drop("_block")
    )


def with_overlap_totals(
    df: DataFrame,
    totals: DataFrame,
    key: str,
    date_range: Range,
    totals_range: Range,
    *aggregates: Column,
) -> DataFrame:
    """Add ``aggregates`` over the ``totals`` that overlap each row, or null if none overlap.

    ``totals`` must have one row per key and range, and ``df`` is deduplicated likewise for the
    overlap join. Comparisons per key are thus bounded by distinct date ranges, not by row count.
    """
    range_keys = [key, *date_range]
    overlap_totals = (
        overlap_join(
            df.select(*range_keys).distinct(), totals, key, date_range, totals_range
        )
        .groupBy(*range_keys)
        .agg(*aggregates)
    )
    return splittable_join(df, overlap_totals, range_keys, "left")


def find_gaps(ranges: DataFrame, key: str, date_range: Range) -> DataFrame:
    """Return the maximal gaps between each key's non-empty ranges as ``key, gap_start, gap_end``.

    Ranges that start on the same day are merged first, so the window sees at most one row per
    key and calendar day.
    """
    start, end = date_range
    preceding = (
        Window.partitionBy(key)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.groupBy(key, start)
        .agg(F.max(end).alias(end))
        .select(
            key,
            F.max(end).over(preceding).alias("gap_start"),
            col(start).alias("gap_end"),
        )
        .filter(col("gap_start") < col("gap_end"))
    )
