"""Skew-resistant window functions that spread a large group across tasks.

A standard window sends all rows of a key to one task, which fails when a single guest, state or
booking accounts for much of a table. Here the rows are range-partitioned by key and sort order
into evenly sized partitions (slices), so a large group spans many partitions. Each window is
computed within a partition, then combined with a carry-over from the group's other partitions.
Only the first and last key of a partition can cross its boundaries, so the carry-over has at
most two rows per partition, regardless of the data distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from nightledger.operators.frames import row_in_partition
from nightledger.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into per-partition and cross-partition steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_measure(
    agg_func: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
) -> Measure:
    start = Window.unboundedPreceding
    return Measure(
        lambda window: agg_func(value).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        lambda _order: agg_func(value),
        lambda summary, window: agg_func(summary).over(window.rowsBetween(start, -1)),
        combine,
    )


def running_sum(value: Column) -> Measure:
    """Sum ``value`` over the current row and all preceding rows of its group."""
    return _running_measure(
        F.sum, value, lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_min(value: Column) -> Measure:
    """Compute the minimum non-null ``value`` up to and including the current row."""
    return _running_measure(F.min, value, least)


def running_max(value: Column) -> Measure:
    """Compute the maximum non-null ``value`` up to and including the current row."""
    return _running_measure(F.max, value, greatest)


def position() -> Measure:
    """Compute the 1-based row number within each group."""
    return running_sum(lit(1))


def _neighbour_measure(
    offset_func: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
    row: Column,
) -> Measure:
    return Measure(
        lambda window: offset_func(row).over(window),
        lambda order: boundary_agg(row, order),
        lambda summary, window: offset_func(summary).over(window),
        coalesce,
    )


def previous_row(*columns: str) -> Measure:
    """Get a struct of ``columns`` from the group's preceding row; null for its first row."""
    return _neighbour_measure(lag, max_by, struct(*columns))


def next_row(*columns: str) -> Measure:
    """Get a struct of ``columns`` from the group's following row; null for its last row."""
    return _neighbour_measure(lead, min_by, struct(*columns))


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows for computing window measures. Create with :func:`ordered_groups`."""

    _rows: DataFrame
    _edges: DataFrame | None
    _key: str
    _order: Sequence[Column | str]

    def measure(self, **measures: Measure) -> OrderedGroups:
        """Add one column per measure. Chained calls can reference these columns."""
        group_cols = [_SLICE, self._key]
        local_window = Window.partitionBy(*group_cols).orderBy(*self._order)
        local_df = self._rows.withColumns(
            {n: m.within_slice(local_window) for n, m in measures.items()}
        )
        if self._edges is None:
            return replace(self, _rows=local_df)

        carry_window = Window.partitionBy(self._key).orderBy(_SLICE)
        sort_key = struct(*self._order)
        summary_df = (
            self._rows.join(broadcast(self._edges), group_cols, "left_semi")
            .groupBy(*group_cols)
            .agg(
                *(m.slice_summary(sort_key).alias(name) for name, m in measures.items())
            )
        )
        carry_cols = (
            m.across_slices(col(name), carry_window).alias(name)
            for name, m in measures.items()
        )
        carry_df = summary_df.select(*group_cols, struct(*carry_cols).alias("_carried"))
        combined_cols = {
            n: m.combine(col(n), col(f"_carried.{n}")) for n, m in measures.items()
        }
        result_df = local_df.join(broadcast(carry_df), group_cols, "left").withColumns(
            combined_cols
        )
        return replace(self, _rows=result_df.select(local_df.columns))

    @property
    def rows(self) -> DataFrame:
        """The input rows with all measures added so far."""
        return self._rows.drop(_SLICE)


def ordered_groups(
    df: DataFrame, key: str, order: Sequence[Column | str]
) -> OrderedGroups:
    """Range-partition ``df`` for windows partitioned by ``key`` and ordered by ``order``.

    Neither may be null. ``order`` is ascending (negate a number to reverse it) and must be unique
    within a group. The result is checkpointed because partition bounds are chosen by sampling.
    """
    partitioned_df = materialize(
        df.repartitionByRange(key, *order).withColumn(_SLICE, spark_partition_id())
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return OrderedGroups(partitioned_df, None, key, order)
    boundary_keys_df = (
        partitioned_df.groupBy(_SLICE)
        .agg(array(F.min(key), F.max(key)).alias("_ends"))
        .select(_SLICE, explode("_ends").alias(key))
    )
    return OrderedGroups(partitioned_df, boundary_keys_df, key, order)


def with_rank(df: DataFrame, key: str, score: str, row_id: str, name: str) -> DataFrame:
    """Rank the rows of each ``key`` by ``score``, highest first; ties share a rank."""
    is_new_rank = ~col(f"_previous.{score}").eqNullSafe(col(score))
    return (
        ordered_groups(df, key, [-col(score), row_id])
        .measure(_position=position(), _previous=previous_row(score))
        .measure(**{name: running_max(when(is_new_rank, col("_position")))})
        .rows.drop("_position", "_previous")
    )


def with_tile(
    df: DataFrame, order: Sequence[Column | str], tiles: int, name: str
) -> DataFrame:
    """Compute ``NTILE`` over all rows without shuffling them to a single partition.

    Rows are sorted in parallel and numbered within their partitions. Per-partition row counts
    provide the offsets that turn those numbers into global row indexes. The result stays sorted
    by ``order``, so it needs no second sort.
    """
    numbered_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({_SLICE: spark_partition_id(), "_number": row_in_partition()})
    )
    partition_sizes = dict(numbered_df.groupBy(_SLICE).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, total_rows = accumulate(ordered_sizes, initial=0)

    row_index = from_json(lit(str(offsets)), "array<bigint>")[col(_SLICE)] + col(
        "_number"
    )
    tile_size, remainder = divmod(total_rows, tiles)
    tile = when(
        row_index < remainder * (tile_size + 1),
        call_function("div", row_index, lit(tile_size + 1)),
    ).otherwise(call_function("div", row_index - remainder, lit(max(tile_size, 1))))
    return numbered_df.withColumn(name, tile + 1).drop(_SLICE, "_number")
