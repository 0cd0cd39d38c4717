"""Split ordered rows into contiguous shards, minimising the size of the largest shard.

Rows with the same group key stay together, so a shard can only end at a group boundary. The
minimum feasible capacity is found by binary search, checking each candidate with a greedy split.

The full set of group boundaries stays in Spark. The search runs on a sample of them and assumes
that an unexplored range can be split anywhere. This gives a lower bound on the capacity, which is
exact once every split point falls on a real boundary. Until then, Spark refines only the ranges
that contain a split point. The implementation uses only the DataFrame API.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from nightledger.operators.ordered import (
    ordered_groups,
    position,
    previous_row,
    running_sum,
)
from nightledger.sources.scratch import materialize


class _BoundarySample:
    """A sample of the group boundaries, stored as cumulative size offsets from the first row."""

    def __init__(self, group_starts_df: DataFrame, total: int, rows: int) -> None:
        self._openers = group_starts_df
        self._total = total
        self.rows_before = {0: 0, total: rows}
        self._known = sorted(self.rows_before)
        self._unexplored = {0: total}

    def explore(self, range_starts: set[int], num_buckets: int) -> None:
        """Bucket the given ranges and collect the first and last boundary of each bucket."""
        start, bucket_exprs = col("start"), []
        for low in sorted(range_starts):
            high = self._unexplored.pop(low)
            width = (high - low) // num_buckets + 1
            bucket_exprs.append(
                when(start.between(low, high), start - (start - low) % width)
            )
        boundary = struct("start", "rows_before")
        bucket_stats_df = (
            self._openers.withColumn("cell", coalesce(*bucket_exprs))
            .filter(col("cell").isNotNull())
            .groupBy("cell")
            .agg(F.min(boundary), F.max(boundary), count("*"))
        )
        for _, first, last, boundary_count in bucket_stats_df.collect():
            self.rows_before.update([tuple(first), tuple(last)])
            if boundary_count > 2:
                self._unexplored[first.start] = last.start
        self._known = sorted(self.rows_before)

    def _at_or_before(self, offset: int) -> int:
        return self._known[bisect_right(self._known, offset) - 1]

    def _at_or_after(self, offset: int) -> int:
        return self._known[bisect_left(self._known, offset)]

    def _greedy_ends(self, capacity: int, num_shards: int) -> list[int]:
        ends = [0]
        for _ in range(num_shards):
            max_end = ends[-1] + capacity
            boundary = self._at_or_before(max_end)
            ends.append(max_end if boundary in self._unexplored else boundary)
        return ends

    def lowest_capacity(self, num_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            return self._greedy_ends(capacity, num_shards)[-1] >= self._total

        return bisect_left(range(self._total), True, key=is_feasible)

    def guessed_stretches(self, capacity: int, num_shards: int) -> set[int]:
        ends = self._greedy_ends(capacity, num_shards)
        return {self._at_or_before(end) for end in ends if end not in self.rows_before}

    def shard_starts(self, capacity: int, num_shards: int) -> list[int]:
        """Return start offsets that respect ``capacity`` and spread the slack across shards."""
        min_starts = [self._total]
        for _ in range(num_shards - 1):
            min_starts.append(self._at_or_after(min_starts[-1] - capacity))
        starts = [0]
        for remaining in range(num_shards - 1, 0, -1):
            target = starts[-1] + (self._total - starts[-1]) // (remaining + 1)
            before = self._at_or_before(target)
            after = self._at_or_after(target)
            nearest = (
                before
                if before > starts[-1] and target - before < after - target
                else after
            )
            max_start = self._at_or_before(starts[-1] + capacity)
            starts.append(min(max(nearest, min_starts[remaining]), max_start))
        return starts


def minimax_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    fan_out: int = 256,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns to ``rows``.

    Rows are sorted by ``group_key``, then ``sort_key``, nulls first; ties get consecutive slots.
    Null group keys form a regular group, and a ``size`` that is null or below 1 counts as 1.
    With fewer groups than shards, some shards stay empty. Existing ``shard`` and ``slot`` columns
    are replaced; all others are preserved. Skewed groups are supported because row numbering is
    distributed across tasks. Each search pass collects at most ``num_shards * fan_out`` rows.
    """
    if num_shards < 1 or fan_out < 2:
        raise ValueError("shards must be at least 1, and fan_out at least 2")
    payload_df = rows.drop("shard", "slot")
    # Materialize the tie-breaker before the shuffle, which may be retried after an executor loss.
    keyed_df = materialize(
        rows.select(
            struct(*(payload_df[name] for name in payload_df.columns)).alias("row"),
            lit(0).alias("all"),
            struct(group_key.alias("key")).alias("group"),
            struct(sort_key.alias("key"), monotonically_increasing_id()).alias("order"),
            greatest(size.cast("long"), lit(1)).alias("size"),
        )
    )
    windowed = ordered_groups(keyed_df, "all", ["group", "order"]).measure(
        end=running_sum(col("size")), number=position(), previous=previous_row("group")
    )
    offsets_df = materialize(
        windowed.rows.select(
            "row",
            "end",
            (col("end") - col("size")).alias("start"),
            (col("number") - 1).alias("rows_before"),
            (~col("previous.group").eqNullSafe(col("group"))).alias("opens_group"),
        )
    )

    total_size, row_count = offsets_df.agg(
        coalesce(F.max("end"), lit(0)), count("*")
    ).first()
    sample = _BoundarySample(offsets_df.filter("opens_group"), total_size, row_count)
    pending_ranges = {0}
    while pending_ranges:
        sample.explore(pending_ranges, num_shards * fan_out // len(pending_ranges))
        capacity = sample.lowest_capacity(num_shards)
        pending_ranges = sample.guessed_stretches(capacity, num_shards)

    starts = sample.shard_starts(capacity, num_shards)
    shard = F.size(F.filter(lit(starts), lambda start: start <= col("start"))) - 1
    shard_row_offsets = lit([sample.rows_before[start] for start in starts])
    slot = col("rows_before") - shard_row_offsets[col("shard")]
    return offsets_df.withColumn("shard", shard).select(
        "row.*", "shard", slot.alias("slot")
    )
