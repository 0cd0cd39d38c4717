"""Key-based filtering, upserts and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, shiftright, struct

_MAX_LISTED_BLOCKS = 100_000
_MAX_RANGES = 64
# Keys that differ only in this many low bits form a block. Gaps within a block are rarely wide
# enough to skip a Parquet page.
_BLOCK_BITS = 6


def key_range_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a range predicate on the integer column ``key`` covering its values in ``lookup_df``.

    Unlike a join, the predicate can be pushed down to Parquet statistics. Ranges are split at the
    widest gaps between key blocks, so a long run of new ids stays a single range. With too many
    blocks, most pages would be read anyway, so the predicate matches every row.
    """
    blocks = lookup_df.select(key).dropna().groupBy(shiftright(key, _BLOCK_BITS))
    block_bounds = blocks.agg(F.min(key), F.max(key)).take(_MAX_LISTED_BLOCKS + 1)
    if not block_bounds or len(block_bounds) > _MAX_LISTED_BLOCKS:
        return lit(bool(block_bounds))
    _, lows, highs = zip(*sorted(block_bounds))
    gaps = sorted((lows[i] - highs[i - 1], i) for i in range(1, len(lows)))
    splits = sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > 1)
    ranges = (
        (lows[start], highs[end - 1])
        for start, end in zip([0, *splits], [*splits, len(lows)])
    )
    return expr(
        " OR ".join(f"`{key}` >= {low}L AND `{key}` <= {high}L" for low, high in ranges)
    )


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``target`` with ``updates`` added, replacing existing rows with the same ``keys``."""
    unchanged = (
        target.join(updates, keys, "left_anti").select(target.columns)
        if keys
        else target
    )
    return unchanged.union(updates.select(target.columns))


def latest_per_key(df: DataFrame, keys: list[str], version: Column | str) -> DataFrame:
    """Return the row with the highest non-null ``version`` for each key.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(keys)
        .agg(max_by(struct(value_cols), version).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(df.columns)
    )
