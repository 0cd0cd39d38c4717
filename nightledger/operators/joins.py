"""Joins that handle key skew on the left side."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from nightledger.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split skewed partitions.

    Supports inner, left, semi and anti joins. ``also`` is an optional extra join condition.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That rules out the common case of joining rows
    to an aggregate on the same key. Adding a key hash to the join condition forces dedicated
    shuffles, and lets Spark use the right side's runtime size to decide on a broadcast.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    # Cast to the left key's type, because equal numbers of different types can hash differently.
    right_key = col(right_aliases[keys[0]]).try_cast(left.schema[keys[0]].dataType)
    conditions.append(F.hash(keys[0]) == F.hash(right_key))
    if also is not None:
        conditions.append(also)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``lookup_df``."""
    return splittable_join(rows, lookup_df.select(keys).distinct(), keys, "left_semi")


def with_match(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` marking rows that match ``keys``, which must be distinct."""
    flagged = splittable_join(
        rows, keys.withColumn(name, lit(True)), keys.columns, "left"
    )
    return flagged.withColumn(name, col(name).isNotNull())


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 16) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the estimated size is within the limit.

    Broadcasting avoids shuffling the other side of a join. Larger inputs get no hint.
    """
    rows = materialize(rows)
    estimated_bytes = rows.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(rows) if estimated_bytes <= BROADCAST_BYTES else rows
