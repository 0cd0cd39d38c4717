"""Merge a batch of rows with a published table, which may not exist yet.

The table may be much larger than the batch, so it is always filtered to the batch's keys first.
For a small batch this is a scan with a broadcast join, so the table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.keyed import latest_per_key
from nightledger.sources.store import TableStore


def _union_with_existing(
    store: TableStore, table: str, batch: DataFrame, keys: list[str]
) -> DataFrame:
    if table not in store:
        return batch
    return batch.union(store.lookup(table, batch.select(keys)).select(batch.columns))


def get_new_records(
    store: TableStore, table: str, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the distinct rows of ``batch`` whose keys are not in ``table``."""
    if table not in store:
        return batch.distinct()
    existing_records = store.lookup(table, batch.select(keys))
    return (
        batch.distinct().join(existing_records, keys, "left_anti").select(batch.columns)
    )


def merge_latest(
    store: TableStore,
    table: str,
    batch: DataFrame,
    keys: list[str],
    version: Column | str,
) -> DataFrame:
    """Return the highest-``version`` row across ``batch`` and ``table`` for each batch key."""
    return latest_per_key(
        _union_with_existing(store, table, batch, keys), keys, version
    )


def merge_sums(
    store: TableStore, table: str, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Sum the non-key columns across ``batch`` and ``table`` for each batch key."""
    sum_exprs = [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in batch.dtypes
        if name not in keys
    ]
    return _union_with_existing(store, table, batch, keys).groupBy(keys).agg(*sum_exprs)
