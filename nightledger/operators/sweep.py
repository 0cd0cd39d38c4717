"""Sequential, first-come-first-served processing of grouped rows.

Whether a request for a night succeeds depends on which earlier requests did, which a window
function cannot express. Spark groups and sorts the rows, and a Python function iterates over
each group. :func:`split_earliest` limits how many rows of a skewed group are processed per pass.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, tee
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, pmod, row_number, struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

import nightledger
from nightledger.operators.joins import splittable_join

# Pickle the sweep functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(nightledger)

# Target rows per group in one pass: about one second of work for a task.
ROWS_PER_SWEEP = 200_000
_SAMPLES_PER_PORTION = 100


def _values(column: pa.Array) -> list:
    array = column.cast(pa.int32()) if pa.types.is_date32(column.type) else column
    return array.to_pylist() if array.null_count else array.to_numpy(False).tolist()


def sweep_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    decide: Callable[[list], Iterable[int | None]],
    name: str,
) -> DataFrame:
    """Apply ``decide`` to each group and add its per-row results as the bigint column ``name``.

    ``decide`` receives the group's rows in order, as named tuples with dates as epoch days.
    Groups share Arrow batches because most are so small that the per-group overhead of
    ``applyInPandas`` would dominate.
    """
    columns = rows.columns
    get_key = itemgetter(*map(columns.index, keys))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        input_batches, output_batches = tee(batches)
        records = chain.from_iterable(
            map(record_type, *map(_values, batch.columns)) for batch in input_batches
        )
        decisions = chain.from_iterable(
            decide(list(group)) for _, group in groupby(records, get_key)
        )
        for batch in output_batches:
            yield batch.append_column(
                name, pa.array(islice(decisions, len(batch)), pa.int64())
            )

    schema = StructType([*rows.schema, StructField(name, LongType())])
    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def compress_stay_ranges(stays: Sequence[tuple[int, int]]) -> list[range]:
    """Apply coordinate compression to ``stays``, preserving exactly which ones overlap.

    Each index represents a run of nights in which no stay of the group starts or ends, so the
    ranges are short regardless of stay length.
    """
    day_to_index = {
        day: i for i, day in enumerate(sorted(set(chain.from_iterable(stays))))
    }
    return [range(day_to_index[start], day_to_index[end]) for start, end in stays]


def split_earliest(
    rows: DataFrame, keys: list[str], order: list[str], batch_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into the current batch and the rows deferred to a later pass, if any.

    A large group is split after ``batch_size`` rows, give or take about 10%. To find the cutoff
    without sorting the whole group, rows are sampled by hash and only the sample is numbered.
    """
    sample_interval = max(batch_size // _SAMPLES_PER_PORTION, 1)
    cutoffs_df = (
        rows.where(pmod(xxhash64(*order), sample_interval) == 0)
        .withColumn("_mark", row_number().over(Window.partitionBy(keys).orderBy(order)))
        .where(col("_mark") == batch_size // sample_interval + 1)
        .select(*keys, struct(order).alias("_cut"))
    )
    if cutoffs_df.isEmpty():
        return rows, None
    is_deferred = coalesce(struct(order) >= col("_cut"), lit(False))
    joined_df = splittable_join(rows, cutoffs_df, keys, "left")
    return joined_df.where(~is_deferred).drop("_cut"), joined_df.where(
        is_deferred
    ).drop("_cut")
