"""Tests for minimax sharding against a dynamic programming search over all split points."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, length

from nightledger.llm.queries import document_shards
from nightledger.llm.sharding import minimax_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import sort_rows, read_records


def _min_shard_capacity(sizes, num_shards):
    prefix_sums = best = list(accumulate(sizes, initial=0))
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def _assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "groups, hot_rows, shards, fan_out",
    [(300, 0, 7, 2), (200, 300, 16, 4), (3, 0, 5, 256), (40, 0, 1, 256)],
)
def test_minimises_largest_shard_size(
    spark, many_partitions, groups, hot_rows, shards, fan_out
):
    rng = random.Random(groups)
    keys = [
        *range(groups),
        *rng.choices(range(groups), k=groups),
        *[groups // 2] * hot_rows,
    ]
    docs = make_documents_df(
        spark, [(key, "x" * rng.choice([1, 1, 30, 900])) for key in keys]
    )
    size, key = length("text"), col("doc_id")
    sharded_df = minimax_shards(docs, shards, size, key, col("text"), fan_out)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == sorted(keys)
    _assert_contiguous_slots(rows)
    group_sizes, shard_sizes = Counter(), Counter()
    for row in rows:
        group_sizes[row.doc_id] += len(row.text)
        shard_sizes[row.shard] += len(row.text)
    assert len({(row.doc_id, row.shard) for row in rows}) == groups
    assert set(shard_sizes) <= set(range(shards))
    assert max(shard_sizes.values()) == _min_shard_capacity(
        group_sizes.values(), shards
    )


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_identical_texts_are_assigned_to_the_same_shard(spark, sample_tables, corpus):
    input_rows = {
        "sample": [
            (doc["doc_id"], doc["text"])
            for doc in read_records(sample_tables, "documents")
        ],
        "odd": [
            *enumerate(EDGE_CASE_TEXTS),
            *enumerate(EDGE_CASE_TEXTS),
            (None, "one"),
            (None, None),
        ],
        "empty": [],
    }[corpus]
    rows = document_shards(
        spark, {"documents": make_documents_df(spark, input_rows)}
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in encoded
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row[1] for row in encoded}
    )
    _assert_contiguous_slots(rows)
