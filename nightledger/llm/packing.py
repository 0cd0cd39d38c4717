"""Pack documents into training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired first,
each with the longest piece that still fits. The shorter pieces are then assigned, longest first, to
the sequence with the least remaining capacity that can hold them.

Pieces of equal length are interchangeable. The packing is therefore planned for the whole corpus
from the length histogram, whose size depends only on the capacity. Each piece then looks up its
placement by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from nightledger.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    select_id_and_text,
    span_indices,
    rebatch_by_text_size,
)
from nightledger.llm.tokenizer import END_ID, DocumentEncoder, read_vocabulary
from nightledger.operators.joins import broadcast_if_small
from nightledger.operators.ordered import ordered_groups, position
from nightledger.sources.scratch import Scratch, new_scratch_path

CAPACITY = 2048


class Placement(NamedTuple):
    """A rank range of equal-length pieces, assigned ``per_sequence`` to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _PackingPlan:
    """Plans ranges of sequences with the same layout. Each length adds at most three ranges."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = dict(counts)
        self._capacity = capacity
        self._sequences = 0
        self._gaps: list[tuple[int, int, int]] = (
            []
        )  # sorted (free space, first sequence, count)

    def _open(self, num_sequences: int) -> int:
        self._sequences += num_sequences
        return self._sequences - num_sequences

    def _put(
        self,
        length: int,
        first_id: int,
        num_sequences: int,
        free_space: int,
        per_sequence: int = 1,
    ) -> int:
        rank = self._counts[length] - self._left[length]
        offset = self._capacity - free_space
        self.placements.append(
            Placement(
                length,
                rank,
                num_sequences * per_sequence,
                per_sequence,
                first_id,
                offset,
            )
        )
        self._left[length] -= num_sequences * per_sequence
        return free_space - length * per_sequence

    def match_large(self) -> None:
        large_lengths = sorted(
            length for length in self._left if 3 * length > self._capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            candidates = (
                large_lengths if self._left[longest] > 1 else large_lengths[:-1]
            )
            num_fitting = bisect_right(candidates, self._capacity - longest)
            pair = [longest, candidates[num_fitting - 1]] if num_fitting else [longest]
            num_sequences = min(
                self._left[length] // pair.count(length) for length in pair
            )
            first_id = self._open(num_sequences)
            free_space = self._capacity
            for length in pair:
                free_space = self._put(length, first_id, num_sequences, free_space)
                if not self._left[length]:
                    large_lengths.pop(bisect_left(large_lengths, length))
            insort(self._gaps, (free_space, first_id, num_sequences))

    def fit_rest(self) -> None:
        for length in sorted(self._left, reverse=True):
            while remaining := self._left[length]:
                best_fit_idx = bisect_left(self._gaps, (length,))
                if best_fit_idx == len(self._gaps):
                    num_needed = -(-remaining // (self._capacity // length))
                    self._gaps.append(
                        (self._capacity, self._open(num_needed), num_needed)
                    )
                free_space, first_id, num_sequences = self._gaps.pop(best_fit_idx)
                per_sequence = min(free_space // length, remaining)
                num_used = min(num_sequences, remaining // per_sequence)
                insort(
                    self._gaps,
                    (
                        self._put(length, first_id, num_used, free_space, per_sequence),
                        first_id,
                        num_used,
                    ),
                )
                if num_used < num_sequences:
                    insort(
                        self._gaps,
                        (free_space, first_id + num_used, num_sequences - num_used),
                    )


def plan_placements(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a mapping of piece length to piece count."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan = _PackingPlan(counts, capacity)
    plan.match_large()
    plan.fit_rest()
    return plan.placements


def split_into_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only documents over the capacity are split, with
    the remainder in the first piece. ``ids`` holds little-endian unsigned 32-bit integers. Null or
    empty text yields only the end id. Every row is treated as a document, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        encode = DocumentEncoder(vocabulary, end_id)
        for batch in rebatch_by_text_size(batches):
            ids, offsets = encode(batch["text"])
            sizes = np.diff(offsets)
            piece_counts = -(-sizes // capacity)
            doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_idx = span_indices(0, piece_counts)
            end = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are placed in id
    order. Other columns are preserved, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    staged = Scratch(spark, new_scratch_path(spark, "pieces")).stage(
        pieces.select(
            monotonically_increasing_id().alias("key"), struct("*").alias("row")
        )
    )
    lengths = staged.select(
        "key",
        "row.length",
        "row.piece",
        coalesce("row.doc_id", lit(-1)).alias("doc_id"),
    )
    plan = plan_placements(dict(lengths.groupBy("length").count().collect()), capacity)
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = spark.createDataFrame(pa.table(list(columns), names=Placement._fields))

    ranked = ordered_groups(lengths, "length", ["doc_id", "piece", "key"]).measure(
        rank=position()
    )
    relative_rank = col("rank") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("per_sequence")
    )
    offset = col("first_offset") + relative_rank % col("per_sequence") * col("length")
    assignments = (
        ranked.rows.join(broadcast_if_small(placements, 64), "length")
        .filter(relative_rank.between(0, col("pieces") - 1))
        .select("key", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    return staged.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences: ``sequence_id, doc_ids, offsets, ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
