"""Exact Jaccard self-join on word shingles, using PartEnum signatures to filter candidates.

1. Deduplicate documents by shingle set, keeping the lowest id as the representative.
2. Compute signatures for the representatives and drop those that occur only once.
3. Assign sets with at least a *quorum* of shared signatures to *blocks* of bounded size,
   co-locating candidate pairs where possible. Two blocks that share a quorum form a *tile*.
4. Compute exact intersections in one task per tile. Each task returns per-set link counts and a
   spanning forest, so a cluster of near-duplicates never expands to one row per pair.
5. Merge the forests into connected components, and assign exact duplicates to their
   representative's component.

Counting links requires every tile, and the tile count is quadratic in the size of a near-duplicate
cluster. When only components are needed, the blocks of a large cluster are first compared in a
ring, each with the next. Connected sets that span more than one block form a *family*, whose
internal tiles cannot change the components and are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from nightledger.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    select_id_and_text,
    is_run_start,
    chunk_by_size,
    span_indices,
    rebatch_by_text_size,
)
from nightledger.llm.partenum import PartEnum, shingle_sets
from nightledger.operators.components import connected_components
from nightledger.operators.joins import broadcast_if_small, splittable_join
from nightledger.sources.scratch import Scratch, materialize, scratch_space

_SIGNATURES_PER_BUCKET = 100_000
# Each set counts as at least this many shingles, which also caps the number of sets per block.
_MIN_SET_WEIGHT = 1024
# Shingles shared by more than this many pairs in a tile are counted by matrix multiplication.
_DENSE_PAIRS = 1024
_DENSE_COLUMNS = 2048


def _build_shingle_sets(
    texts: DataFrame, width: int, scheme: PartEnum, with_shingles: bool
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, quorum`` per text, optionally with its ``shingles``."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            columns = {
                "doc_id": batch["doc_id"],
                "digest": digests,
                "n_shingles": sizes,
            }
            columns["quorum"] = scheme.quorum(sizes)
            if with_shingles:
                columns["shingles"] = to_binary_array(
                    np.concatenate(sets), lengths_to_offsets(sizes)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, digest binary, n_shingles long, quorum long"
    return texts.mapInArrow(
        shingle_batches, f"{schema}, shingles binary" if with_shingles else schema
    )


def _deduplicate_sets(
    texts: DataFrame, width: int, scheme: PartEnum, scratch: Scratch
) -> DataFrame:
    """Return each document with its set's representative (``set_id``) and count (``copies``)."""
    docs = scratch.stage(
        _build_shingle_sets(texts, width, scheme, with_shingles=False)
        .groupBy("doc_id", "digest", "n_shingles", "quorum")
        .agg(count("*").alias("n_rows"))
    )
    sets = (
        docs.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
    )
    defaults = {
        "set_id": coalesce("set_id", "doc_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return scratch.stage(
        splittable_join(docs, sets, ["digest"], "left").withColumns(defaults)
    )


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted values that occur more than once."""
    equals_previous = ~is_run_start(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum, buckets: int
) -> DataFrame:
    """Return ``signature, doc_id`` for signatures that occur in more than one text.

    Signatures are packed by bucket for the shuffle. Each batch sends only one entry per signature
    to its hash bucket; duplicates within the batch are already known to be shared and go to a
    batch-specific bucket.
    """

    def pack_signatures(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            signatures, row_indices = scheme.signatures(
                shingle_sets(batch["text"], width)
            )
            order = np.argsort(signatures)
            signatures = signatures[order]
            ids = batch["doc_id"].to_numpy()[row_indices[order]]
            is_first = is_run_start(signatures)
            is_shared = _duplicate_mask(signatures)
            hash_buckets = (
                (signatures[is_first] >> 32) * np.uint64(buckets) >> 32
            ).view(np.int64)
            batch_buckets = np.full(
                is_shared.sum(), -1 - (xxhash.xxh3_64_intdigest(ids) >> 1)
            )
            bucket_ids = np.concatenate([hash_buckets, batch_buckets])
            offsets = np.append(
                np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids)
            )
            entries = np.concatenate(
                [np.flatnonzero(is_first), np.flatnonzero(is_shared)]
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[offsets[:-1]],
                    "signature": to_binary_array(signatures[entries], offsets),
                    "doc_id": to_binary_array(ids[entries], offsets),
                }
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        signatures, ids = (
            np.frombuffer(b"".join(bucket[name].to_numpy()), np.int64)
            for name in ("signature", "doc_id")
        )
        order = np.argsort(signatures)
        shared_indices = order[_duplicate_mask(signatures[order])]
        return pa.table(
            {"signature": signatures[shared_indices], "doc_id": ids[shared_indices]}
        )

    packed = texts.mapInArrow(
        pack_signatures, "bucket long, signature binary, doc_id binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        filter_shared, "signature long, doc_id long"
    )


def _find_candidates(shared_signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Return sets that meet their quorum, with the lowest id sharing a signature as ``anchor``."""
    anchors = shared_signatures.groupBy("signature").agg(
        F.min("doc_id").alias("anchor")
    )
    return materialize(
        splittable_join(shared_signatures, anchors, ["signature"])
        .groupBy("doc_id")
        .agg(F.min("anchor").alias("anchor"), count("*").alias("shared"))
        .join(sets, "doc_id")
        .filter(col("shared") >= col("quorum"))
        .withColumn("family", lit(None).cast("long"))
    )


def _required_block_count(block_shingles: int) -> Column:
    return ceil(F.sum(greatest("n_shingles", lit(_MIN_SET_WEIGHT))) / block_shingles)


def _assign_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each family, and each anchor's remaining sets, into a ring of blocks.

    ``block`` is the set's block id and ``next`` is the id of the following block in the ring.
    """
    fallback_anchor = when(col("family").isNull(), col("anchor"))
    with_ring = candidates.withColumn(
        "ring", xxhash64(fallback_anchor.isNull(), fallback_anchor, "family")
    )
    block_counts = with_ring.groupBy("ring").agg(
        _required_block_count(block_shingles).alias("splits")
    )
    position = pmod(xxhash64("doc_id"), "splits")
    return splittable_join(with_ring, block_counts, ["ring"]).select(
        "doc_id",
        "digest",
        "copies",
        "quorum",
        "family",
        xxhash64("ring", position).alias("block"),
        xxhash64("ring", pmod(position + 1, "splits")).alias("next"),
    )


def _symmetrise_tiles(tiles: DataFrame) -> DataFrame:
    swapped = struct(col("other").alias("block"), col("block").alias("other"))
    return tiles.select(inline(array(struct("block", "other"), swapped))).distinct()


def _build_tiles(
    shared_signatures: DataFrame, blocks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``block, other`` pairs that share a quorum of signatures.

    Self-pairs are included, but all pairs within a family are excluded.
    """
    block_lookup = broadcast_if_small(
        blocks.select("doc_id", "family", "block", "quorum"), 32
    )
    left = scratch.stage(
        shared_signatures.join(block_lookup, "doc_id")
        .groupBy("signature", "family", "block")
        .agg(F.min("quorum").alias("quorum"))
    )
    right = left.toDF("signature", "other_family", "other", "other_quorum")
    # Join blocks to other families first, so pairs within a family are never generated.
    families = right.select("signature", "other_family").distinct()
    is_later_family = col("family") < col("other_family")
    cross_family = splittable_join(left, families, ["signature"], also=is_later_family)
    return (
        splittable_join(left.filter(col("family").isNull()), right, ["signature"])
        .unionByName(
            splittable_join(cross_family, right, ["signature", "other_family"])
        )
        .groupBy("block", "other")
        .agg(
            (count("*") >= F.min(greatest("quorum", "other_quorum"))).alias(
                "is_quorate"
            )
        )
        .filter("is_quorate")
        .select("block", "other")
    )


def _build_postings(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's shingles in sorted order, with the row index of each."""
    shingles = np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64)
    order = np.argsort(shingles)
    return (
        shingles[order],
        np.repeat(np.arange(len(block)), block["n_shingles"].to_numpy())[order],
    )


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    (left_shingles, left_rows), (right_shingles, right_rows) = _build_postings(
        left
    ), _build_postings(right)
    match_starts = np.searchsorted(right_shingles, left_shingles)
    match_counts = (
        np.searchsorted(right_shingles, left_shingles, "right") - match_starts
    )
    shingle_ids = np.cumsum(is_run_start(left_shingles)) - 1
    is_dense = np.bincount(shingle_ids)[shingle_ids] * match_counts > _DENSE_PAIRS
    match_counts[is_dense] = 0

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk in chunk_by_size(match_counts, 2**20):
        flat_indices = np.repeat(left_rows[chunk] * len(right), match_counts[chunk])
        flat_indices += right_rows[
            span_indices(match_starts[chunk], match_counts[chunk])
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )

    def incidence(
        shingles: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        starts = np.searchsorted(shingles, columns)
        counts = np.searchsorted(shingles, columns, "right") - starts
        matrix = np.zeros((rows.max() + 1, len(columns)), np.float32)
        matrix[
            rows[span_indices(starts, counts)],
            np.repeat(np.arange(len(columns)), counts),
        ] = 1
        return matrix

    dense_shingles = left_shingles[is_dense & is_run_start(left_shingles)]
    for start in range(0, len(dense_shingles), _DENSE_COLUMNS):
        columns = dense_shingles[start : start + _DENSE_COLUMNS]
        product = (
            incidence(left_shingles, left_rows, columns)
            @ incidence(right_shingles, right_rows, columns).T
        )
        overlaps += product.astype(np.int64)
    return overlaps


def _min_connected_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest connected id for each row and column of a bipartite adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_ids = np.minimum(
            right_ids, np.where(adjacency, left_ids[:, None], sentinel).min(axis=0)
        )
        new_left_ids = np.minimum(
            left_ids, np.where(adjacency, right_ids, sentinel).min(axis=1)
        )
        if (new_left_ids == left_ids).all():
            return left_ids, right_ids
        left_ids = new_left_ids


def _verify(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Check exact similarity per tile and return ``set_id, root, links`` for each linked set."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        other = tile["other"].to_numpy()
        left = tile.filter(block <= other)
        right = tile.filter(block >= other)
        ids, sizes, copies = (
            (left[name].to_numpy(), right[name].to_numpy())
            for name in ("doc_id", "n_shingles", "copies")
        )
        overlaps = _intersection_sizes(left, right)
        union_sizes = np.add.outer(*sizes) - overlaps
        adjacency = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        roots = _min_connected_ids(adjacency, *ids)
        adjacency &= np.not_equal.outer(*ids)
        link_counts = adjacency @ copies[1], copies[0] @ adjacency
        n_sides = 1 if block[0] == other[0] else 2
        columns = [
            np.concatenate(column[:n_sides]) for column in (ids, roots, link_counts)
        ]
        return pa.table(columns, names=["set_id", "root", "links"]).filter(
            columns[-1] > 0
        )

    tile_key = struct(least("block", "other"), greatest("block", "other"))
    tiles = members.withColumn("tile", tile_key).groupBy("tile")
    return tiles.applyInArrow(verify_tile, "set_id long, root long, links long")


def _verify_tiles(
    texts: DataFrame, blocks: DataFrame, tiles: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Join the shingle sets in ``blocks`` to their ``tiles`` and verify each tile."""
    candidate_texts = texts.join(
        broadcast_if_small(blocks.select("doc_id")), "doc_id", "left_semi"
    )
    members = (
        _build_shingle_sets(candidate_texts, width, scheme, with_shingles=True)
        .dropDuplicates(["doc_id", "digest"])
        .join(
            blocks.select("doc_id", "digest", "copies", "block"), ["doc_id", "digest"]
        )
        .transform(
            splittable_join, broadcast_if_small(_symmetrise_tiles(tiles)), ["block"]
        )
    )
    return _verify(members, scheme.threshold)


def _assign_families(
    candidates: DataFrame,
    link: Callable[[DataFrame, DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Compare adjacent blocks in each ring and set ``family`` for multi-block components."""
    multi_block = materialize(
        _assign_blocks(candidates, block_shingles).filter("block != next")
    )
    if multi_block.isEmpty():
        return candidates
    ring = multi_block.select("block", col("next").alias("other")).distinct()
    adjacent_pairs = ring.join(
        ring.select(col("block").alias("other")), "other", "left_semi"
    )
    components = connected_components(
        link(multi_block, adjacent_pairs), "set_id", "root"
    )
    with_root = candidates.drop("family").join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    )
    with_root = with_root.withColumn("root", coalesce("root", "doc_id"))
    block_counts = with_root.groupBy("root").agg(
        _required_block_count(block_shingles).alias("splits")
    )
    families = block_counts.filter("splits > 1").select(
        "root", col("root").alias("family")
    )
    return materialize(
        splittable_join(with_root, families, ["root"], "left").drop("root")
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**19,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links, n_rows`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the lowest id in the connected component, and ``n_links``
    counts directly linked documents. There are no false negatives; shingles are compared by their
    64-bit hashes. Each task holds two blocks of about ``block_shingles`` shingles, regardless of
    the number of near-duplicates. With ``count_links=False``, ``n_links`` is omitted, the
    components are unchanged, and the cost of a cluster of mutual near-duplicates is linear rather
    than quadratic in its size.

    Texts that are null or have no words yield an empty set and no links. Rows with a null id are
    dropped. Rows with the same id and set are treated as one document and counted in ``n_rows``;
    different texts with the same id each get a row and share their links. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    scheme = PartEnum(Fraction(threshold).limit_denominator(10**6))
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    is_representative = col("doc_id") == col("set_id")

    with scratch_space(docs.sparkSession) as scratch:
        doc_sets = _deduplicate_sets(texts, shingle_words, scheme, scratch)
        sets = doc_sets.filter(is_representative)
        duplicates = (
            doc_sets.groupBy("doc_id")
            .agg(bool_or(is_representative).alias("own"))
            .filter("not own")
        )
        unique_texts = texts.join(
            broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        n_signatures = 3 * scheme.max_differences(
            sets.agg(F.sum("n_shingles")).first()[0] or 0
        )
        buckets = (n_signatures + 4 * sets.count()) // _SIGNATURES_PER_BUCKET + 1
        shared_signatures = scratch.stage(
            _find_shared_signatures(unique_texts, shingle_words, scheme, buckets)
        )

        def find_links(blocks: DataFrame, tiles: DataFrame) -> DataFrame:
            return scratch.stage(
                _verify_tiles(texts, blocks, tiles, shingle_words, scheme)
            )

        candidates = _find_candidates(shared_signatures, sets)
        if not count_links:
            candidates = _assign_families(candidates, find_links, block_shingles)
        blocks = scratch.stage(_assign_blocks(candidates, block_shingles))
        links = find_links(blocks, _build_tiles(shared_signatures, blocks, scratch))

        edges = links.select("set_id", "root").union(
            blocks.select("doc_id", "family").dropna()
        )
        components = connected_components(edges, "set_id", "root").toDF(
            "set_id", "component"
        )
        result = splittable_join(doc_sets, components, ["set_id"], "left")
        columns = [
            "doc_id",
            "n_shingles",
            coalesce("component", "set_id").alias("component_id"),
        ]
        if count_links:
            link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
            result = splittable_join(result, link_counts, ["set_id"], "left")
            columns.append(
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
            )
        return materialize(result.select(*columns, "n_rows"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null id or no words have no links, so they
    are kept.
    """
    components = jaccard_components(docs, shingle_words, threshold, count_links=False)
    doc_status = components.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        F.max("n_rows").alias("n_rows"),
    )
    duplicate_ids = broadcast_if_small(doc_status.filter("not stays or n_rows > 1"), 32)
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.filter("stays").isEmpty():
        duplicate_rows = rows.join(duplicate_ids.filter("stays"), "doc_id", "left_semi")
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select("row.*")
