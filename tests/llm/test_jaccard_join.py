"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from nightledger.llm import jaccard_join
from nightledger.llm.jaccard_join import drop_near_duplicates, jaccard_components
from nightledger.llm.partenum import PartEnum
from nightledger.llm.queries import near_duplicate_components
from nightledger.sources.scratch import scratch_space
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    generate_text,
)
from tests.support import sort_rows, read_records, collect_sorted


def _brute_force(rows, shingle_size, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1 if words else 0))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = dict.fromkeys(shingle_sets, 0)
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (n, len(shingle_sets[n]), min(components[n]), link_counts[n])
        for n in shingle_sets
    )


def _apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def _generate_near_duplicates():
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "ÄÖÜ",
        "äöü",
        "a a a a a a a",
        "a a a a a",
    ]
    for size in (6, 12, 20, 33, 66, 130, 260, 3000):
        base_text = generate_text(rng, size)
        texts += [
            _apply_random_edits(rng, base_text, rng.randrange(2 + size // 25))
            for _ in range(10)
        ]
    frequent_text = generate_text(rng, 120)
    texts += [frequent_text] * 40 + [
        _apply_random_edits(rng, frequent_text, rng.randrange(6)) for _ in range(150)
    ]
    chain_words = generate_text(rng, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    ids = rng.sample(range(-500, 2**40, 2**20), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_threshold_share_required_number_of_signatures(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(Fraction(percent, 100))
    for union_size in [*range(1, 300), 511, 512, 513, 600, 4000] * 3:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        num_right_only = rng.choice([0, num_differences // 2, num_differences])
        pair = [
            shingles[num_right_only:],
            shingles[: union_size - (num_differences - num_right_only)],
        ]
        signatures, set_indices = scheme.signatures(pair)
        shared = set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])
        assert len(shared) >= scheme.quorum(np.array(list(map(len, pair)))).max() > 0


def test_signature_collisions_are_rare_for_unrelated_sets():
    rng = np.random.default_rng(0)
    shingle_sets = [
        rng.integers(0, 2**64, size, np.uint64) for size in rng.integers(1, 600, 5000)
    ]
    signatures, _ = PartEnum(Fraction(4, 5)).signatures(shingle_sets)
    assert len(signatures) - len(np.unique(signatures)) < 10


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(5, 80, 2**19), (4, 85, 40_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, many_partitions, width, percent, block_shingles
):
    rows = _generate_near_duplicates()
    components_df = jaccard_components(
        make_documents_df(spark, rows), width, percent / 100, block_shingles
    )
    assert collect_sorted(components_df.drop("n_rows")) == _brute_force(
        rows, width, percent
    )


@pytest.mark.parametrize("percent, block_shingles", [(80, 2500), (90, 12_000)])
def test_components_without_link_counts_match_brute_force(
    spark, many_partitions, percent, block_shingles
):
    rows = _generate_near_duplicates()
    docs = make_documents_df(spark, rows)
    components_df = jaccard_components(
        docs, 5, percent / 100, block_shingles, count_links=False
    )
    assert collect_sorted(components_df.drop("n_rows")) == [
        row[:3] for row in _brute_force(rows, 5, percent)
    ]


def test_tiles_cover_all_block_pairs_except_within_a_family(spark):
    family_by_doc = {1: 7, 2: 7, 3: 8, 4: 8, 5: None, 6: None}
    blocks_df = spark.createDataFrame(
        list(family_by_doc.items()), "doc_id long, family long"
    )
    blocks_df = blocks_df.selectExpr("*", "doc_id AS block", "1 AS quorum")
    with scratch_space(spark) as scratch:
        tiles_df = jaccard_join._build_tiles(
            blocks_df.selectExpr("doc_id", "0 AS signature"), blocks_df, scratch
        )
        block_pairs = {tuple(sorted(tile)) for tile in tiles_df.collect()}
    assert block_pairs == {*combinations(family_by_doc, 2), (5, 5), (6, 6)} - {
        (1, 2),
        (3, 4),
    }


def test_near_duplicates_are_verified_twice_regardless_of_group_size(
    spark, monkeypatch
):
    verified_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(members, threshold):
        verified_counts.append(members.count())
        return original_verify(members, threshold)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    text = generate_text(random.Random(5), 100)
    docs = make_documents_df(spark, [(n, f"{text} {n}") for n in range(2000)])
    components_df = jaccard_components(docs, block_shingles=50_000, count_links=False)
    assert collect_sorted(components_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(verified_counts) == 2 * 2000


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_tables, "documents")
    ]
    assert collect_sorted(
        near_duplicate_components(spark, sample_tables)
    ) == _brute_force(rows, 4, 85)


def test_deduplication_keeps_one_document_per_component(spark):
    rng = random.Random(4)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    expected = [(1, text), (4, other_text), (5, None), (6, ""), (7, ""), (None, text)]
    docs = make_documents_df(
        spark, [*expected, (1, text), (2, text.upper()), (3, f"{text} more")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()
