"""Tests for I-Match fingerprints against term sets computed in plain Python."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from nightledger.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_query_plan


def test_fingerprints_match_iff_lexicon_terms_match(spark):
    rng = random.Random(13)
    texts = [f"the {generate_text(rng, 40)}" for _ in range(80)]
    texts += [
        " ".join(reversed(texts[0].upper().split())),
        f"{texts[1]}, the hapax {texts[1]}!",
    ]
    term_sets = [
        set(text.lower().replace(",", "").replace("!", "").split()) for text in texts
    ]
    doc_frequencies = Counter(term for doc_terms in term_sets for term in doc_terms)
    idf = {
        term: math.log(len(texts) / count) for term, count in doc_frequencies.items()
    }
    expected_lexicon = {term: value for term, value in idf.items() if 1 <= value <= 4}

    docs = make_documents_df(spark, enumerate(texts))
    lexicon_df = build_lexicon(docs, (1, 4))
    assert dict(lexicon_df.collect()) == pytest.approx(expected_lexicon)
    result_df = fingerprint_documents(docs, lexicon_df)
    fingerprints = dict(result_df.collect())
    assert "Python" not in get_query_plan(result_df) and (
        fingerprints[80],
        fingerprints[81],
    ) == (fingerprints[0], fingerprints[1])
    for a, b in combinations(fingerprints, 2):
        assert (fingerprints[a] == fingerprints[b]) == (
            term_sets[a] & expected_lexicon.keys()
            == term_sets[b] & expected_lexicon.keys()
        )


def test_edited_texts_are_more_similar_than_unrelated_texts(spark):
    rng, rows = random.Random(14), []
    for group_id in range(60):
        size = rng.choice([40, 200, 2000])
        original, unrelated = (
            [f"w{rng.randrange(50_000)}" for _ in range(size)] for _ in range(2)
        )
        versions = (
            original,
            original[: size * 3 // 4] + unrelated[: size // 4],
            unrelated,
        )
        rows += [
            (3 * group_id + version_index, " ".join(words))
            for version_index, words in enumerate(versions)
        ]
    docs = make_documents_df(spark, rows)
    fingerprints_df = fingerprint_documents(docs, build_lexicon(docs))
    version_index = col("doc_id") % 3
    original, edited, unrelated = (
        F.max(when(version_index == n, col("fingerprint"))) for n in range(3)
    )
    grouped = fingerprints_df.groupBy(floor(col("doc_id") / 3))
    similarities = grouped.agg(
        *(
            fingerprint_similarity(original, version)
            for version in (original, edited, unrelated)
        )
    ).collect()
    assert all(
        self_score == 1 > edited_score > unrelated_score
        for _, self_score, edited_score, unrelated_score in similarities
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")]
    )
    rows = fingerprint_documents(docs, build_lexicon(docs)).collect()
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and fingerprints[None] == fingerprints[4]
    )
    empty_df = make_documents_df(spark, [])
    assert fingerprint_documents(empty_df, build_lexicon(empty_df)).isEmpty()
