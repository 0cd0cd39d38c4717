"""Tests for template-based decontamination, using hand-written synthetic benchmark questions."""

import random

import pytest

from nightledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from nightledger.llm.queries import benchmark_contamination
from nightledger.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_query_plan, read_records, collect_sorted

QUESTION = (
    "{0} walks {2} {4} to see {1}, then {1} walks {3} {4} further with {0} before {1} turns back. "
    "How many {4} did {0} walk in all?"
)
ITEMS = [
    (1, QUESTION.format("Alice", "Bob", "12", "three", "miles")),
    (2, "What is the boiling point of neon?"),
    (3, "2 3 5 7 11 13 17 19 23 29 31"),
    (4, "Why not?"),
    (5, None),
    (6, ""),
]
_rng = random.Random(5)
CONTAMINATED_TEXTS = [
    (1, ITEMS[0][1]),
    (1, QUESTION.format("Priya", "Ole", "1,250.5", "40", "km")),
    (1, ITEMS[0][1].upper().replace(" ", "!!\n")),
    (1, ITEMS[0][1].lower()),
    (1, ITEMS[0][1].title()),
    (1, f"{generate_text(_rng, 30_000)} {ITEMS[0][1][:80]} {generate_text(_rng, 20)}"),
    (
        2,
        f"{generate_text(_rng, 50)}. What is the boiling point of neon? {generate_text(_rng, 50)}",
    ),
    (3, "Continue: 2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31"),
]
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    # The same template, but no name or unit is used consistently.
    "Ann walks 1 km to see Ben, then Cy walks 2 miles further with Di before Ed turns back. "
    "How many yards did Flo walk in all?",
    "What is the boiling point of water?",
    "1 2 3 4 5 6 7 8 9 10 11 12",
    "Why not?",
    generate_text(_rng, 500),
]


@pytest.fixture
def benchmark(spark):
    return (
        make_documents_df(spark, ITEMS * 2)
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, enumerate([*(text for _, text in CONTAMINATED_TEXTS), *CLEAN_TEXTS])
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_finds_leaks_without_false_positives(
    docs, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    leaks = sorted(find_leaks(docs, benchmark).collect())
    assert [leak[:2] for leak in leaks] == [
        (doc_id, item_id) for doc_id, (item_id, _) in enumerate(CONTAMINATED_TEXTS)
    ]
    assert (leaks[0].coverage, leaks[0].changed_slots) == (1.0, [])
    changes = {
        "12": "1,250.5",
        "alice": "priya",
        "bob": "ole",
        "miles": "km",
        "three": "40",
    }
    assert (leaks[1].coverage, dict(leaks[1].changed_slots)) == (1.0, changes)


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, benchmark):
    leaked_text = CONTAMINATED_TEXTS[1][1]
    docs = make_documents_df(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "fine"),
            (None, leaked_text),
            (None, None),
        ],
    )
    filtered_df = drop_contaminated(docs, benchmark)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == [
        (1, "fine"),
        (None, None),
    ]
    clean = (False, 0, None, 0.0, False)
    contaminated = (True, 1, 1, 1.0, True)
    expected = [
        (1, *clean),
        (1, *contaminated),
        (1, *contaminated),
        (None, *clean),
        (None, *contaminated),
    ]
    assert collect_sorted(flag_contaminated(docs, benchmark)) == expected


def test_empty_tables(docs, benchmark):
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()


def test_window_matching_uses_broadcast_join_without_python_udfs(docs, benchmark):
    plan = get_query_plan(find_leaks(docs, benchmark))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "Python" not in plan
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    def normalise_text(row):
        return "".join(filter(str.isalnum, row["text"].casefold()))

    items = list(map(normalise_text, read_records(sample_tables, "benchmark")))
    texts = {
        doc["doc_id"]: normalise_text(doc)
        for doc in read_records(sample_tables, "documents")
    }
    flags_df = benchmark_contamination(spark, sample_tables).select(
        "doc_id", "contaminated"
    )
    assert dict(flags_df.collect()) == {
        doc_id: any(map(texts[doc_id].__contains__, items)) for doc_id in texts
    }
