"""Tests for the toxicity and quality classifiers: brute-force component checks and held-out accuracy."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import subsequence_kernel as kernel
from nightledger.llm.labelled import HoldOut, sample_per_label, select_training_texts
from nightledger.llm.quality import fit_temperature, learn_word_vectors, train_quality
from nightledger.llm.queries import quality_scores, toxicity_scores
from nightledger.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_df,
    generate_text,
    score_texts,
)
from tests.support import read_records, collect_sorted

# Used to build synthetic toxic examples for the tests.
INSULTS = ["idiot", "moron", "pathetic", "worthless"]


def _feature_vector(word):
    padded = f"\0{word}\0"
    weights = []
    features = Counter()
    for order in kernel.ORDERS:
        for indices in combinations(range(len(padded)), order):
            if (skipped := indices[-1] - indices[0] + 1 - order) <= kernel.MAX_SKIPPED:
                weights.append(kernel.DECAY**skipped)
                features["".join(padded[i] for i in indices)] += weights[-1]
    return {key: value / math.hypot(*weights) for key, value in features.items()}


def test_kernel_matches_brute_force_subsequence_enumeration():
    words = ["idiot", "idxiot", "patriot", "a", "banana", "größe", "数据"]
    vectors = list(map(_feature_vector, words))
    expected = np.array(
        [[sum(a[k] * b.get(k, 0) for k in a) for b in vectors] for a in vectors]
    )
    landmarks = kernel.Landmarks(words)
    assert landmarks.kernel(words) == pytest.approx(expected, abs=1e-5)
    coefficients = np.linspace(-1, 1, len(words))
    margin_fn = kernel.WordSvm(*landmarks.folded(coefficients), 0.5).margin_function()
    expected_margins = expected @ coefficients + 0.5
    assert margin_fn(pa.array(words)).to_numpy() == pytest.approx(
        expected_margins, abs=1e-5
    )


def test_training_peak_memory_is_below_two_feature_matrices():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdehinorst", k=8)) for _ in range(10_000)]
    labels = [1 if "sh" in word else -1 for word in words]
    tracemalloc.start()
    try:
        kernel.train_word_svm(words, labels, [1.0] * len(words), words[:768])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * len(words) * 768 * np.float32().nbytes


def test_sample_is_bounded_and_weighted(spark):
    rows = (
        [(f"text {n}", 0) for n in range(50)]
        + [("same", 1)] * 9
        + [(None, 1), ("x", None)]
    )
    sample_df = sample_per_label(make_labelled_df(spark, rows), rows_per_label=10)
    assert collect_sorted(sample_df.groupBy("label", "weight").count()) == [
        (0, 5.0, 10),
        (1, 1.0, 2),
    ]


def test_training_excludes_held_out_labels(spark):
    docs = make_documents_df(spark, [(n, str(n)) for n in range(8)])
    labels_df = spark.range(8).selectExpr("id as doc_id", "nullif(1, int(id)) as toxic")
    training_df = select_training_texts(docs, labels_df, "toxic", HoldOut(3, 1))
    assert collect_sorted(training_df) == [(text, 1) for text in "07"]


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(7)
    rows = [(generate_text(rng, rng.randrange(3, 300)), 0) for _ in range(300)]
    rows += [
        (f"the patriot said that more work is worthwhile {n}", 0) for n in range(9)
    ]
    for insult in INSULTS * 30:
        rows.append(
            (
                f"{generate_text(rng, rng.randrange(300))} {insult} {generate_text(rng, 3)}",
                1,
            )
        )
    return train_toxicity(
        make_labelled_df(spark, [*rows, (None, 0), ("idiot", None)]), landmarks=128
    )


def test_detects_obfuscated_insults(spark, toxicity):
    rng = random.Random(8)
    spellings = ["IDIOT!", "i d i o t", "i.d.i.o.t", "mo-ron"]
    spellings += ["moroon", "patxhetic", "worth_le55ss"]
    texts = [
        f"{generate_text(rng, 8)} {spelling} {generate_text(rng, 8)}"
        for spelling in spellings
    ]
    assert (
        min(
            score_texts(
                spark, toxicity, [*texts, f"{generate_text(rng, 50_000)} idiot moron"]
            )
        )
        > 0.7
    )


def test_drop_toxic_keeps_clean_and_edge_case_texts(spark, toxicity):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "a worthwhile patriot",
        generate_text(random.Random(9), 50_000),
    ]
    docs = make_documents_df(
        spark, [*enumerate(clean_texts), (None, "fine"), (0, "moron"), (0, "moron")]
    )
    filtered_df = drop_toxic(docs, toxicity)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == [
        *enumerate(clean_texts),
        (None, "fine"),
    ]


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        "a stone falls",
        *EDGE_CASE_TEXTS,
    ]
    vectors = learn_word_vectors(make_documents_df(spark, enumerate(texts)))
    cat, dog, stone = vectors.pool(pa.array(["cat", "dog", "stone"]))[:, :64]
    assert cat @ dog == pytest.approx(1, abs=1e-5) and abs(cat @ stone) < 0.5
    short_embedding, long_embedding = vectors.pool(
        pa.array(["cat stone " * 500, "cat stone " * 30_000])
    )
    assert long_embedding == pytest.approx(short_embedding, abs=1e-2)


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(10)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(len(labels))) == pytest.approx(
        3, rel=0.06
    )


def test_quality_model_predicts_labels_and_scores_edge_cases(spark):
    rng = random.Random(11)
    # The synthetic low-quality examples are tag lists or a single repeated word.
    rows = [(generate_text(rng, 60), 1) for _ in range(200)]
    rows += [(generate_text(rng, 60).replace(" ", " | "), 0) for _ in range(50)]
    rows += [(f"{generate_text(rng, 1)} " * 60, 0) for _ in range(50)]
    rng.shuffle(rows)
    vectors = learn_word_vectors(
        make_documents_df(spark, enumerate(text for text, _ in rows))
    )
    model = train_quality(make_labelled_df(spark, rows[60:]), vectors)
    scores = score_texts(
        spark, model, [*(text for text, _ in rows[:60]), *EDGE_CASE_TEXTS]
    )
    assert [round(score) for score in scores[:60]] == [label for _, label in rows[:60]]
    assert scores[60] == pytest.approx(scores[61]) and all(
        0 <= score <= 1 for score in scores
    )


def test_models_trained_on_empty_input_return_neutral_scores(spark):
    vectors = learn_word_vectors(make_documents_df(spark, []))
    for model in train_toxicity(make_labelled_df(spark, [])), train_quality(
        make_labelled_df(spark, []), vectors
    ):
        assert score_texts(spark, model, ["some text", None]) == [0.5, 0.5]
        assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy_on_the_sample_corpus(
    spark, large_sample_tables, query, label
):
    scored_df = query(spark, large_sample_tables).filter("held_out")
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    confusion_matrix = Counter(
        (row[label], predictions[row["doc_id"]])
        for row in read_records(large_sample_tables, "labels")
        if row["doc_id"] in predictions
    )
    for value in (0, 1):
        assert (
            confusion_matrix[value, value]
            / (confusion_matrix[value, 0] + confusion_matrix[value, 1])
            > 0.9
        )
