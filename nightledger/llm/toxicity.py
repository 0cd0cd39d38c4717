"""Score texts for toxicity with a subsequence-kernel support vector machine (SVM).

Labels apply to sentences or whole documents, but only a few of their words are toxic, so training
uses multiple-instance learning (Andrews et al., 2002). The top-ranked candidate words of each
toxic text are selected as positive instances (*witnesses*). Words from clean texts are the
negatives, and Spark scans all of them to mine hard negatives. A text's score is a logistic
function of its highest word margins.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from nightledger.llm.batches import (
    ArrayFunction,
    Batches,
    WordCache,
    lengths_to_offsets,
    alphanumeric_mask,
    map_column,
    is_run_start,
    index_in_run,
    from_utf8_buffers,
    rebatch_by_text_size,
    to_utf8_buffers,
)
from nightledger.llm.labelled import sample_per_label, collect_features, sigmoid
from nightledger.llm.subsequence_kernel import MAX_WORD_LENGTH, WordSvm, train_word_svm
from nightledger.sources.scratch import scratch_space

THRESHOLD = 0.7

_WITNESSES_PER_TEXT = 2
# A candidate toxic word must be at least this many times as frequent in toxic texts as clean ones.
_SUSPECT_RATIO = 8
# Maximum number of words collected per training step (candidates, common words or hard negatives).
_WORDS_PER_MINING_STEP = 3000
_MINING_STEPS = 2
_OBFUSCATION_COUNT = 6
_COST = 8.0


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` and return the lowercase words with the text index of each.

    Fragments separated by punctuation, as in "id-i.ot", and spaced-out letters are also emitted
    as a single merged word.
    """
    data, text_offsets = to_utf8_buffers(pc.utf8_lower(texts))
    data = np.insert(data, text_offsets[1:], ord("\n"))
    is_alnum = alphanumeric_mask(data)
    boundaries = np.flatnonzero(np.diff(is_alnum, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    words_per_text = np.diff(
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    )
    text_ids = np.repeat(np.arange(len(texts)), words_per_text)
    word_bytes = data[is_alnum]
    word_offsets = lengths_to_offsets(ends - starts)

    is_single = ends - starts == 1
    is_near = starts[1:] - ends[:-1] <= 3
    is_punct_gap = (data[ends[:-1]] > ord(" ")) & (data[starts[1:] - 1] > ord(" "))
    is_group_start = np.append(is_run_start(text_ids), True)
    is_group_start[1:-1] |= ~(is_near & (is_punct_gap | is_single[1:] & is_single[:-1]))
    group_starts = np.flatnonzero(is_group_start)
    merged_groups = np.flatnonzero(np.diff(group_starts) > 1)
    merged_words = from_utf8_buffers(word_bytes, word_offsets[group_starts]).take(
        merged_groups
    )
    words = pa.concat_arrays(
        [from_utf8_buffers(word_bytes, word_offsets), merged_words]
    )
    return words, np.concatenate([text_ids, text_ids[group_starts[merged_groups]]])


def _make_feature_extractor(svm: WordSvm) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes the calibration features for each text.

    The features are the top two margins, the log-scaled sum of positive margins, the log-scaled
    word count and an intercept term.
    """
    cached_margins = WordCache(svm.margin_function())

    def extract_features(texts: pa.Array) -> np.ndarray:
        words, text_ids = _words(texts)
        margins = np.minimum(cached_margins(words).to_numpy(), 1)
        ranked = np.flatnonzero(margins > -0.5)
        ranked = ranked[np.lexsort((-margins[ranked], text_ids[ranked]))]
        ranks = index_in_run(text_ids[ranked])
        top_indices = ranked[ranks < 2]
        top_margins = np.full((len(texts), 2), -0.5)
        top_margins[text_ids[top_indices], ranks[ranks < 2]] = margins[top_indices]
        margin_sum = np.bincount(
            text_ids[ranked], np.maximum(margins[ranked], 0), len(texts)
        )
        log_length = np.log1p(np.bincount(text_ids, minlength=len(texts)) / 100)
        return np.column_stack(
            [top_margins, np.log1p(margin_sum), log_length, np.ones(len(texts))]
        )

    return extract_features


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and its calibration coefficients, fitted by :func:`train_toxicity`."""

    machine: WordSvm
    calibration: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` as a whole is toxic. Null is treated as empty."""

        def make_scorer() -> ArrayFunction:
            extract_features = _make_feature_extractor(self.machine)
            return lambda texts: pa.array(
                sigmoid(extract_features(texts) @ self.calibration)
            )

        return map_column(text, make_scorer, "double")


def _distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | values)
    return np.divmod(pairs[is_run_start(pairs)], 1 << 32)


def _count_words(sample: DataFrame) -> DataFrame:
    """Return each word's document frequency per label as ``word, toxic, clean``."""

    def count_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words, text_ids = _words(batch["text"])
            encoded = words.dictionary_encode()
            pair_text_ids, pair_word_ids = _distinct_pairs(
                text_ids, encoded.indices.to_numpy()
            )
            is_toxic = batch["label"].to_numpy()[pair_text_ids] == 1
            toxic_counts, clean_counts = (
                np.bincount(pair_word_ids[mask], minlength=len(encoded.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            vocab = encoded.dictionary.cast(pa.string())
            yield pa.record_batch(
                {"word": vocab, "toxic": toxic_counts, "clean": clean_counts}
            )

    counts = sample.mapInArrow(count_batches, "word string, toxic long, clean long")
    return counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_witnesses(sample: DataFrame, candidates: list[str]) -> dict[str, int]:
    """Count the toxic texts in which each word is a top-ranked candidate, highest count first."""

    def find_witnesses(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            words, text_ids = _words(batch["text"])
            ranks = (
                pc.index_in(words, pa.array(candidates, words.type))
                .fill_null(-1)
                .to_numpy()
            )
            pair_text_ids, pair_ranks = _distinct_pairs(
                text_ids[ranks >= 0], ranks[ranks >= 0]
            )
            yield pa.record_batch(
                {"rank": pair_ranks[index_in_run(pair_text_ids) < _WITNESSES_PER_TEXT]}
            )

    counts = (
        sample.filter("label = 1")
        .mapInArrow(find_witnesses, "rank long")
        .groupBy("rank")
        .count()
    )
    sorted_counts = sorted(
        counts.collect(), key=lambda row: (-row["count"], row["rank"])
    )
    return {candidates[rank]: count for rank, count in sorted_counts}


def _collect_top_words(counts: DataFrame, priority: Column) -> list[str]:
    top_words = counts.orderBy(priority.desc(), "word").limit(_WORDS_PER_MINING_STEP)
    return [row.word for row in top_words.collect()]


def _generate_obfuscations(word: str) -> Iterator[str]:
    """Yield variants of ``word`` with a letter repeated or one or two digits inserted."""
    rng = random.Random(word)
    for i in range(_OBFUSCATION_COUNT):
        pos = 1 + i * (len(word) - 1) // _OBFUSCATION_COUNT
        yield word[:pos] + rng.choice(word[pos - 1] + "0123") * (1 + i % 2) + word[pos:]


def _fit_svm(
    witness_counts: dict[str, int], negatives: list[str], landmarks: int
) -> WordSvm:
    # Rarely selected witnesses may be noise, so they get a lower misclassification cost.
    costs = {word: _COST * min(count / 4, 4) for word, count in witness_counts.items()}
    variant_costs = {
        variant: costs[word] / _OBFUSCATION_COUNT
        for word in costs
        for variant in _generate_obfuscations(word)
    }
    positives = {**variant_costs, **costs}
    landmark_words = [*list(witness_counts)[: landmarks // 2], *negatives][:landmarks]
    return train_word_svm(
        [*positives, *negatives],
        [1] * len(positives) + [-1] * len(negatives),
        [*positives.values(), *[_COST] * len(negatives)],
        landmark_words,
    )


def _train_svm_with_mining(
    sample: DataFrame, counts: DataFrame, landmarks: int
) -> WordSvm:
    label_counts = dict(sample.groupBy("label").count().collect())
    toxic_freq = col("toxic") / max(label_counts.get(1, 0), 1)
    ratio = (
        toxic_freq * (label_counts.get(0, 0) + _SUSPECT_RATIO) / (col("clean") + 0.25)
    )
    is_candidate = (col("toxic") > 1) & (ratio >= _SUSPECT_RATIO)
    counts = counts.filter(length("word") <= MAX_WORD_LENGTH)
    toxic_odds = col("toxic") / (col("clean") + 1)
    witness_counts = _count_witnesses(
        sample, _collect_top_words(counts.filter(is_candidate), toxic_odds)
    )
    if not witness_counts:
        return WordSvm.rejecting_all()

    negative_pool = counts.filter(~is_candidate & (col("clean") > 0))
    negatives = _collect_top_words(negative_pool, col("clean"))
    svm = _fit_svm(witness_counts, negatives, landmarks)
    for _ in range(_MINING_STEPS):
        margin = map_column(col("word"), svm.margin_function, "float")
        hard_negatives = _collect_top_words(
            negative_pool.withColumn("margin", margin), col("margin")
        )
        # The first negatives become landmarks, so interleave the new and existing ones.
        negatives = list(
            dict.fromkeys(chain(*zip(hard_negatives, negatives), negatives))
        )
        svm = _fit_svm(witness_counts, negatives, landmarks)
    return svm


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method.

    A small L2 penalty keeps the coefficients finite on separable data.
    """
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - labels)) + penalty @ coefficients
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def train_toxicity(
    labelled: DataFrame, rows_per_label: int = 10_000, landmarks: int = 768
) -> ToxicityModel:
    """Train a model on sentences or longer texts with a ``label`` of 1 (toxic) or 0 (clean).

    At most ``rows_per_label`` distinct texts are used per label. Unlabelled rows are ignored,
    texts are deduplicated, and null texts are treated as empty. If there are no training rows,
    the model scores every text 0.5.
    """
    with scratch_space(labelled.sparkSession) as scratch:
        sample = scratch.stage(sample_per_label(labelled, rows_per_label))
        svm = _train_svm_with_mining(
            sample, scratch.stage(_count_words(sample)), landmarks
        )
        calibration_data = collect_features(
            sample, lambda: _make_feature_extractor(svm)
        )
    return ToxicityModel(svm, _fit_logistic(*calibration_data))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows with a toxicity score below ``threshold``, keeping all columns."""
    return docs.filter(model.score(col("text")) < threshold)
