"""Score text quality with random-indexing word vectors and a small calibrated neural network.

Random indexing (Kanerva et al., 2000) assigns every token a fixed, sparse *index vector* of random
signs. A token's *context vector* is the sum of its neighbours' index vectors over the whole corpus,
so tokens used in similar contexts get similar vectors. A document's context vectors are pooled into
features, and a two-layer network maps these to a logit. Temperature scaling fitted on held-out rows
(Guo et al., 2017) converts the logit to a calibrated probability.

Tokens are hashed into a fixed number of buckets, so the embedding table has the same size for any
corpus and no word is out of vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nightledger.llm.batches import (
    Batches,
    lengths_to_offsets,
    hash_words,
    alphanumeric_mask,
    map_column,
    is_run_start,
    mix64,
    from_utf8_buffers,
    rebatch_by_text_size,
    to_utf8_buffers,
)
from nightledger.llm.labelled import sample_per_label, collect_features, sigmoid
from nightledger.llm.tables import text_or_empty

THRESHOLD = 0.7

_NONZEROS_PER_INDEX = 2
# Number of chunks each task's partial table is split into for aggregation.
_SLABS = 256
_TOKENS_PER_BATCH = 2**14
# Maximum lag, in tokens, of the autocorrelation features that detect repetition.
_ECHO_SPAN = 2
_CALIBRATION_STRIDE = 5
_TRAINING_STEPS = 2000
_ROWS_PER_BATCH = 128


def _hash_tokens(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each word, symbol run and line break, plus per-text offsets."""
    data, offsets = to_utf8_buffers(texts)
    is_token_byte = (data > ord(" ")) | (data == ord("\n"))
    char_classes = is_token_byte.view(np.uint8) + alphanumeric_mask(data)
    is_boundary = np.append(is_run_start(char_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_classes[boundaries[:-1]] > 0
    tokens = from_utf8_buffers(
        data[is_token_byte], lengths_to_offsets(np.diff(boundaries)[is_token])
    )
    buckets = (hash_words(tokens) >> 32) * np.uint64(num_buckets) >> 32
    return buckets.view(np.int64), np.searchsorted(boundaries[:-1][is_token], offsets)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit-length context vector per bucket; unseen buckets are zero."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's vectors: mean, standard deviation, norm of the mean, autocorrelation."""
        buckets, offsets = _hash_tokens(texts, len(self.table))
        sums = np.zeros((2, len(texts), self.table.shape[1]))
        lag_products = np.zeros((len(texts), _ECHO_SPAN))
        ones = np.ones(_TOKENS_PER_BATCH, np.float32)
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            for batch_start in range(start, end, _TOKENS_PER_BATCH):
                vectors = self.table.take(
                    buckets[batch_start:end][: _TOKENS_PER_BATCH + _ECHO_SPAN], 0
                )
                for lag in range(1, _ECHO_SPAN + 1):
                    lag_products[text_idx, lag - 1] += np.vdot(
                        vectors[lag:], vectors[:-lag]
                    )
                batch = vectors[:_TOKENS_PER_BATCH]
                sums[0, text_idx] += ones[: len(batch)] @ batch
                sums[1, text_idx] += ones[: len(batch)] @ np.square(batch, out=batch)
        counts = np.maximum(np.diff(offsets), 1)[:, None]
        mean, mean_square = sums / counts
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        return np.column_stack(
            [mean, std, np.linalg.norm(mean, axis=1), lag_products / counts]
        )


def _index_vectors(num_buckets: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero indices and signs of each bucket's left and right index vectors."""
    bits = mix64(
        np.arange(1, 2 * _NONZEROS_PER_INDEX * num_buckets + 1, dtype=np.uint64)
    )
    bits = (bits >> 1).view(np.int64).reshape(2, _NONZEROS_PER_INDEX, num_buckets)
    return (bits >> 1) % dimensions, (bits & 1) * 2 - 1


def learn_word_vectors(
    docs: DataFrame, num_buckets: int = 2**15, dimensions: int = 64
) -> WordVectors:
    """Learn word vectors from ``text`` by random indexing. Null and empty texts are ignored."""

    def to_record_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        sums = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
        return pa.record_batch(
            {"slab": pa.array(list(chunks), pa.int64()), "sums": sums}
        )

    def compute_partial_sums(batches: Batches) -> Batches:
        indices, signs = _index_vectors(num_buckets, dimensions)
        sums = np.zeros(num_buckets * dimensions, np.int64)
        for batch in rebatch_by_text_size(batches):
            tokens, offsets = _hash_tokens(batch["text"], num_buckets)
            has_previous = np.ones(len(tokens) + 1, bool)
            has_previous[offsets] = False
            right = tokens[has_previous[:-1]]
            left = tokens[has_previous[1:]]
            for side, (token, neighbour) in enumerate([(left, right), (right, left)]):
                row_offsets = token * dimensions
                for index, sign in zip(indices[side], signs[side]):
                    np.add.at(sums, row_offsets + index[neighbour], sign[neighbour])
        if sums.any():
            yield to_record_batch(dict(enumerate(np.array_split(sums, _SLABS))))

    def merge_partial_sums(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, sums in zip(batch["slab"].to_pylist(), batch["sums"]):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    sums.as_py(), np.int64
                )
        yield to_record_batch(totals)

    schema = "slab long, sums binary"
    partial = docs.select(text_or_empty().alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    summed = (
        partial.repartition("slab")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("slab")
    )
    table = np.zeros((num_buckets, dimensions), np.float32)
    if len(summed):
        table.flat = np.frombuffer(b"".join(summed["sums"].to_pylist()), np.int64)
        # Frequent words dominate every context, so mean-centre to keep what distinguishes tokens.
        seen = table.any(axis=1)
        table[seen] = _normalise_rows(
            _normalise_rows(table[seen]) - _normalise_rows(table[seen]).mean(axis=0)
        )
    return WordVectors(table)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class _Network:
    """Multilayer perceptron with standardised inputs, one ReLU hidden layer and a single logit."""

    def __init__(
        self, features: np.ndarray, hidden_size: int, rng: np.random.Generator
    ) -> None:
        num_features = features.shape[1]
        self._centre = features.mean(axis=0) if len(features) else 0
        self._scale = features.std(axis=0) + 1e-3 if len(features) else 1
        hidden_weights = rng.normal(
            0, np.sqrt(1 / num_features), (num_features, hidden_size)
        )
        self._layers = [
            hidden_weights,
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            np.zeros(1),
        ]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._layers
        inputs = (features - self._centre) / self._scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[-1]

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs, hidden, logits = self._forward(features)
        error = (sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(error, self._layers[2]) * (hidden > 0)
        return [
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            error @ hidden,
            error.sum(),
        ]

    def fit(
        self, features: np.ndarray, labels: np.ndarray, batches: np.ndarray
    ) -> None:
        """Minimise the log loss with Adam and L2 regularisation, taking one step per batch."""
        first_moments = [np.zeros_like(param) for param in self._layers]
        second_moments = [np.zeros_like(param) for param in self._layers]
        for step, batch in enumerate(batches, 1):
            lr = (
                0.01
                * (1 - step / len(batches))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            gradients = self._gradients(features[batch], labels[batch])
            for param, gradient, m, v in zip(
                self._layers, gradients, first_moments, second_moments
            ):
                gradient = gradient + 1e-3 * param
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= lr * m / (np.sqrt(v) + 1e-8)


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that minimises the log loss, or 1 if ``logits`` is empty.

    Labels are Laplace-smoothed so that a small, separable sample does not drive it to zero.
    """
    positives = labels.sum()
    negatives = len(labels) - positives
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )

    def loss(temperature: float) -> float:
        return weights @ (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(1.0, *np.geomspace(1 / 16, 16, 257), key=loss))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated text quality classifier returned by :func:`train_quality`."""

    vectors: WordVectors
    network: _Network
    temperature: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full ``text`` is high quality, treating null as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = self.network.logits(self.vectors.pool(texts))
            return pa.array(sigmoid(logits / self.temperature))

        return map_column(text, lambda: predict_proba, "double")


def train_quality(
    labelled: DataFrame,
    vectors: WordVectors,
    rows_per_label: int = 10_000,
    hidden_size: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on texts with a ``label`` of 1 (high quality) or 0.

    Uses at most ``rows_per_label`` distinct texts per class, holding out a fifth for calibration.
    Unlabelled rows are ignored, texts are deduplicated, and null text is treated as empty. With no
    training rows, the model scores every text 0.5.
    """
    sample = sample_per_label(labelled, rows_per_label)
    features, labels, weights = collect_features(sample, lambda: vectors.pool)
    is_calibration = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~is_calibration)
    rng = np.random.default_rng(seed)
    network = _Network(features[train_indices], hidden_size, rng)
    if len(train_indices):
        sampling_probs = weights[train_indices] / weights[train_indices].sum()
        batches = rng.choice(
            train_indices, (_TRAINING_STEPS, _ROWS_PER_BATCH), p=sampling_probs
        )
        network.fit(features, labels, batches)
    logits = network.logits(features[is_calibration])
    temperature = fit_temperature(
        logits, labels[is_calibration], weights[is_calibration]
    )
    return QualityModel(vectors, network, temperature)
