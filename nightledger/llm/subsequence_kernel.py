"""A support vector machine (SVM) for words, with a gap-weighted subsequence kernel.

See Lodhi et al., "Text classification using string kernels" (2002) and Williams and Seeger,
"Using the Nystroem method to speed up kernel machines" (2001).

Two words are similar if they share subsequences of three or four characters. Gaps only reduce
the weight of a match, so "idxiot" stays close to "idiot". The SVM is trained on kernel values
against a small set of *landmark* words. Its decision function is a weighted sum of those values,
which reduces to one weight per subsequence, so the cost of scoring a word is independent of the
number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.batches import (
    ArrayFunction,
    lengths_to_offsets,
    mix64,
    span_indices,
    to_utf8_buffers,
)

ORDERS = (3, 4)
MAX_SKIPPED = 2
DECAY = 0.6
# Longer words are split into overlapping windows of this many characters.
MAX_WORD_LENGTH = 20

_CODE_BITS = 22
_WORDS_PER_BATCH = 1024


def _skip_patterns() -> Iterator[tuple[tuple[int, ...], float]]:
    """Yield each skip pattern's offsets from its first character, and its gap-decayed weight."""
    for order in ORDERS:
        for tail_offsets in combinations(range(1, order + MAX_SKIPPED), order - 1):
            yield (0, *tail_offsets), DECAY ** (tail_offsets[-1] + 1 - order)


def _encode_subsequences(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return hash codes (a row per subsequence, a column per word) and each row's weight.

    ``chars`` has one column per word. Start and end markers count as characters, and the weights
    are L2-normalised.
    """
    padded = np.pad(chars, ((1, 1), (0, 0))).astype(np.uint64)
    positional_hashes = [
        (mix64(padded + ((position + 1) << 32)) >> (64 - _CODE_BITS)).view(np.int64)
        for position in range(max(ORDERS))
    ]
    codes, weights = [], []
    for offsets, weight in _skip_patterns():
        if (num_starts := len(padded) - offsets[-1]) > 0:
            code = positional_hashes[0][:num_starts].copy()
            for position, offset in enumerate(offsets[1:], 1):
                code ^= positional_hashes[position][offset : offset + num_starts]
            codes.append(code)
            weights += [weight] * num_starts
    return np.concatenate(codes), np.array(
        weights / np.linalg.norm(weights), np.float32
    )


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(indices), _WORDS_PER_BATCH):
        yield indices[start : start + _WORDS_PER_BATCH]


def _iter_feature_batches(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield word indices, codes and weights for each batch of equal-length words or windows."""
    chars = np.frombuffer(
        to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_lengths = pc.utf8_length(words).to_numpy()
    stride = MAX_WORD_LENGTH // 2
    excess = np.maximum(word_lengths - MAX_WORD_LENGTH, 0)
    num_windows = -(-excess // stride) + 1
    word_ids = np.repeat(np.arange(len(words)), num_windows)
    starts = lengths_to_offsets(word_lengths)[word_ids] + np.minimum(
        span_indices(0, num_windows) * stride, excess[word_ids]
    )
    window_lengths = np.minimum(word_lengths, MAX_WORD_LENGTH)[word_ids]
    for length in np.unique(window_lengths[window_lengths > 0]):
        window_indices = np.flatnonzero(window_lengths == length)
        for batch in _iter_batches(window_indices):
            yield word_ids[batch], *_encode_subsequences(
                chars[np.arange(length)[:, None] + starts[batch]]
            )


class Landmarks:
    """An inverted index from subsequence to landmark words, used to evaluate the kernel."""

    def __init__(self, words: Sequence[str]) -> None:
        self._count = len(words)
        entries = [
            (
                codes.ravel(),
                np.tile(word_ids, len(codes)),
                np.repeat(weights, len(word_ids)),
            )
            for word_ids, codes, weights in _iter_feature_batches(
                pa.array(words, pa.string())
            )
        ]
        codes, landmark_ids, weights = map(np.concatenate, zip(*entries))
        order = np.argsort(codes)
        self._codes = codes[order]
        self._owners = landmark_ids[order]
        self._weights = weights[order]

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        matrix = np.zeros((len(words), self._count), np.float32)
        for word_ids, codes, weights in _iter_feature_batches(
            pa.array(words, pa.string())
        ):
            for row, weight in zip(codes, weights):
                match_starts = np.searchsorted(self._codes, row)
                match_counts = np.searchsorted(self._codes, row, "right") - match_starts
                entries = span_indices(match_starts, match_counts)
                flat_indices = (
                    np.repeat(word_ids * self._count, match_counts)
                    + self._owners[entries]
                )
                np.add.at(matrix.ravel(), flat_indices, weight * self._weights[entries])
        return matrix

    def folded(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-landmark ``coefficients`` into equivalent subsequence codes and weights."""
        codes, inverse = np.unique(self._codes, return_inverse=True)
        return codes, np.bincount(inverse, self._weights * coefficients[self._owners])


@dataclass(frozen=True)
class WordSvm:
    """A trained SVM. Margins are roughly >= 1 for positive words and <= -1 for negative words."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def rejecting_all(cls) -> WordSvm:
        return cls(np.empty(0, np.int64), np.empty(0), -1.0)

    def margin_function(self) -> ArrayFunction:
        weight_table = np.zeros(2**_CODE_BITS, np.float32)
        weight_table[self.codes] = self.weights

        def compute_margins(words: pa.Array) -> pa.Array:
            max_scores = np.full(len(words), -np.inf, np.float32)
            for word_ids, codes, weights in _iter_feature_batches(words):
                np.maximum.at(max_scores, word_ids, weights @ weight_table[codes])
            return pa.array(max_scores + np.float32(self.bias))

        return compute_margins


def _minimise_hinge_loss(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, using Newton steps on the support vectors."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(30):
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for support in _iter_batches(np.flatnonzero(labels * (features @ weights) < 1)):
            scale = np.sqrt(costs[support])
            scaled = features[support] * scale[:, None]
            hessian += scaled.T @ scaled
            rhs += (scale * labels[support]) @ scaled
        step = np.linalg.solve(hessian, rhs) - weights
        candidates = (
            (weights + step / 2**halvings).astype(np.float32) for halvings in range(8)
        )
        previous_weights, weights = weights, min(weights, *candidates, key=loss)
        if loss(weights) > 0.999 * loss(previous_weights):
            break
    return weights


def _whitening_matrix(kernel: np.ndarray) -> np.ndarray:
    """Return the Nystroem map from kernel values to features, given the landmark kernel matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.astype(np.float64))
    above_tolerance = eigenvalues > 1e-5
    return (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)


def train_word_svm(
    words: Sequence[str],
    labels: Sequence[int],
    costs: Sequence[float],
    landmarks: Sequence[str],
) -> WordSvm:
    """Train an SVM on ``words`` with ``labels`` of 1 or -1 and per-word margin violation costs."""
    index = Landmarks(landmarks)
    whitening = _whitening_matrix(index.kernel(landmarks))
    # The last feature stays 1 for the bias. Fill in batches so this is the only large matrix.
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    for batch in _iter_batches(np.argsort([len(word) for word in words])):
        features[batch, :-1] = index.kernel([words[i] for i in batch]) @ whitening
    weights = _minimise_hinge_loss(
        features, np.array(labels, np.float32), np.array(costs, np.float32)
    )
    return WordSvm(*index.folded(whitening @ weights[:-1]), float(weights[-1]))
