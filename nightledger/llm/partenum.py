"""Compute shingle sets and their PartEnum signatures for a batch of texts.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (2006).

Sets are banded by size. Within a band, the shingle domain is hashed into parts of three cells each.
Every pair of cells in a part yields one signature: a hash of the set's shingles in those cells.
The number of parts exceeds half the maximum symmetric difference between similar sets, so several
parts contain at most one differing shingle. In each of these, the signature that excludes that
shingle's cell matches. The guaranteed number of matching signatures is the *quorum*. Texts that
only quote the same passage rarely reach it.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.batches import lengths_to_offsets, hash_words, is_run_start, mix64

_CELLS = 3
_SUBSETS = np.array(list(combinations(range(_CELLS), _CELLS - 1)))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    word_hashes = hash_words(split.flatten())[is_word]
    offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
    starts, counts = offsets[:-1], np.diff(offsets)

    shingles, short_text_shingles = word_hashes, {}
    for num_words in range(1, width):
        for text_idx in np.flatnonzero(counts == num_words):
            short_text_shingles[text_idx] = shingles[[starts[text_idx]]]
        shingles = mix64(shingles[:-1]) + word_hashes[num_words:]
    sets = []
    for text_idx, (start, count) in enumerate(zip(starts.tolist(), counts.tolist())):
        sorted_shingles = np.sort(shingles[start : start + max(count - width + 1, 0)])
        sets.append(
            short_text_shingles.get(
                text_idx, sorted_shingles[is_run_start(sorted_shingles)]
            )
        )
    return sets


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme where sets with Jaccard similarity >= ``threshold`` share a quorum."""

    threshold: Fraction

    def max_differences(self, size):
        """Return the maximum symmetric difference between a set of ``size`` and a similar set."""
        slack = 1 / self.threshold - 1
        return size * slack.numerator // slack.denominator

    def _lowest_band(self, sizes: np.ndarray) -> np.ndarray:
        return np.frexp(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )[1]

    def _band_quorum(self, band):
        return self.max_differences(np.int64(2) ** band) // 7 + 3

    def quorum(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum number of signatures shared with a similar set."""
        return self._band_quorum(self._lowest_band(sizes))

    def signatures(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of all non-empty ``sets`` and the set index of each signature.

        Band ``b`` covers sizes with bit length ``b``. A pair is matched in the smaller set's band,
        so each set gets signatures for every band from its smallest possible match's to its own.
        """
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        min_bands = self._lowest_band(sizes)
        max_bands = np.frexp(sizes)[1]
        signatures = [np.empty(0, np.uint64)]
        set_indices = [np.empty(0, np.int64)]
        for band in range(1, max_bands.max(initial=0) + 1):
            members = np.flatnonzero((min_bands <= band) & (band <= max_bands))
            if len(members):
                shingles = np.concatenate([sets[member] for member in members])
                band_signatures, counts = self._sign_band(
                    shingles, sizes[members], band
                )
                signatures.append(band_signatures)
                set_indices.append(np.repeat(members, counts))
        return np.concatenate(signatures), np.concatenate(set_indices)

    def _sign_band(
        self, shingles: np.ndarray, sizes: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        num_parts = 3 * self.max_differences(2**band) // 5 + 3
        cell_ids = ((shingles >> 32) * np.uint64(num_parts * _CELLS) >> 32).view(
            np.int64
        )
        cell_ids += np.repeat(np.arange(len(sizes)) * num_parts * _CELLS, sizes)
        cell_hashes = np.zeros(len(sizes) * num_parts * _CELLS, np.uint64)
        np.add.at(cell_hashes, cell_ids, mix64(shingles))

        def sum_by_subset(cell_values: np.ndarray) -> np.ndarray:
            by_part = cell_values.reshape(-1, _CELLS)
            return sum(by_part[:, members] for members in _SUBSETS.T).reshape(
                len(sizes), -1
            )

        salts = mix64(
            np.arange(num_parts * len(_SUBSETS), dtype=np.uint64) + (band << 40)
        )
        signatures = sum_by_subset(cell_hashes) + salts
        shingle_counts = sum_by_subset(
            np.bincount(cell_ids, minlength=len(cell_hashes))
        )

        # Prefix filter: one difference in a part changes all but one of its signatures, and a
        # second can change the last. All sets rank shared signatures in the same order, so each
        # only needs the maximum number of mismatches plus a quorum. This drops the nearly empty
        # signatures, which unrelated sets share.
        differences = self.max_differences(np.minimum(sizes, 2**band))
        max_mismatches = differences + (_CELLS - 2) * np.minimum(differences, num_parts)
        prefix_lengths = max_mismatches + self._band_quorum(band)
        sort_keys = 255 - np.minimum(shingle_counts, 255).astype(np.uint8)
        ranked = np.take_along_axis(
            signatures, np.argsort(sort_keys, kind="stable"), axis=1
        )
        return (
            ranked[np.arange(ranked.shape[1]) < prefix_lengths[:, None]],
            prefix_lengths,
        )
