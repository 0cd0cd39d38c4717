"""Static range asymmetric numeral system (rANS) coder, vectorised across lanes with NumPy.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014).
Symbol ``i`` belongs to lane ``i % num_lanes``. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words.
"""

from __future__ import annotations

import numpy as np

_WORD_BITS = 32
_MIN_STATE = 1 << 31
_SYMBOLS_PER_LANE = 512


def quantise(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies summing to a power of two; non-zero counts get at least 1."""
    present = counts > 0
    total = 1 << min(max(16, int(present.sum()).bit_length() + 5), 24)
    probabilities = counts / max(counts.sum(), 1)
    frequencies = (probabilities * (total - present.sum())).astype(np.int64) + present
    frequencies[np.argmax(counts)] += total - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    """Encodes and decodes blocks of symbols using a frequency table from :func:`quantise`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.uint64)
        self._start = np.cumsum(self._frequency) - self._frequency
        self._bits = int(self._frequency.sum()).bit_length() - 1
        self._symbol = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` into final lane states (where decoding starts) and a word stream."""
        num_lanes = max(1, len(symbols) // _SYMBOLS_PER_LANE)
        states = np.full(num_lanes, _MIN_STATE, "<u8")
        words = [np.empty(0, "<u4")]
        for offset in reversed(range(0, len(symbols), num_lanes)):
            chunk = symbols[offset : offset + num_lanes].astype(np.intp)
            frequency = self._frequency[chunk]
            state = states[: len(chunk)]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - self._bits))
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._start[chunk]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the ``states`` and ``words`` returned by :meth:`encode`."""
        symbols = np.empty(count, "<u4")
        states = states.copy()
        read_pos = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & ((1 << self._bits) - 1)
            chunk = self._symbol[slot.view(np.int64)].astype(np.intp)
            symbols[offset : offset + len(chunk)] = chunk
            state[:] = (
                self._frequency[chunk] * (state >> self._bits)
                + slot
                - self._start[chunk]
            )
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[read_pos : read_pos + len(renorm_lanes)]
            )
            read_pos += len(renorm_lanes)
        if read_pos != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the words do not decode with this frequency table")
        return symbols
