"""Vectorised helpers for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from nightledger.llm.tables import text_or_empty

Batches = Iterator[pa.RecordBatch]
ArrayFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2 * 2**20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def map_column(
    column: Column, make_func: Callable[[], ArrayFunction], return_type: str
) -> Column:
    """Apply a function, built once per task by ``make_func``, to chunks of a string column."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = make_func()
        for texts in arrays:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in _chunk_texts(texts)]
            )

    return arrow_udf(apply, return_type)(text_or_empty(column))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches at row boundaries into chunks of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for chunk in _chunk_texts(batch["text"]):
            yield batch[chunk]


def _chunk_texts(texts: pa.Array) -> list[slice]:
    return chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive items into slices that exceed ``limit`` by at most their last item."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)])]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, and the string offsets into it."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive offsets."""
    return from_utf8_buffers(values, offsets * values.itemsize).cast(pa.binary())


def alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that encode letters or digits, not spaces or symbols."""
    mask = (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    # These lead bytes cover the Latin-1 symbols and the Unicode punctuation and symbol blocks.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


class WordCache:
    """Memoise an expensive per-word function. The cache is cleared once it exceeds capacity."""

    def __init__(self, func: ArrayFunction, capacity: int = 500_000) -> None:
        self._function = func
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._values = self._function(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            self._forget()
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._function(uncached_words)])
        return self._values.take(cache_indices).take(encoded.indices)
