"""Encode documents as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nightledger.llm.batches import (
    ArrayFunction,
    lengths_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0

_WORDS_PER_CALL = 256
# Punctuation that often directly follows a word.
_TRAILING_PUNCTUATION = '.,;:!?)"\n'
# Lookup table of whether a pair of UTF-8 bytes ends a Latin or Cyrillic letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
for _letter in filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x480)])):
    _ENDS_LETTER[(..., *_letter.encode())] = True

_MEMO_BYTES = 64 * 2**20
_SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str | None = None) -> str:
    """Read the tokenizer file at ``path``, or the default vocabulary in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, with an extra entry for the end offset."""
    # UTF-8 bytes that can start a whitespace character.
    may_be_space = (data <= 0x20) | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & ~may_be_space[1:]
    return is_word_start


def _hash_slots(words: pa.Array) -> np.ndarray:
    """Hash each non-empty word to a cache slot using its length and first and last eight bytes."""
    data, offsets = to_utf8_buffers(words)
    lengths = np.diff(offsets).view(np.uint64)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    head = byte_windows[8:][offsets[:-1]] << excess_bits
    tail = byte_windows[offsets[1:]] >> excess_bits
    hashes = (
        (head >> excess_bits) * _HASH_MULTIPLIER + tail + lengths
    ) * _HASH_MULTIPLIER
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


class _TokenIdCache:
    """A direct-mapped cache from words to token ids, with constant-time lookup.

    Each hash slot points to one cached word, which is compared with the requested word, so a
    collision only causes a word to be re-encoded. The entire cache is cleared when it is full.
    """

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.large_list(pa.uint32()))
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)

    def ids_of(self, words: pa.Array, encode: ArrayFunction) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        slots = _hash_slots(words)
        indices = self._places[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(indices), words)
        ).to_numpy()
        uncached = words.take(misses).dictionary_encode()
        indices[misses] = self._places[slots[misses]] = (
            len(self._words) + uncached.indices.to_numpy()
        )
        self._ids = pa.concat_arrays([self._ids, encode(uncached.dictionary)])
        self._words = pa.concat_arrays([self._words, uncached.dictionary])
        return self._ids.take(indices)


class DocumentEncoder:
    """Encodes each text as ``tokenizers`` does without special tokens, then appends ``end_id``.

    A byte-level tokenizer never merges across the space that starts a word, or between a letter
    and trailing punctuation. Texts are split at these points and only uncached words are encoded.
    Other tokenizers encode whole texts.
    """

    def __init__(self, vocabulary: str, end_id: int = END_ID) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        token_to_id = self._tokenizer.get_vocab()
        self.id_count = max(*token_to_id.values(), end_id) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._memo = _TokenIdCache() if self._keeps_words_apart(token_to_id) else None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._closers = set(_TRAILING_PUNCTUATION).difference(
            *(token.content for token in added_tokens)
        )

    def _keeps_words_apart(self, token_to_id: dict[str, int]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(byte in token_to_id for byte in ByteLevel.alphabet())
            and not getattr(model, "continuing_subword_prefix", None)
            and not getattr(model, "end_of_word_suffix", None)
            and not any(
                token.lstrip
                or token.rstrip
                or " " in token.content
                or not token.content.isascii()
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return whether splitting preserves the token ids at each byte offset, including the end."""
        split_mask = _word_start_mask(data)
        is_punctuation = np.zeros(len(data[2:]), bool)
        for char in self._closers:
            is_punctuation |= data[2:] == ord(char)
        indices = np.flatnonzero(is_punctuation)
        split_mask[indices + 2] = _ENDS_LETTER[data[indices], data[indices + 1]]
        return split_mask

    def _encode(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then recover each word's ids by byte offset."""
        data, word_offsets = to_utf8_buffers(words)
        is_batch_boundary = ~self._cuts(data)[word_offsets]
        is_batch_boundary[:-1] |= np.diff(word_offsets) < 2
        is_batch_boundary[::_WORDS_PER_CALL] = True
        token_ids = self._encode(
            from_utf8_buffers(data, word_offsets[is_batch_boundary])
        ).flatten()
        token_byte_offsets = lengths_to_offsets(self._token_bytes[token_ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_byte_offsets, word_offsets), token_ids
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all ``texts``, and each text's offsets into it."""
        if self._memo is None:
            encoded = self._encode(texts)
            offsets = encoded.offsets.to_numpy()
        else:
            data, text_offsets = to_utf8_buffers(texts)
            split_mask = self._cuts(data)
            split_mask[text_offsets] = True
            word_offsets = np.flatnonzero(split_mask)
            encoded = self._memo.ids_of(
                from_utf8_buffers(data, word_offsets), self._encode_words
            )
            offsets = encoded.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ]
        token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], self._end_id)
        return token_ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))


def make_encoder_factory(
    spark: SparkSession, vocabulary: str, end_id: int = END_ID
) -> Callable[[], DocumentEncoder]:
    """Return a factory that shares one encoder across all tasks on a Python worker.

    A worker keeps its copy of a broadcast for as long as its tasks use it. An encoder stored
    there is built once, keeps its word cache across tasks, and is released when the worker moves
    on to other work.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_encoder() -> DocumentEncoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = DocumentEncoder(
                worker_state["vocabulary"], end_id
            )
        return worker_state["encoder"]

    return get_encoder
