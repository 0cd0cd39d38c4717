"""Read and write token ids as independent entropy-coded blocks that can be decoded in parallel.

Directory layout (all numbers are little-endian):

``frequencies.bin``
    One 32-bit frequency per token id, counted over the whole corpus, followed by a CRC-32.
``part-NNNNNN-*.rans``
    Blocks of whole documents in ascending ``doc_id`` order. Each block contains a header
    (``_HEADER_FORMAT``); the id, id validity flag and length of each document; the state of each
    rANS lane, from which decoding starts; the encoded words; and a CRC-32 of all of the above.
``index``
    A Parquet table with the file, offset, size, id range and starting token offset of each block.

The index is written last and only references files from successful task attempts, so orphaned
files from a lost executor are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    select_id_and_text,
    chunk_by_size,
    rebatch_by_text_size,
)
from nightledger.llm.rans import RansCoder, quantise
from nightledger.llm.tokenizer import (
    END_ID,
    DocumentEncoder,
    make_encoder_factory,
    read_vocabulary,
)
from nightledger.operators.ordered import ordered_groups, running_sum
from nightledger.sources.scratch import materialize, scratch_space

_MAGIC = b"RNS1"
# Magic bytes, frequency table CRC-32, document count, lane count, encoded word count.
_HEADER_FORMAT = "<4sIIIQ"
_BLOCKS_PER_TASK = 32
_TOKENISED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "seen": pa.list_(pa.int64())}
)
_INDEX_SCHEMA = pa.schema(
    [("part", pa.int64()), ("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("offset", "size", "tokens", "first_doc_id", "last_doc_id")
    ]
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _append_crc(payload: bytes) -> bytes:
    return payload + zlib.crc32(payload).to_bytes(4, "little")


def _verify_and_strip_crc(data: bytes, name: str) -> bytes:
    if len(data) <= 4 or zlib.crc32(data[:-4]).to_bytes(4, "little") != data[-4:]:
        raise ValueError(f"{name} is damaged: its checksum does not match")
    return data[:-4]


class _BlockCodec:
    def __init__(self, frequencies: np.ndarray) -> None:
        self._coder = RansCoder(frequencies)
        self._table_crc = zlib.crc32(frequencies)

    def pack(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> bytes:
        states, words = self._coder.encode(token_ids)
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._table_crc, *map(len, (doc_ids, states, words))
        )
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        doc_metadata = [
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            has_id,
            lengths.astype("<u4"),
        ]
        return _append_crc(
            header
            + b"".join(section.tobytes() for section in [*doc_metadata, states, words])
        )

    def unpack(
        self, block: bytes, name: str
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        payload = _verify_and_strip_crc(block, name)
        magic, table_crc, num_docs, num_lanes, num_words = struct.unpack_from(
            _HEADER_FORMAT, payload
        )
        if (magic, table_crc) != (_MAGIC, self._table_crc):
            raise ValueError(f"{name} was not written with this frequency table")
        sections = []
        offset = struct.calcsize(_HEADER_FORMAT)
        for dtype, count in zip(
            ("<i8", "?", "<u4", "<u8", "<u4"),
            (num_docs, num_docs, num_docs, num_lanes, num_words),
        ):
            sections.append(np.frombuffer(payload, dtype, count, offset).copy())
            offset += sections[-1].nbytes
        doc_ids, has_id, lengths, states, words = sections
        token_ids = self._coder.decode(states, words, int(lengths.sum()))
        return pa.array(doc_ids, mask=~has_id), lengths, token_ids


def _tokenise(
    docs_df: DataFrame, vocabulary: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Return a row of token ``ids`` per document, plus a row of token counts (``seen``) per task."""
    get_encoder = make_encoder_factory(docs_df.sparkSession, vocabulary, end_id)

    def tokenise_partition(batches: Batches) -> Batches:
        encoder = get_encoder()
        token_counts = np.zeros(encoder.id_count, np.int64)
        for batch in rebatch_by_text_size(batches):
            token_ids, offsets = encoder(batch["text"])
            token_counts += np.bincount(token_ids, minlength=len(token_counts))
            columns = [
                batch["doc_id"],
                to_binary_array(token_ids.astype(dtype), offsets),
                pa.nulls(len(batch)),
            ]
            yield pa.record_batch(columns, schema=_TOKENISED_SCHEMA)
        yield pa.RecordBatch.from_pylist([{"seen": token_counts}], _TOKENISED_SCHEMA)

    return select_id_and_text(docs_df).mapInArrow(
        tokenise_partition, from_arrow_schema(_TOKENISED_SCHEMA)
    )


def _iter_blocks(
    batches: Batches, dtype: np.dtype, block_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, lengths and token ids for each block of about ``block_tokens`` tokens."""
    for batch in batches:
        lengths = pc.binary_length(batch["ids"]).to_numpy() // dtype.itemsize
        for chunk in chunk_by_size(lengths, block_tokens):
            token_ids = np.frombuffer(b"".join(batch["ids"][chunk].to_pylist()), dtype)
            yield batch["doc_id"][chunk], lengths[chunk], token_ids


def _count_ids(staged_df: DataFrame, vocab_size: int) -> np.ndarray:
    totals_df = (
        staged_df.select(posexplode("seen")).where("col > 0").groupBy("pos").sum("col")
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, total in totals_df.collect():
        counts[token_id] = total
    return counts


def _write_parts(
    sorted_df: DataFrame,
    path: str,
    frequencies: np.ndarray,
    dtype: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Write one file per non-empty partition and return one index row per block."""
    fs, root = _resolve_filesystem(path)

    def write_partition(batches: Batches) -> Batches:
        blocks = _iter_blocks(batches, dtype, block_tokens)
        if (first_block := next(blocks, None)) is None:
            return
        codec = _BlockCodec(frequencies)
        partition_id = TaskContext.get().partitionId()
        entries = []
        filename = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.rans"
        with fs.open_output_stream(f"{root}/{filename}") as file:
            for doc_ids, lengths, token_ids in chain([first_block], blocks):
                offset, size = file.tell(), file.write(
                    codec.pack(doc_ids, lengths, token_ids)
                )
                entry = (
                    partition_id,
                    filename,
                    offset,
                    size,
                    len(token_ids),
                    *pc.min_max(doc_ids).as_py().values(),
                )
                entries.append(dict(zip(_INDEX_SCHEMA.names, entry)))
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    return materialize(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    file_tokens: int = 2**24,
    block_tokens: int = 2**21,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory at ``path``.

    ``path`` must be accessible from all executors. Files and blocks hold about ``file_tokens`` and
    ``block_tokens`` tokens respectively; an oversized document gets a larger block. Null or empty
    text is encoded as ``end_id`` alone. Rows are not deduplicated, and null ids sort first. Empty
    input produces an empty index. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fs, root = _resolve_filesystem(path)
    if fs.get_file_info(f"{root}/index").type != FileType.NotFound:
        raise FileExistsError(f"{path} already holds token files")
    vocabulary = read_vocabulary(tokenizer_path)
    vocab_size = DocumentEncoder(vocabulary, end_id).id_count
    dtype = np.min_scalar_type(vocab_size - 1)

    with scratch_space(docs_df.sparkSession) as scratch:
        staged_df = scratch.stage(_tokenise(docs_df, vocabulary, end_id, dtype))
        tokenised_df = staged_df.where(col("ids").isNotNull()).drop("seen")
        token_counts = _count_ids(staged_df, vocab_size)
        frequencies = quantise(token_counts)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/frequencies.bin") as file:
            file.write(_append_crc(frequencies.tobytes()))
        num_partitions = int(token_counts.sum()) // file_tokens + 1
        sort_keys = ["doc_id", xxhash64("ids")]
        sorted_df = tokenised_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks_df = _write_parts(sorted_df, path, frequencies, dtype, block_tokens)

    ordered_blocks = ordered_groups(
        blocks_df.withColumn("all", lit(0)), "all", ["part", "offset"]
    )
    index_df = ordered_blocks.measure(end=running_sum(col("tokens"))).rows
    start = (col("end") - col("tokens")).alias("start")
    index_df.select(*_INDEX_SCHEMA.names, start).write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read tokenised documents, optionally filtered to an inclusive ``doc_id_range``.

    Output columns: ``doc_id, start, n_tokens, ids``. ``start`` is the document's token offset in
    the corpus, and ``ids`` holds little-endian unsigned 32-bit integers. Blocks outside the range
    are skipped. Reading a corrupt block fails the job.
    """
    fs, root = _resolve_filesystem(path)
    with fs.open_input_stream(f"{root}/frequencies.bin") as stream:
        frequencies = np.frombuffer(
            _verify_and_strip_crc(stream.read(), "frequencies.bin"), "<u4"
        )

    def read_partition(batches: Batches) -> Batches:
        codec = _BlockCodec(frequencies)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                block = file.read_at(entry["size"], entry["offset"])
            doc_ids, lengths, token_ids = codec.unpack(
                block, f"{entry['file']} at {entry['offset']}"
            )
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets),
                }
            )

    index_df = spark.read.parquet(f"{path}/index")
    predicate = lit(True)
    if doc_id_range:
        low, high = doc_id_range
        index_df = index_df.where(
            (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
        )
        predicate = col("doc_id").between(low, high)
    num_blocks = index_df.count()
    num_partitions = max(
        min(num_blocks, spark.sparkContext.defaultParallelism),
        num_blocks // _BLOCKS_PER_TASK,
        1,
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return (
        index_df.repartition(num_partitions)
        .mapInArrow(read_partition, schema)
        .where(predicate)
    )
