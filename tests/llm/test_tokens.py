"""Tokenising, packing and token files, against the tokenizer library and plain loops."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import tokenizer
from nightledger.llm.batches import WordCache
from nightledger.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_placements,
)
from nightledger.llm.queries import packed_pieces, token_file_contents
from nightledger.llm.rans import RansCoder, quantise
from nightledger.llm.token_files import read_token_files, write_token_files
from nightledger.llm.tokenizer import DocumentEncoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    get_reference_token_ids,
    generate_text,
)
from tests.support import sort_rows, read_records


def _ids(blob):
    return np.frombuffer(blob, "<u4").tolist()


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def _make_edge_case_rows():
    draw = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(draw, draw.randrange(40)) for _ in range(60)),
        generate_text(draw, 9000),
    ]
    return [(7 * n - 30, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_library(file):
    draw = random.Random(2)
    parts = [*"   \n\t  　\x1c\x85'.é数1", "s", "ll", "word", "<|endoftext|>", "—"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(3000)]
    encode = DocumentEncoder(
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file))
    )
    for batch in (texts[:1000], [], texts[1000:], [""]):
        ids, bounds = encode(pa.array(batch, pa.string()))
        assert [
            ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])
        ] == get_reference_token_ids(batch, file)


@pytest.mark.parametrize("slot_bits, memo_bytes", [(22, 2**26), (1, 2**26), (22, 0)])
def test_ids_are_exact_around_signs_whatever_the_memo_keeps(slot_bits, memo_bytes):
    # Made-up jumbles of letters, signs and white space.
    draw = random.Random(3)
    parts = [
        *"  \n\n\0..,;:!?()\"'_é×÷ßªя҂”数1\u0301\xa0",
        "s",
        "re",
        "Word",
        "<|endoftext|>",
    ]
    parts += [" longword-a-longword", " longword-b-longword"]
    with mock.patch.multiple(tokenizer, _SLOT_BITS=slot_bits, _MEMO_BYTES=memo_bytes):
        encode = DocumentEncoder(read_vocabulary())
        for count in (2000, 1, 2000):
            texts = [
                "".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(count)
            ]
            ids, bounds = encode(pa.array(texts))
            assert [
                ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])
            ] == get_reference_token_ids(texts)


def test_a_word_is_encoded_once_whatever_sign_follows_it():
    words = [f" {word}" for word in VOCABULARY[:200]]
    encode = DocumentEncoder(read_vocabulary())
    with mock.patch.object(encode, "_encode", wraps=encode._encode) as library:
        encode(pa.array([sign.join(words) for sign in ".,!?"]))
    sent = "".join(
        text for call in library.call_args_list for text in call.args[0].to_pylist()
    )
    assert len(sent) == len("".join(words) + ".,!?")


def test_tasks_of_one_worker_share_an_encoder(spark):
    encoder = tokenizer.make_encoder_factory(spark, read_vocabulary())

    def count_use(_):
        encode = encoder()
        encode.uses = getattr(encode, "uses", 0) + 1
        yield pa.record_batch({"worker": [os.getpid()], "uses": [encode.uses]})

    tasks = 8 * spark.sparkContext.defaultParallelism
    uses = spark.range(tasks, numPartitions=tasks).mapInArrow(
        count_use, "worker long, uses long"
    )
    found = sort_rows(uses.collect())
    served = Counter(worker for worker, _ in found)
    assert found == [
        (worker, n + 1) for worker in served for n in range(served[worker])
    ]


def test_a_full_memo_starts_afresh():
    memo = WordCache(pa.compute.utf8_upper, capacity=2)
    for words in (["a", "b", "a"], ["c", "a", "d"], ["d", "e"]):
        assert memo(pa.array(words, pa.large_string())).to_pylist() == [
            w.upper() for w in words
        ]


def _best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        fitting = [load for load in loads if load + length <= capacity]
        if fitting:
            loads[loads.index(max(fitting))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_fills_sequences_like_packing_one_piece_at_a_time(lengths):
    sequences = defaultdict(list)
    ranks = defaultdict(list)
    for length, rank, pieces, each, sequence, offset in plan_placements(
        Counter(lengths), 30
    ):
        for nth in range(pieces):
            sequences[sequence + nth // each].append(
                (offset + nth % each * length, length)
            )
            ranks[length].append(rank + nth)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    loads = []
    for pieces in map(sorted, sequences.values()):
        *offsets, load = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets
        loads.append(load)
    assert sorted(loads) == _best_fit_loads(lengths, 30)


def test_plan_does_not_grow_with_the_corpus():
    assert (
        len(plan_placements({n: 10**9 + n**3 for n in range(1, 2049)}, 2048)) < 20_000
    )
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_placements({9: 1}, 8)


def test_packed_sequences_hold_every_document_whole(spark, many_partitions):
    rows = _make_edge_case_rows()
    packed = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: _ids(row.ids) for row in assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert list(restored.values()) == get_reference_token_ids(text for _, text in rows)
    assert max(map(len, sequences.values())) == 64


def test_packing_keeps_repeated_and_unnamed_rows(spark):
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, None)]
    packed = pack_pieces(split_into_pieces(make_documents_df(spark, rows))).select(
        "doc_id", "length", "offset"
    )
    assert sort_rows(packed.collect()) == [
        (1, 2, 2),
        (1, 2, 4),
        (None, 1, 6),
        (None, 2, 0),
    ]
    assert pack_pieces(split_into_pieces(make_documents_df(spark, []))).isEmpty()


@pytest.fixture(scope="module")
def sample_ids(sample_tables):
    docs = sorted(
        read_records(sample_tables, "documents"), key=lambda doc: doc["doc_id"]
    )
    return dict(
        zip(
            (doc["doc_id"] for doc in docs),
            get_reference_token_ids(doc["text"] for doc in docs),
        )
    )


def test_sample_corpus_packs_almost_without_waste(spark, sample_tables, sample_ids):
    pieces = packed_pieces(spark, sample_tables).collect()
    for piece in pieces:
        assert piece.ids_crc32 == _crc(
            sample_ids[piece.doc_id][piece.start :][: piece.length]
        )
    tokens = sum(map(len, sample_ids.values()))
    assert sum(piece.length for piece in pieces) == tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.01 * tokens / 2048


@pytest.mark.parametrize("count", [0, 1, 511, 1024, 1025, 70_001])
@pytest.mark.parametrize("alphabet", [1, 3, 70_000])
def test_rans_round_trip_is_near_the_entropy(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    counts = np.bincount(symbols, minlength=alphabet)
    coder = RansCoder(quantise(counts))
    states, words = coder.encode(symbols)
    assert coder.decode(states, words, count).tolist() == symbols.tolist()
    assert 32 * len(words) <= 1.02 * -np.log2(counts[symbols] / max(count, 1)).sum()


def test_rans_refuses_a_symbol_that_was_not_counted():
    with pytest.raises(ValueError, match="missing"):
        RansCoder(quantise(np.array([5, 0]))).encode(np.array([1]))


def test_token_files_read_back_exactly_and_detect_damage(spark, tmp_path):
    rows = [
        (None, "no id"),
        *_make_edge_case_rows(),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    folder = str(tmp_path / "tokens")
    ids = get_reference_token_ids(text for _, text in rows)
    write_token_files(
        make_documents_df(spark, rows), folder, file_tokens=8000, block_tokens=300
    )
    parts = sorted((tmp_path / "tokens").glob("*.rans"))
    assert len(parts) > 2
    # Made-up remains of a task attempt that never finished.
    (tmp_path / "tokens" / "part-000001-lost.rans").write_bytes(b"RNS1 cut off")

    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(own), own) for row, start, own in zip(rows, starts, ids)
    ]

    def read(between=None):
        found = read_token_files(spark, folder, between).collect()
        return sorted(
            ((*row[:3], _ids(row.ids)) for row in found), key=lambda row: row[1]
        )

    assert read() == expected
    assert read((100, 150)) == [row for row in expected[1:] if 100 <= row[0] <= 150]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), folder)

    # One bit is flipped on purpose; blocks in other files stay readable.
    content = bytearray(parts[-1].read_bytes())
    content[-9] ^= 1
    parts[-1].write_bytes(content)
    assert read((-30, -30)) == [expected[1]]
    with pytest.raises(Exception, match="checksum does not match"):
        read()


def test_frequencies_count_the_ids_of_all_tasks(spark, tmp_path):
    rows = _make_edge_case_rows()
    write_token_files(make_documents_df(spark, rows), str(tmp_path))
    stored = _ids((tmp_path / "frequencies.bin").read_bytes()[:-4])
    ids = np.concatenate(get_reference_token_ids(text for _, text in rows))
    assert stored == quantise(np.bincount(ids, minlength=len(stored))).tolist()


def test_no_documents_give_empty_token_files(spark):
    assert token_file_contents(
        spark, {"documents": make_documents_df(spark, [])}
    ).isEmpty()


def test_sample_corpus_survives_its_token_files(spark, sample_tables, sample_ids):
    starts = accumulate(map(len, sample_ids.values()), initial=0)
    assert sort_rows(token_file_contents(spark, sample_tables).collect()) == [
        (doc_id, start, len(ids), _crc(ids))
        for (doc_id, ids), start in zip(sample_ids.items(), starts)
    ]
