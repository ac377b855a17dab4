"""Tests for TFRecord framing against a reference CRC32C and reader, and for lossless token store round trips."""

import random
import struct
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    make_docs_with_ids,
)
from visitcast.llm.framing import crc32c, encode_records, decode_records
from visitcast.llm.queries import framed_token_records
from visitcast.llm.token_records import read_token_records, write_token_records
from visitcast.llm.tokens import Vocabulary

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 5 * seed) for seed in range(30)),
    generate_text(0, 50_000),
]
ROWS = [
    (None, "no id"),
    *((7 * i - 50, text) for i, text in enumerate(TEXTS)),
    *[(2**60, "twice")] * 2,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


@pytest.fixture(scope="module")
def expected(vocabulary):
    encodings = vocabulary.tokenizer().encode_batch(
        [text or "" for _, text in ROWS], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("records") / "a store"
    docs = make_docs_with_ids(spark, random.Random(0).sample(ROWS, len(ROWS)))
    write_token_records(
        with_conflicting_columns(docs), vocabulary, str(store_dir), shards=4
    )
    return store_dir


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def reference_masked_crc(message):
    checksum = bitwise_crc32c(message)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


def test_crc32c_matches_test_vectors_and_bitwise_reference():
    messages = [
        b"123456789",
        bytes(32),
        *(random.Random(size).randbytes(size) for size in range(0, 400, 4)),
    ]
    assert crc32c(messages).tolist() == [
        0xE3069283,
        0x8A9136AA,
        *map(bitwise_crc32c, messages[2:]),
    ]


def test_detects_corrupt_and_truncated_records():
    # Deliberately corrupt the record with bit flips and truncation.
    (record,) = encode_records([b"payload"])
    corrupted = [
        record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for offset in range(len(record))
    ]
    assert decode_records([record, *corrupted, record[:-1], b""]) == [
        b"payload",
        *[None] * (len(record) + 2),
    ]


def test_shard_files_contain_all_documents_in_id_order(store, expected):
    shard_files = sorted(store.glob("records/*"))
    actual = []
    assert [file.name for file in shard_files] == [
        f"shard-00000{shard}.tfrecord" for shard in range(4)
    ]
    for file in shard_files:
        with file.open("rb") as stream:
            while length_bytes := stream.read(8):
                assert stream.read(4) == reference_masked_crc(length_bytes)
                payload = stream.read(*struct.unpack("<Q", length_bytes))
                assert stream.read(4) == reference_masked_crc(payload)
                actual.append(np.frombuffer(payload, "<u2").tolist())
    assert actual == expected


@pytest.mark.parametrize("shuffle_seed", [None, 3])
def test_token_ids_round_trip_with_and_without_shuffling(
    spark, store, expected, shuffle_seed
):
    rows = read_token_records(spark, str(store), shuffle_seed).collect()
    actual = [
        (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]
    assert sorted(actual) == list(
        zip(
            accumulate(map(len, expected), initial=0),
            (row[0] for row in ROWS),
            expected,
        )
    )
    assert (actual == sorted(actual)) == (shuffle_seed is None)


def test_read_raises_on_truncated_shard(spark, vocabulary, tmp_path):
    write_token_records(
        make_corpus(spark, ["some text"]), vocabulary, f"{tmp_path}/store", shards=1
    )
    (file,) = tmp_path.glob("store/records/*")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PySparkException, match="damaged"):
        read_token_records(spark, f"{tmp_path}/store").collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    assert write_token_records(
        make_corpus(spark, []), vocabulary, f"{tmp_path}/store"
    ).isEmpty()
    assert read_token_records(spark, f"{tmp_path}/store").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_records(
            make_corpus(spark, ["text"]), vocabulary, f"{tmp_path}/store"
        )


def test_document_token_offsets_are_contiguous(spark, data_dir):
    records = (
        framed_token_records(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("doc_id")
    )
    assert len(records) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert list(records["start"]) == list(
        records["n_tokens"].cumsum() - records["n_tokens"]
    )
