"""Store token ids as length-delimited binary records, with a separate offset index for random access.

A store is a folder. ``records/shard-NNNNNN.tfrecord`` hold one record per document (see :mod:`visitcast.llm.framing`),
in ascending ``doc_id`` order within and across files. Each payload holds the document's token ids as little-endian
integers of ``id_bytes`` bytes. ``index`` is a Parquet table with one row per record.

Executors read and write the files through PyArrow, which supports mounted folders, HDFS and common object stores.
Each shard is written to a temporary file and renamed once complete. Task retries write identical bytes.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from visitcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    pack_binary,
    split_batch_by_size,
)
from visitcast.llm.documents import (
    DOC_ID,
    document_id,
    id_range_bucket,
    get_shuffle_partitions,
    sanitize_text,
)
from visitcast.llm.framing import FRAME_BYTES, encode_records, decode_records
from visitcast.llm.tokens import WIDE_ID_DTYPE, Vocabulary, encode_chunks
from visitcast.sources.folders import exists, locate, make_dirs
from visitcast.sources.tables import save_table

MAX_SHARDS = 1_000_000

# ``offset`` and ``length`` are in bytes and include framing; ``shard_start`` is the token offset within the shard.
_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, length bigint, shard_start bigint, id_bytes int"


def write_token_records(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shards: int | None = None
) -> DataFrame:
    """Tokenize each text, append the end id, write a store to the new ``folder`` and return its index.

    Writes at most ``shards`` files, by default one per shuffle partition. A null or empty text is encoded as just the
    end id. Every row produces a record: null document ids sort first, and duplicate ids are ordered by payload hash.
    Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; a store needs a new folder")
    shards = min(shards or get_shuffle_partitions(spark), MAX_SHARDS)
    make_dirs(spark, f"{folder}/records")
    store_uri = _qualify_path(spark, folder)
    id_bytes = vocabulary.dtype.itemsize

    def encode_partition(batches: Batches) -> Batches:
        for chunk, ids, offsets in encode_chunks(batches, vocabulary):
            yield chunk.append_column("ids", pack_binary(ids, offsets))

    def write_partition(batches: Batches) -> Batches:
        for shard, shard_batches in groupby(
            chunks(batches, "ids"), lambda chunk: chunk["shard"][0].as_py()
        ):
            yield from _write_shard(
                shard_batches, *_resolve_shard_path(store_uri, shard), id_bytes
            )

    index = (
        docs.select(
            document_id(), id_range_bucket(docs, shards).alias("shard"), sanitize_text()
        )
        .mapInArrow(encode_partition, "doc_id bigint, shard int, ids binary")
        .repartitionById(shards, "shard")
        .sortWithinPartitions(DOC_ID, xxhash64("ids"))
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
    return save_table(index, f"{folder}/index")


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the record's global token offset), ``shard``, ``offset`` and ``ids``.

    If ``shuffle_seed`` is set, records are returned in pseudo-random order. Only the index is shuffled, and each
    record is then fetched by its offset. A record with an invalid length or checksum fails the read.
    """
    store_uri = _qualify_path(spark, folder)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    token_count = F.sum(expr(f"(length - {FRAME_BYTES}) div id_bytes"))
    tokens_per_shard = dict(sorted(index.groupBy("shard").agg(token_count).collect()))
    starts = dict(
        zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0))
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entries in split_batch_by_size(batch, batch["length"].to_numpy()):
                start = entries["shard_start"].to_numpy() + [
                    starts[shard] for shard in entries["shard"].to_pylist()
                ]
                rows = entries.select([DOC_ID, "shard", "offset"]).add_column(
                    1, "start", pa.array(start)
                )
                yield rows.append_column("ids", _read_token_ids(entries, store_uri))

    num_partitions = max(tokens_per_shard, default=0) + 1
    if shuffle_seed is None:
        partitioned = index.repartitionById(
            num_partitions, "shard"
        ).sortWithinPartitions("offset")
    else:
        shuffle_key = xxhash64(lit(shuffle_seed), "shard", "offset")
        partitioned = index.repartition(
            num_partitions, shuffle_key
        ).sortWithinPartitions(shuffle_key)
    return partitioned.mapInArrow(
        read_partition,
        "doc_id bigint, start bigint, shard int, offset bigint, ids binary",
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    file_system, path = locate(spark, folder)
    return file_system.makeQualified(path).toString()


def _resolve_shard_path(store_uri: str, shard: int) -> tuple[FileSystem, str]:
    uri = f"{store_uri}/records/shard-{shard:06d}.tfrecord"
    return (
        (LocalFileSystem(), uri.removeprefix("file:"))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], file_system: FileSystem, path: str, id_bytes: int
) -> Batches:
    """Stream one shard to its file and yield its index entries."""
    folder, _, filename = path.rpartition("/")
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    written_bytes = written_ids = 0
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for batch in batches:
            records = encode_records(batch["ids"].to_pylist())
            stream.write(b"".join(records))
            lengths = np.array([len(record) for record in records])
            byte_offsets = written_bytes + lengths_to_offsets(lengths)
            token_offsets = written_ids + lengths_to_offsets(
                (lengths - FRAME_BYTES) // id_bytes
            )
            written_bytes, written_ids = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "shard": batch["shard"],
                    "offset": byte_offsets[:-1],
                    "length": lengths,
                    "shard_start": token_offsets[:-1],
                    "id_bytes": np.full(len(records), id_bytes, np.int32),
                }
            )
    file_system.move(temp_path, path)


def _read_token_ids(entries: pa.RecordBatch, store_uri: str) -> pa.Array:
    """Read and validate the records for the given index entries and return their token ids, opening each file once."""
    shards, offsets, lengths, widths = (
        entries[name].to_pylist() for name in ("shard", "offset", "length", "id_bytes")
    )
    records = [b""] * len(shards)
    for shard, row_indices in groupby(
        sorted(range(len(shards)), key=shards.__getitem__), shards.__getitem__
    ):
        file_system, path = _resolve_shard_path(store_uri, shard)
        with file_system.open_input_file(path) as file:
            for i in row_indices:
                records[i] = file.read_at(lengths[i], offsets[i])

    payloads = decode_records(records)
    if None in payloads:
        i = payloads.index(None)
        raise ValueError(
            f"The record at byte {offsets[i]} of shard {shards[i]} in {store_uri} is damaged"
        )
    wide_ids = (
        np.frombuffer(payload, f"<u{width}").astype(WIDE_ID_DTYPE)
        for payload, width in zip(payloads, widths)
    )
    return pa.array([ids.tobytes() for ids in wide_ids], pa.binary())
