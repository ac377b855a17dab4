"""Pack related documents into training sequences using lexical retrieval.

A seed document's unused BM25 neighbours are retrieved from the whole corpus and added to its sequence in rank order.
The document that overflows is split, and its remainder seeds another sequence, so only the final sequence is padded.

Seeds are sent in blocks to all tasks, which score their rows against them in parallel. The merged hits are assigned
one sequence at a time, so no token is used twice. A sequence whose hits were assigned elsewhere waits for the next
search instead of falling back to worse hits. Every seed is scored against every unused row, which is O(seeds * rows).
"""

import math
from array import array
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
)

from visitcast.functions.numbers import total
from visitcast.llm.batches import Batches, chunks, pack_binary, releasing, unpack_binary
from visitcast.llm.bm25 import Analyzer, InvertedIndex, compute_corpus_statistics
from visitcast.llm.corpus_search import BlockHits, CorpusSearch, Hits, RowBitmap
from visitcast.llm.documents import DOC_ID, document_id, sanitize_text
from visitcast.llm.tokens import WIDE_ID_DTYPE, Vocabulary, encode_chunks
from visitcast.scratch import new_scratch_path, stage_to_parquet

# Per-row overhead in tokens when sizing shards. Bounds the row count of a shard of very small documents.
_TOKENS_PER_ROW = 128
# Cap the seeds per search, both as a count and as a fraction of all sequences, so most remainders can seed a sequence.
_BLOCK_SEEDS, _BLOCK_SHARE = 2048, 1 / 4
_PIECES_PER_WRITE = 200_000
_BROADCAST_ROWS = 500_000

_PLACEMENT_COLUMNS = ("row_no", "start", "length", "number", "offset")
_PIECE_SCHEMA = (
    "doc_id bigint, row_no bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    shard_tokens: int = 3_000_000,
    max_tasks: int = 100_000,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens and return one row per document piece.

    A piece holds ``length`` token ``ids`` starting at ``start`` in a document of ``doc_tokens`` tokens, and is placed
    at ``offset`` in ``sequence_id``. Every token belongs to exactly one piece. ``shard_tokens`` sets how many tokens a
    task slices or indexes. A shuffle cannot handle millions of partitions, so above ``max_tasks`` shards each task
    slices several. Token ids are shuffled only once, so pieces are unordered; :func:`assemble_sequences` combines them.

    Null or empty text is encoded as just the end token. Every row is packed, even if its id is null. ``row_no``
    distinguishes rows that share an id, such as copies from source mixing; these are not retrieved for each other.
    Empty input produces no pieces.
    """
    analyzer = Analyzer.of(vocabulary)
    encoded = stage_to_parquet(
        _encode_documents(docs, vocabulary, analyzer).withColumn(
            "row_no", monotonically_increasing_id()
        ),
        "tokens",
    )
    totals = encoded.agg(
        count("*"), total("n_terms"), total("doc_tokens"), total("load")
    )
    num_docs, num_terms, num_tokens, total_load = totals.first()
    search = CorpusSearch(
        encoded,
        analyzer,
        compute_corpus_statistics(encoded, analyzer, num_docs, num_terms),
        shard_tokens,
    )
    state = _PackingState(docs.sparkSession, window)
    _pack_by_occurrence(state, search)

    @releasing
    def upcast_ids(batches: Batches) -> Batches:
        for chunk in chunks(batches, "ids"):
            ids, offsets = unpack_binary(chunk["ids"], analyzer.dtype)
            yield chunk.drop_columns("ids").append_column(
                "ids", pack_binary(ids.astype(WIDE_ID_DTYPE), offsets)
            )

    num_shards = max(math.ceil(total_load / shard_tokens), 1)
    itemsize = np.dtype(analyzer.dtype).itemsize
    sequences_per_shard = max(math.ceil(num_tokens / window / num_shards), 1)
    sequence_id = expr(
        f"shiftleft(number div {sequences_per_shard}, 32) + number % {sequences_per_shard}"
    ).alias("sequence_id")
    piece_ids = expr(
        f"substring(ids, int(start * {itemsize} + 1), int(length * {itemsize}))"
    ).alias("ids")
    num_partitions = min(num_shards, max_tasks)
    placed = encoded.repartition(num_partitions, "row_no").join(
        state.pieces().repartition(num_partitions, "row_no"), "row_no"
    )
    pieces = placed.select(
        DOC_ID,
        "row_no",
        "start",
        "length",
        "doc_tokens",
        sequence_id,
        "offset",
        piece_ids,
    )
    return pieces.coalesce(num_partitions).mapInArrow(upcast_ids, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``piece_offsets`` for attention masks, and the concatenated ``ids`` per ``sequence_id``.

    Sequences are padded to ``window`` unless their length is a power of two, which length-based batching accepts as is.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = np.array(pad_id, WIDE_ID_DTYPE).tobytes()
    length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padded = rpad(concatenated, length * len(padding), lit(padding))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("piece_offsets"),
        padded.alias("ids"),
    )


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, analyzer: Analyzer
) -> DataFrame:
    """Tokenize each row and return its token ids, shard load, token count and term count."""

    @releasing
    def encode(batches: Batches) -> Batches:
        for chunk, ids, offsets in encode_chunks(batches, vocabulary):
            yield pa.record_batch(
                {
                    DOC_ID: chunk[DOC_ID],
                    "ids": pack_binary(ids, offsets),
                    "load": np.diff(offsets) + _TOKENS_PER_ROW,
                    "doc_tokens": np.diff(offsets),
                    "n_terms": np.diff(analyzer.terms(ids, offsets)[1]),
                }
            )

    schema = "doc_id bigint, ids binary, load bigint, doc_tokens bigint, n_terms bigint"
    return docs.select(document_id(), sanitize_text()).mapInArrow(encode, schema)


@dataclass
class _Sequence:
    """A sequence with ``room`` tokens of remaining capacity. ``seed`` is the row whose neighbours fill it."""

    number: int
    room: int
    seed: int | None = None


class _PackingState:
    """Records piece placements, retaining only the ``open`` sequences and the token counts ``taken`` from split rows.

    ``spare`` is the number of unplaced tokens beyond those needed to fill the open sequences.
    """

    def __init__(self, spark: SparkSession, window: int) -> None:
        self.spark = spark
        self.window = window
        self.path = new_scratch_path(spark, "layout")
        self.open: dict[int, _Sequence] = {}
        self.taken: dict[int, int] = {}
        self.unwritten = array("q")
        self.opened = self.spare = 0

    def add(self, num_tokens: int) -> None:
        """Register a new set of rows. Any sequence left open by the previous set is reseeded from them."""
        self.spare += num_tokens
        for sequence in self.open.values():
            sequence.seed = None

    def can_open(self) -> bool:
        """Return whether a new sequence could be filled completely, or would be the only partial one."""
        return self.spare >= self.window or (self.spare > 0 and not self.open)

    def begin(self, row_no: int, length: int) -> _Sequence | None:
        """Seed sequences with a row's remaining tokens. Return the last one, or None if too few could be opened."""
        while True:
            sequence = next(iter(self.open.values()), None)
            if sequence is None or sequence.seed is not None:
                if not self.can_open():
                    return None
                sequence = self.open[self.opened] = _Sequence(self.opened, self.window)
                self.opened, self.spare = self.opened + 1, self.spare - self.window
            sequence.seed = row_no
            if self.put(sequence, row_no, length):
                return sequence

    def put(self, sequence: _Sequence, row_no: int, length: int) -> bool:
        """Place as many of a row's remaining tokens as fit, and return whether all ``length`` are now placed."""
        start = self.taken.pop(row_no, 0)
        size = min(length - start, sequence.room)
        self.unwritten.extend(
            (row_no, start, size, sequence.number, self.window - sequence.room)
        )
        if len(self.unwritten) >= _PIECES_PER_WRITE * len(_PLACEMENT_COLUMNS):
            self._write()
        sequence.room -= size
        if not sequence.room:
            del self.open[sequence.number]
        if start + size < length:
            self.taken[row_no] = start + size
        return start + size == length

    def pieces(self) -> DataFrame:
        """Flush the buffer and return all piece placements, each with its sequence ``number``."""
        self._write()
        return self.spark.read.parquet(self.path)

    def _write(self) -> None:
        columns = (
            np.asarray(self.unwritten, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
        )
        self.spark.createDataFrame(
            pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
        ).write.parquet(self.path, "append")
        self.unwritten = array("q")


def _pack_by_occurrence(state: _PackingState, search: CorpusSearch) -> None:
    """Pack each id's first occurrence, then its second, and so on. Each pass continues the last open sequence."""
    occurrence = row_number().over(Window.partitionBy(DOC_ID).orderBy("row_no")) - 1
    ranked = search.encoded.filter(col(DOC_ID).isNotNull()).select(
        "row_no", occurrence.alias("generation")
    )
    docs = search.encoded.drop("ids").join(
        stage_to_parquet(ranked.filter("generation > 0"), "copies"), "row_no", "left"
    )
    docs = docs.fillna({"generation": 0})
    sizes = docs.groupBy("generation").agg(
        total("doc_tokens").alias("tokens"), total("load").alias("load")
    )
    large_generations = dict(
        sizes.filter(col("load") > search.shard_tokens)
        .select("generation", "tokens")
        .collect()
    )

    for generation, num_tokens in sorted(large_generations.items()):
        state.add(num_tokens)
        _pack_from_all_shards(
            state, search, RowBitmap(docs.filter(col("generation") == generation))
        )
    remaining = stage_to_parquet(
        docs.filter(~col("generation").isin(list(large_generations))).select(
            "row_no", "generation"
        ),
        "rest",
    )
    remaining_docs = search.encoded.join(
        broadcast(remaining) if remaining.count() <= _BROADCAST_ROWS else remaining,
        "row_no",
    )
    sorted_rows = remaining_docs.orderBy(
        "generation", DOC_ID, "row_no"
    ).toLocalIterator()
    for _, generation_rows in groupby(sorted_rows, lambda row: row.generation):
        rows = list(generation_rows)
        state.add(sum(row.doc_tokens for row in rows))
        _pack_from_single_shard(state, search, rows)


def _pack_from_all_shards(
    state: _PackingState, search: CorpusSearch, unused: RowBitmap
) -> None:
    """Pack all ``unused`` rows, searching in blocks made up of the open sequences' seeds and new seeds."""

    def start_sequence(row_no: int, length: int) -> _Sequence | None:
        sequence = state.begin(row_no, length)
        if sequence:
            unused.remove(row_no)
        return sequence

    def fill_sequence(sequence: _Sequence, hits: Hits) -> None:
        for hit_index in np.flatnonzero(unused.holds(hits.row_nos)):
            if not sequence.room:
                break
            row_no = int(hits.row_nos[hit_index])
            length = int(hits.lengths[hit_index])
            if state.put(sequence, row_no, length):
                unused.remove(row_no)
            else:
                start_sequence(row_no, length)

    def assign_hits(
        block_hits: BlockHits, pending: list[_Sequence], new_seeds: list[int]
    ) -> None:
        for sequence in pending:
            fill_sequence(sequence, block_hits.of(sequence.seed))
        for seed in new_seeds:
            if unused.holds(np.int64(seed)) and (
                sequence := start_sequence(seed, block_hits.lengths[seed])
            ):
                fill_sequence(sequence, block_hits.of(seed))

    block_size = min(
        _BLOCK_SEEDS, max(math.ceil(state.spare / state.window * _BLOCK_SHARE), 1)
    )
    while unused.bits.any():
        pending = [
            sequence for sequence in state.open.values() if sequence.seed is not None
        ]
        new_seeds = unused.first(
            min(block_size - len(pending), max(state.spare // state.window, 1))
        )
        assign_hits(
            search.hits([*(sequence.seed for sequence in pending), *new_seeds], unused),
            pending,
            new_seeds,
        )


def _pack_from_single_shard(
    state: _PackingState, search: CorpusSearch, rows: list[Row]
) -> None:
    """Pack rows that fit in a single index on the driver, avoiding a Spark job per block of seeds."""
    ids, offsets = unpack_binary(
        pa.array([row.ids for row in rows]), search.analyzer.dtype
    )
    index = InvertedIndex(*search.analyzer.terms(ids, offsets), search.statistics)
    remaining_tokens = np.diff(offsets)
    for initial_seed in range(len(rows)):
        seed = initial_seed
        while remaining_tokens[seed]:
            sequence = state.begin(rows[seed].row_no, rows[seed].doc_tokens)
            remaining_tokens[seed] = 0
            for seed in (
                index.neighbours(seed, remaining_tokens, sequence.room)
                if sequence.room
                else ()
            ):
                remaining_tokens[seed] -= min(remaining_tokens[seed], sequence.room)
                state.put(sequence, rows[seed].row_no, rows[seed].doc_tokens)
            # A sequence with capacity left has exhausted its neighbours and needs a new seed.
            sequence.seed = None
