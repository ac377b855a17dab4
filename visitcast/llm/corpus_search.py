"""BM25 search that indexes a block of seed documents as queries and scans all unused rows of an encoded corpus."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from visitcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    find_sorted_indices,
    pack_binary,
    release_memory,
    releasing,
    split_batch_by_size,
    spans_to_indices,
    unpack_binary,
)
from visitcast.llm.bm25 import (
    Analyzer,
    CorpusStatistics,
    QueryIndex,
    extract_query_terms,
)

# Hits returned per seed: the total across tasks and the minimum per task. A seed that needs more is searched again.
_HITS, _HITS_PER_TASK = 2048, 8
# Row and load limits per scoring tile. They bound a task's memory, however many rows it reads and however short they are.
_TILE_ROWS, _TILE_LOAD = 512, 1 << 18


class RowBitmap:
    """Sparse bitmap of row numbers, stored in ascending 64-bit ``blocks``."""

    def __init__(self, rows: DataFrame) -> None:
        bits = expr("bit_or(shiftleft(1L, int(row_no % 64)))").alias("bits")
        table = (
            rows.groupBy(shiftright("row_no", 6).alias("block"))
            .agg(bits)
            .toArrow()
            .sort_by("block")
        )
        self.blocks = table["block"].to_numpy()
        self.bits = np.append(table["bits"].to_numpy(), 0)

    def holds(self, row_nos: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row numbers that are in the bitmap."""
        return (
            self.bits[find_sorted_indices(self.blocks, row_nos >> 6)] >> (row_nos & 63)
        ) & 1 == 1

    def remove(self, row_no: int) -> None:
        """Remove a row number from the bitmap."""
        self.bits[self.blocks.searchsorted(row_no >> 6)] &= ~(
            np.int64(1) << (row_no & 63)
        )

    def first(self, count: int) -> list[int]:
        """Return the ``count`` smallest row numbers."""
        row_nos = (
            self.blocks[np.flatnonzero(self.bits)[:count], None] << 6 | np.arange(64)
        ).ravel()
        return row_nos[self.holds(row_nos)][:count].tolist()


class Hits(NamedTuple):
    """Row numbers and full document lengths, by descending score. No omitted row outscores an included one."""

    row_nos: np.ndarray
    lengths: np.ndarray


class BlockHits:
    """Per-task search results for a block of seeds. Each seed's hits are merged on demand."""

    def __init__(
        self, seeds: list[int], lengths: list[int], task_results: pa.Table
    ) -> None:
        self.lengths = dict(zip(seeds, lengths))
        self._slots = {seed: slot for slot, seed in enumerate(seeds)}

        def decode_column(name: str, dtype: type) -> list[np.ndarray]:
            return [
                np.frombuffer(cell.as_buffer(), dtype) for cell in task_results[name]
            ]

        self._scores = [
            scores.reshape(len(seeds), -1)
            for scores in decode_column("scores", np.float32)
        ]
        self._columns = decode_column("row_nos", np.int64), decode_column(
            "lengths", np.int64
        )
        self._places = [
            indices.view(np.min_scalar_type(len(row_nos))).reshape(len(seeds), -1)
            for indices, row_nos in zip(
                decode_column("places", np.uint8), self._columns[0]
            )
        ]
        self._has_more = task_results["has_more"].to_pylist()

    def of(self, seed: int) -> Hits:
        """Merge a seed's hits from all tasks, down to the highest score that any task may have truncated."""
        slot = self._slots[seed]
        threshold = max(
            (
                scores[slot].min()
                for scores, has_more in zip(self._scores, self._has_more)
                if has_more
            ),
            default=0,
        )
        merged_scores = np.concatenate([scores[slot] for scores in self._scores])
        row_nos, lengths = (
            np.concatenate(
                [values[indices[slot]] for values, indices in zip(column, self._places)]
            )
            for column in self._columns
        )
        order = np.lexsort((row_nos, -merged_scores))[
            : np.count_nonzero(merged_scores >= threshold)
        ]
        return Hits(row_nos[order], lengths[order])


class _TopKHits:
    """Tracks each seed's top ``depth`` hits as 64-bit keys that sort by score, with ties going to the earlier row."""

    def __init__(self, n_seeds: int, depth: int) -> None:
        self._depth, self._seen = depth, 0
        self._keys = np.zeros((n_seeds, depth + _TILE_ROWS), np.uint64)
        self._filled = np.zeros(n_seeds, np.intp)
        self._floors = np.full(n_seeds, -1, np.float32)

    def add(self, scores: np.ndarray) -> None:
        """Add the next tile's scores. Only those above a seed's last computed threshold can enter its top hits."""
        row_indices, seed_indices = np.divmod(
            np.flatnonzero(scores.T > self._floors), len(scores)
        )
        counts = np.bincount(seed_indices, minlength=len(scores))
        if (self._filled + counts).max() > self._keys.shape[1]:
            self._thin_out()
        score_bits = scores[seed_indices, row_indices].view(np.uint32)
        keys = score_bits.astype(np.uint64) << 32 | ~(row_indices + self._seen).astype(
            np.uint32
        )
        seed_order = np.argsort(
            seed_indices.astype(np.min_scalar_type(len(scores))), kind="stable"
        )
        ends = np.arange(1, len(scores) + 1) * self._keys.shape[1] - self._filled
        self._keys.ravel()[spans_to_indices(ends - counts, counts)] = keys.take(
            seed_order
        )
        self._filled += counts
        self._seen += scores.shape[1]

    def best(self) -> np.ndarray:
        """Return the top hits' keys, one row per seed, in no guaranteed order."""
        self._thin_out()
        return np.sort(self._keys[:, -self._depth :])[:, -self._seen :]

    def _thin_out(self) -> None:
        self._keys.partition(_TILE_ROWS)
        self._keys[:, :_TILE_ROWS] = 0
        self._filled[:] = self._depth
        self._floors = (
            (self._keys[:, _TILE_ROWS] >> 32).astype(np.uint32).view(np.float32)
        )


@dataclass(frozen=True)
class CorpusSearch:
    """Searches a materialised table of ``row_no``, ``ids`` and ``load``, scoring at most ``shard_tokens`` at once."""

    encoded: DataFrame
    analyzer: Analyzer
    statistics: CorpusStatistics
    shard_tokens: int

    def hits(self, seeds: Iterable[int], unused_rows: RowBitmap) -> BlockHits:
        """For each seed row number, return its length and its top-scoring neighbours among ``unused_rows``."""
        tile_load = min(self.shard_tokens, _TILE_LOAD)
        sc = self.encoded.sparkSession.sparkContext
        corpus_df = self.encoded.select("row_no", "ids", "load").coalesce(
            sc.defaultParallelism
        )
        depth = max(_HITS // corpus_df.rdd.getNumPartitions(), _HITS_PER_TASK)
        broadcast, seed_row_nos, seed_lengths = self._share(seeds, unused_rows)

        @releasing
        def search_partition(batches: Batches) -> Batches:
            term_chunks, offsets, candidates, analyzer, statistics = broadcast.value
            index = QueryIndex(np.concatenate(term_chunks), offsets, statistics)
            top_hits = _TopKHits(index.count, depth)
            row_nos = []
            lengths = []
            for tile in _iter_candidate_batches(batches, candidates, tile_load):
                ids, id_offsets = unpack_binary(tile["ids"], analyzer.dtype)
                top_hits.add(index.scores(*analyzer.terms(ids, id_offsets)))
                row_nos.append(tile["row_no"].to_numpy().copy())
                lengths.append(np.diff(id_offsets))
            if row_nos:
                yield _serialize_hits(
                    top_hits.best(), np.concatenate(row_nos), np.concatenate(lengths)
                )

        schema = "scores binary, places binary, row_nos binary, lengths binary, has_more boolean"
        release_memory()
        try:
            task_results = corpus_df.mapInArrow(search_partition, schema).toArrow()
        finally:
            broadcast.destroy()
        return BlockHits(seed_row_nos, seed_lengths, task_results)

    def _share(
        self, seeds: Iterable[int], unused_rows: RowBitmap
    ) -> tuple[Broadcast, list[int], list[int]]:
        """Broadcast the search inputs and return the broadcast with the seeds' row numbers and lengths.

        The query terms are neither copied nor retained here.
        """
        query_table = self._queries(seeds)
        term_chunks, offsets = zip(
            *(unpack_binary(chunk, "u4") for chunk in query_table["terms"].chunks)
        )
        queries = term_chunks, lengths_to_offsets(
            np.concatenate(list(map(np.diff, offsets)))
        )
        # Broadcast all large objects: anything captured in the task closure would stay on the executors after the search.
        broadcast = self.encoded.sparkSession.sparkContext.broadcast(
            (*queries, unused_rows, self.analyzer, self.statistics)
        )
        return (
            broadcast,
            query_table["row_no"].to_pylist(),
            query_table["length"].to_pylist(),
        )

    def _queries(self, seeds: Iterable[int]) -> pa.Table:
        analyzer = self.analyzer

        @releasing
        def analyze_partition(batches: Batches) -> Batches:
            for chunk in chunks(batches, "ids"):
                ids, offsets = unpack_binary(chunk["ids"], analyzer.dtype)
                terms = pack_binary(*extract_query_terms(*analyzer.terms(ids, offsets)))
                yield pa.record_batch(
                    {
                        "row_no": chunk["row_no"],
                        "length": np.diff(offsets),
                        "terms": terms,
                    }
                )

        seeds_df = self.encoded.select("row_no", "ids").filter(
            f"row_no IN ({', '.join(f'{seed}L' for seed in seeds)})"
        )
        return seeds_df.mapInArrow(
            analyze_partition, "row_no bigint, length bigint, terms binary"
        ).toArrow()


def _iter_candidate_batches(
    batches: Batches, candidates: RowBitmap, tile_load: int
) -> Batches:
    for batch in batches:
        candidate_batch = batch.filter(candidates.holds(batch["row_no"].to_numpy()))
        for chunk in split_batch_by_size(
            candidate_batch, candidate_batch["load"].to_numpy(), tile_load
        ):
            yield from (
                chunk.slice(start, _TILE_ROWS)
                for start in range(0, chunk.num_rows, _TILE_ROWS)
            )


def _serialize_hits(
    top_keys: np.ndarray, row_nos: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    row_indices = ~top_keys.astype(np.uint32)
    is_hit = np.zeros(len(row_nos), bool)
    is_hit[row_indices] = True
    arrays = {
        "scores": (top_keys >> 32).astype(np.uint32),
        "places": np.cumsum(is_hit, dtype=np.min_scalar_type(np.count_nonzero(is_hit)))[
            row_indices
        ]
        - 1,
        "row_nos": row_nos[is_hit],
        "lengths": lengths[is_hit],
    }
    has_more = top_keys.shape[1] < len(row_nos)
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in arrays.items()}
        | {"has_more": [has_more]}
    )
