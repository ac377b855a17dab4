"""Helpers for Arrow batch operators: size-bounded chunking, array-based tokenisation, and vector aggregation."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from visitcast.llm.documents import TEXT

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of times more memory than the input text.
_CHUNK_BYTES = 2 << 20
_BYTES_PER_ROW = 64
_VECTOR_SLICE = 1 << 13
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: ``codes`` indexes ``vocabulary`` and ``owners`` indexes the source texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer ``values`` by text, or count the words in each text if ``values`` is omitted."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
        len(texts),
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` hashes."""
    window_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for shift in range(window_size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[shift : shift + len(window_hashes)]
    return window_hashes


def releasing(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Wrap a task to release unused memory when it ends. Reused Python workers would otherwise stay at peak memory."""

    @wraps(task)
    def wrapper(batches: Batches) -> Batches:
        yield from task(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's allocator and the system allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = TEXT, limit: int = _CHUNK_BYTES
) -> Batches:
    """Split batches on row boundaries into chunks holding at most ``limit`` bytes of ``column``, plus one row."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        )


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int = _CHUNK_BYTES
) -> Batches:
    """Split a batch into chunks of about ``limit`` bytes, given each row's size in bytes."""
    byte_offsets = lengths_to_offsets(row_sizes + _BYTES_PER_ROW)[:-1]
    for start, stop in pairwise(
        [*find_run_starts(byte_offsets // limit), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts."""
    sorted_values = np.sort(values)
    run_starts = find_run_starts(sorted_values)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) spans into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, values)
    return (
        np.where(
            sorted_keys.take(indices, mode="clip") == values, indices, len(sorted_keys)
        )
        if len(sorted_keys)
        else indices
    )


def unpack_binary(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null string or binary values as a flat ``dtype`` array, with their offsets into it."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of adjacent offsets. Inverse of :func:`unpack_binary`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def sum_vectors(
    df: DataFrame, vector_fn: Callable[[Batches], np.ndarray | None], length: int
) -> np.ndarray:
    """Apply ``vector_fn`` to each partition and sum the resulting vectors, skipping ``None`` results.

    Vector slices are summed in separate tasks, so the driver collects only the total, whatever the partition count.
    """
    offsets = np.append(np.arange(0, length, _VECTOR_SLICE), length)

    def emit_slices(batches: Batches) -> Batches:
        vector = vector_fn(batches)
        if vector is not None:
            yield pa.record_batch(
                {
                    "first": offsets[:-1],
                    "part": pack_binary(vector.astype(np.float32), offsets),
                }
            )

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            unpack_binary(batch["part"], "f4")[0].reshape(batch.num_rows, -1)
            for batch in batches
        )
        slice_sum = sum(part.sum(axis=0, dtype=np.float64) for part in parts)
        yield pa.record_batch(
            {"first": [key[0].as_py()], "part": [slice_sum.tobytes()]}
        )

    schema = "first bigint, part binary"
    total = np.zeros(length)
    for start, part in (
        df.mapInArrow(releasing(emit_slices), schema)
        .groupBy("first")
        .applyInArrow(sum_slices, schema)
        .collect()
    ):
        total[start : start + _VECTOR_SLICE] = np.frombuffer(part)
    return total
