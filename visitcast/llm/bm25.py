"""BM25 over tokenised documents: term hashing, corpus-wide statistics, and inverted indexes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from visitcast.llm.batches import (
    Batches,
    chunks,
    distinct,
    find_sorted_indices,
    find_run_starts,
    spans_to_indices,
    sum_vectors,
    count_values,
    unpack_binary,
)
from visitcast.llm.tokens import Vocabulary, token_ids

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Terms are 32-bit hashes. Document frequencies are bucketed by hash prefix, so the table does not grow with the corpus.
_FREQUENCY_BITS = 20
# Terms matching more than this fraction of query-document pairs are faster to score by matrix multiplication than
# through postings lists. The number of matrix terms is capped; all other terms are scored from postings in batches.
_COMMON_SHARE = 1 / 500
_MATRIX_TERMS = 2048
_POSTINGS_AT_ONCE = 1 << 16
# For terms in more than this fraction of queries, a bitmap over the queries is smaller and faster than a postings list.
_BITMAP_SHARE, _BITMAPS_AT_ONCE = 1 / 32, 32
# Queries are indexed one hash range at a time, to limit how many terms are sorted at once.
_RANGE_BITS = 4


@dataclass(frozen=True)
class Analyzer:
    """Merges subword tokens into one term per word, so texts do not need to be tokenised again."""

    dtype: np.dtype
    starts_word: np.ndarray
    ends_word: np.ndarray
    token_hashes: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Analyzer":
        """Build an analyzer from the vocabulary's word boundary markers. Without markers, each token is a term."""
        starts_word, ends_word = np.zeros((2, vocabulary.size), bool)
        for token, token_id in token_ids(vocabulary.definition).items():
            starts_word[token_id], ends_word[token_id] = token.startswith(
                ("Ġ", "Ċ", "▁")
            ), token.endswith("</w>")
        if ends_word.any() or not starts_word.any():
            starts_word[:] = not ends_word.any()
        hashes = np.random.default_rng(0).integers(
            1 << 32, size=vocabulary.size, dtype=np.uint32
        )
        return cls(vocabulary.dtype, starts_word, ends_word, hashes)

    def terms(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ids to term hashes and per-document offsets. Each document must have at least one token."""
        is_word_start = self.starts_word[ids]
        is_word_start[1:] |= self.ends_word[ids[:-1]]
        is_word_start[offsets[:-1]] = True
        hashes = self.token_hashes[ids]
        # Mix each token's hash with the previous one in the word, so the term hash depends on token order.
        hashes[1:] ^= (hashes[:-1] >> 7) * ~is_word_start[1:]
        word_starts = np.flatnonzero(is_word_start)
        prefix_sums = np.cumsum(hashes, dtype=np.uint32)[
            np.append(word_starts[1:], len(ids)) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint32(0)), np.searchsorted(
            word_starts, offsets
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide IDF and mean document length, which keep term weights consistent across shards."""

    inverse_frequency: np.ndarray
    mean_terms: float


def compute_corpus_statistics(
    encoded_df: DataFrame, analyzer: Analyzer, n_docs: int, terms: int
) -> CorpusStatistics:
    """Compute IDF and mean document length for a DataFrame with an ``ids`` column and ``terms`` terms in total."""

    def count_doc_freqs(batches: Batches) -> np.ndarray:
        frequencies = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for chunk in chunks(batches, "ids"):
            posting_terms, _, _ = _build_postings(
                *analyzer.terms(*unpack_binary(chunk["ids"], analyzer.dtype))
            )
            np.add.at(frequencies, posting_terms >> (32 - _FREQUENCY_BITS), 1)
        return frequencies

    doc_freqs = sum_vectors(
        encoded_df.select("ids"), count_doc_freqs, 1 << _FREQUENCY_BITS
    ).clip(max=n_docs)
    inverse_frequency = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        inverse_frequency.astype(np.float32), terms / max(n_docs, 1)
    )


class InvertedIndex:
    """BM25-weighted postings for one shard's documents, which are numbered from 0."""

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ) -> None:
        self.terms, self.bounds = terms, offsets
        posting_terms, self.documents, term_freqs = _build_postings(terms, offsets)
        self.firsts = find_run_starts(posting_terms)
        self.vocabulary = posting_terms[self.firsts]
        self.holders = np.diff(self.firsts, append=len(posting_terms))
        self.rarity = statistics.inverse_frequency[
            self.vocabulary >> (32 - _FREQUENCY_BITS)
        ]
        self.weights = _compute_bm25_weights(
            np.repeat(self.rarity, self.holders),
            term_freqs,
            self.documents,
            offsets,
            statistics,
        )

    def neighbours(
        self, seed: int, available_tokens: np.ndarray, wanted: int
    ) -> np.ndarray:
        """Return documents that share terms with ``seed`` and have tokens available, by descending score, then index.

        The query uses every term of the seed. Results are truncated once their available tokens add up to ``wanted``.
        """
        query = np.searchsorted(
            self.vocabulary,
            distinct(self.terms[self.bounds[seed] : self.bounds[seed + 1]]),
        )
        postings = spans_to_indices(self.firsts[query], self.holders[query])
        scores = np.bincount(
            self.documents[postings], self.weights[postings], len(available_tokens)
        )
        matches = np.flatnonzero((scores > 0) & (available_tokens > 0))
        ranked = matches[np.argsort(-scores[matches], kind="stable")]
        return ranked[
            : np.searchsorted(np.cumsum(available_tokens[ranked]), wanted) + 1
        ]


class QueryIndex:
    """Inverted index over a block of ``count`` queries, used to score a stream of documents in small batches."""

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ) -> None:
        self.count = len(offsets) - 1
        self.statistics = statistics
        range_ids = (terms >> (32 - _RANGE_BITS)).astype(np.uint8)
        range_postings = (
            _group_queries_by_term(
                terms, offsets, np.flatnonzero(range_ids == range_id)
            )
            for range_id in range(1 << _RANGE_BITS)
        )
        self.vocabulary, self.askers, self.queries = map(
            np.concatenate, zip(*range_postings)
        )
        self.firsts = (
            np.cumsum(self.askers, dtype=np.min_scalar_type(-len(terms) - 1))
            - self.askers
        )
        self.rarity = statistics.inverse_frequency[
            self.vocabulary >> (32 - _FREQUENCY_BITS)
        ]

        frequent_terms = np.flatnonzero(self.askers > _COMMON_SHARE * self.count)
        match_rates = np.minimum(
            self.askers[frequent_terms] / self.count, _BITMAP_SHARE
        ) * np.exp(-self.rarity[frequent_terms])
        matrix_terms = frequent_terms[
            np.argsort(-match_rates, kind="stable")[
                : min(np.sum(match_rates > _COMMON_SHARE), _MATRIX_TERMS)
            ]
        ]
        bitmap_terms = np.append(
            matrix_terms,
            np.setdiff1d(
                np.flatnonzero(self.askers > _BITMAP_SHARE * self.count + 1),
                matrix_terms,
            ),
        )
        self.slots = np.full(len(self.vocabulary), -1, np.int32)
        self.slots[bitmap_terms] = np.arange(len(bitmap_terms))
        self.bitmaps = np.vstack(
            [
                self._bitmaps_of(chunk)
                for chunk in np.array_split(bitmap_terms, 1 << _RANGE_BITS)
            ]
        )
        self.matrix = np.unpackbits(self.bitmaps[: len(matrix_terms)], axis=1).astype(
            np.float32
        )

    def scores(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score documents on all their terms, returning one row per query and one column per document."""
        posting_terms, doc_indices, term_freqs = _build_postings(terms, offsets)
        run_starts = find_run_starts(posting_terms)
        term_indices = np.repeat(
            find_sorted_indices(self.vocabulary, posting_terms[run_starts]),
            np.diff(run_starts, append=len(posting_terms)),
        )
        matched = np.flatnonzero(term_indices < len(self.vocabulary))
        term_indices = term_indices[matched]
        doc_indices = doc_indices[matched]
        # An unpickled array propagates its own dtype instance, which makes np.add.at many times slower; cast to avoid it.
        weights = _compute_bm25_weights(
            self.rarity[term_indices],
            term_freqs[matched],
            doc_indices,
            offsets,
            self.statistics,
        ).astype(np.float32)

        slots, (n_matrix_terms, n_query_cols) = (
            self.slots[term_indices],
            self.matrix.shape,
        )
        matrix_postings = np.flatnonzero((slots >= 0) & (slots < n_matrix_terms))
        sparse_postings = np.flatnonzero(slots < 0)
        doc_weights = np.zeros((len(offsets) - 1, n_matrix_terms), np.float32)
        doc_weights[doc_indices[matrix_postings], slots[matrix_postings]] = weights[
            matrix_postings
        ]
        scores = doc_weights @ self.matrix

        bitmap_postings = np.flatnonzero(slots >= n_matrix_terms)
        bitmap_postings = bitmap_postings[
            np.argsort(
                doc_indices[bitmap_postings].astype(
                    np.min_scalar_type(len(doc_weights))
                ),
                kind="stable",
            )
        ]
        self._add_bitmaps(
            scores,
            doc_indices[bitmap_postings],
            slots[bitmap_postings],
            weights[bitmap_postings],
        )

        chunk_starts = find_run_starts(
            np.cumsum(self.askers[term_indices[sparse_postings]]) // _POSTINGS_AT_ONCE
        )
        for start, stop in pairwise([*chunk_starts, len(sparse_postings)]):
            chunk = sparse_postings[start:stop]
            query_counts = self.askers[term_indices[chunk]].astype(np.intp)
            flat_indices = (doc_indices[chunk] * np.intp(n_query_cols)).repeat(
                query_counts
            )
            flat_indices += self.queries.take(
                spans_to_indices(self.firsts[term_indices[chunk]], query_counts)
            )
            np.add.at(scores.ravel(), flat_indices, weights[chunk].repeat(query_counts))
        return scores[:, : self.count].T

    def _bitmaps_of(self, term_indices: np.ndarray) -> np.ndarray:
        mask = np.zeros((len(term_indices), self.count), bool)
        query_counts = self.askers[term_indices]
        mask[
            np.arange(len(term_indices)).repeat(query_counts),
            self.queries[spans_to_indices(self.firsts[term_indices], query_counts)],
        ] = True
        return np.packbits(mask, axis=1)

    def _add_bitmaps(
        self,
        scores: np.ndarray,
        doc_indices: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each weight to its document's scores for the queries in its bitmap. ``doc_indices`` must be sorted."""
        unpack_buffer = np.empty((_BITMAPS_AT_ONCE, scores.shape[1]), np.float32)
        for run_start, run_stop in pairwise(
            [*find_run_starts(doc_indices).tolist(), len(doc_indices)]
        ):
            doc_scores = scores[doc_indices[run_start]]
            for start in range(run_start, run_stop, _BITMAPS_AT_ONCE):
                chunk = slice(start, min(start + _BITMAPS_AT_ONCE, run_stop))
                bits = unpack_buffer[: chunk.stop - start]
                bits.ravel()[:] = np.unpackbits(self.bitmaps.take(slots[chunk], axis=0))
                doc_scores += weights[chunk].dot(bits)


def extract_query_terms(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct terms in ascending order, with per-document offsets."""
    doc_prefixes = np.arange(len(offsets), dtype=np.uint64) << 32
    pairs = distinct(np.repeat(doc_prefixes[:-1], np.diff(offsets)) | terms)
    return pairs.astype(np.uint32), np.searchsorted(pairs, doc_prefixes)


def _group_queries_by_term(
    terms: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms at ``indices``, the number of queries containing each, and those queries."""
    posting_terms, queries, _ = _build_postings(
        terms[indices], np.searchsorted(indices, offsets)
    )
    run_starts = find_run_starts(posting_terms)
    index_dtype = np.min_scalar_type(len(offsets))
    return (
        posting_terms[run_starts],
        np.diff(run_starts, append=len(posting_terms)).astype(np.int32),
        queries.astype(index_dtype),
    )


def _compute_bm25_weights(
    idf: np.ndarray,
    term_freqs: np.ndarray,
    doc_indices: np.ndarray,
    offsets: np.ndarray,
    statistics: CorpusStatistics,
) -> np.ndarray:
    """Return the BM25 weight of each posting."""
    length_norms = (K1 * (1 - B + B * np.diff(offsets) / statistics.mean_terms)).astype(
        np.float32
    )
    term_freqs = term_freqs.astype(np.float32)
    return idf * term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_indices])


def _build_postings(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, document) pairs, sorted by term, with their term frequencies."""
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets)
    )
    pairs, term_freqs = count_values(terms.astype(np.uint64) << 32 | doc_indices)
    return (pairs >> 32).astype(np.uint32), pairs.astype(np.int32), term_freqs
