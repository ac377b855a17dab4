"""Score whole documents with a GRU language model trained on the corpus itself.

Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end token per document. In the network (see
:mod:`visitcast.llm.gru`), each of the most frequent words has its own token id, or unit; all other words are hashed
into shared buckets by their last two bytes. Within a bucket, words are weighted by their add-one smoothed counts
(masses), with one extra count reserved for unseen words, so probabilities sum to one over an open vocabulary.

Every training token is counted and trained on. The word counts stay in a DataFrame, and only a bounded number of the
most frequent words (the head) is sent to the tasks. Rarer words are looked up with a join, which frequent words
therefore cannot skew. Training is data-parallel: in each phase, every partition trains a replica of the network on a
new subset of its documents, and the replicas are averaged.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from visitcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    find_sorted_indices,
    hash_strings,
    split_words,
    sum_vectors,
    unpack_binary,
)
from visitcast.llm.documents import (
    DOC_ID,
    TEXT,
    document_id,
    uniform_hash,
    sanitize_text,
)
from visitcast.llm.gru import END, Network
from visitcast.operators.lookup import join_lookups, build_lookup
from visitcast.scratch import stage_to_parquet

_NUM_SUFFIX_BUCKETS = 509
_UNIT_TYPE = np.int16
# AdaGrad's initial sum of squared gradients, which keeps the first updates for rare words small.
_INITIAL_ACCUMULATOR = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Each of an epoch's ``phases`` uses more of the data than the previous one.

    ``head_words`` caps the number of word counts sent to each task. The ``shortlist`` is selected from those words.
    """

    hidden: int = 16
    shortlist: int = 3_500
    classes: int = 48
    window: int = 16
    learning_rate: float = 0.15
    epochs: int = 1
    phases: int = 4
    head_words: int = 1 << 19
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shortlist + _NUM_SUFFIX_BUCKETS >= np.iinfo(_UNIT_TYPE).max:
            raise ValueError("The shortlist may hold 32,000 words at most")


class _EncodedTexts(NamedTuple):
    """Token ids for a batch of texts, including end tokens, with per-text statistics from the head word counts."""

    units: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray
    log_masses: np.ndarray
    rare: pa.Array


@dataclass(frozen=True)
class Lexicon:
    """Head word counts sorted by hash, the mappings from words to token ids, and training corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    unit_masses: np.ndarray
    n_documents: int
    n_tokens: int
    n_types: int

    def tokens(self, texts: pa.Array) -> _EncodedTexts:
        """Encode texts as token ids.

        Words outside the head are listed in ``rare`` and excluded from ``n_known`` and ``log_masses``.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary).view(np.int64)
        # Search in sorted order for better CPU cache locality.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.intp)
        indices[order] = find_sorted_indices(self.hashes, hashes[order])
        in_head = indices < len(self.hashes)
        token_ids = self.ending_units[_hash_suffixes(words.vocabulary)]
        log_counts = np.zeros(len(hashes))
        token_ids[in_head] = self.word_units[indices[in_head]]
        log_counts[in_head] = np.log10(self.counts[indices[in_head]] + 1)

        n_words = words.per_text()
        rare_indices = np.flatnonzero(~in_head[words.codes])
        n_rare = np.bincount(words.owners[rare_indices], minlength=len(texts))
        return _EncodedTexts(
            np.insert(token_ids[words.codes], np.cumsum(n_words), END),
            n_words + 1,
            n_words - n_rare + (self.n_documents > 0),
            np.bincount(words.owners, log_counts[words.codes], len(texts))
            + np.log10(self.n_documents + 1),
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), hashes[words.codes[rare_indices]]
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its lexicon, and a DataFrame with the ``count`` of every training ``word``."""

    network: Network
    lexicon: Lexicon
    counts: DataFrame


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train the language model on all documents.

    Null text is treated as empty, and duplicate rows are each counted. Empty input gives a uniform model.
    """
    texts = docs.select(document_id(), sanitize_text())
    partial_counts = texts.select(TEXT).mapInArrow(
        _count_words, "word bigint, ending smallint, count bigint"
    )
    counts = stage_to_parquet(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    lexicon = _build_lexicon(counts, docs.count(), config)
    return LanguageModel(_train(texts, lexicon, config), lexicon, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the full text, without
    truncation, and ``base_score`` is the same under an add-one smoothed unigram baseline. Null or empty text is scored
    as a single end token. Duplicate rows and rows with a null id are scored normally. Empty input gives an empty result.
    """
    network, lexicon = model.network, model.lexicon
    log_token_counts = np.log10(lexicon.unit_masses)

    def score_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            *arrays, rare_hashes = zip(
                *(lexicon.tokens(chunk[TEXT]) for chunk in chunks([batch]))
            )
            token_ids, n_tokens, n_known, log_counts = map(np.concatenate, arrays)
            offsets = lengths_to_offsets(n_tokens)
            log_probs = network.log_likelihoods(token_ids, offsets) / np.log(10)
            yield pa.record_batch(
                {
                    DOC_ID: batch[DOC_ID],
                    "n_tokens": n_tokens,
                    "n_known": n_known,
                    "log_masses": log_counts,
                    "per_mass": log_probs
                    - np.add.reduceat(log_token_counts[token_ids], offsets[:-1]),
                    "rare": pa.concat_arrays(rare_hashes),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_masses double, per_mass double, rare array<bigint>"
    scored = docs.select(document_id(), sanitize_text()).mapInArrow(
        score_partition, schema
    )
    partial_scores = stage_to_parquet(
        scored.withColumn("row_no", monotonically_increasing_id()), "partial-scores"
    )
    rare_words = join_lookups(
        partial_scores.select("row_no", explode("rare").alias("word")),
        build_lookup(model.counts.drop("ending"), "word"),
    )
    rare_sums = rare_words.groupBy("row_no").agg(
        count("count").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_masses"),
    )
    log_counts = col("log_masses") + coalesce("rare_masses", lit(0.0))
    return partial_scores.join(rare_sums, "row_no", "left").select(
        DOC_ID,
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * float(np.log10(lexicon.n_tokens + lexicon.n_types + 1))
        ).alias("base_score"),
        (log_counts + col("per_mass")).alias("score"),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (
        (prev_byte.astype(np.int32) * 151 + last_byte) % _NUM_SUFFIX_BUCKETS
    ).astype(_UNIT_TYPE)


def _count_words(batches: Batches) -> Batches:
    def count_chunk(texts: pa.Array) -> pa.Table:
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary).view(np.int64)
        return pa.table(
            {
                "word": hashes,
                "ending": _hash_suffixes(words.vocabulary),
                "count": np.bincount(words.codes),
            }
        )

    for batch in filter(len, batches):
        chunk_counts = pa.concat_tables(
            count_chunk(chunk[TEXT]) for chunk in chunks([batch])
        )
        merged = chunk_counts.group_by(["word", "ending"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from merged.rename_columns({"count_sum": "count"}).to_batches()


def _build_lexicon(
    counts: DataFrame, n_documents: int, config: TrainingConfig
) -> Lexicon:
    # The histogram is safe to collect: N tokens produce fewer than sqrt(2 N) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    n_words = histogram["words"].to_numpy()
    count_cutoff = int(
        frequencies[np.cumsum(n_words) > config.head_words].max(initial=0)
    )
    head = counts.filter(col("count") > count_cutoff).toArrow().sort_by("word")
    hashes, suffix_buckets, head_counts = (
        head[name].to_numpy() for name in ("word", "ending", "count")
    )

    bucket_counts = np.ones(_NUM_SUFFIX_BUCKETS)
    for bucket, smoothed_count in (
        counts.groupBy("ending").agg(F.sum(col("count") + 1)).collect()
    ):
        bucket_counts[bucket] += smoothed_count
    shortlist = np.argsort(-head_counts, kind="stable")[: config.shortlist]
    np.subtract.at(bucket_counts, suffix_buckets[shortlist], head_counts[shortlist] + 1)

    # Assign the ids after END by descending smoothed count, so each class contains tokens of similar frequency.
    token_counts = np.concatenate([bucket_counts, head_counts[shortlist] + 1])
    order = np.argsort(-token_counts, kind="stable")
    token_ids = (np.argsort(order) + 1).astype(_UNIT_TYPE)
    word_token_ids = token_ids[suffix_buckets]
    word_token_ids[shortlist] = token_ids[_NUM_SUFFIX_BUCKETS:]
    return Lexicon(
        hashes,
        head_counts,
        word_token_ids,
        ending_units=token_ids[:_NUM_SUFFIX_BUCKETS],
        unit_masses=np.concatenate([[n_documents + 1], token_counts[order]]),
        n_documents=n_documents,
        n_tokens=int(frequencies @ n_words) + n_documents,
        n_types=int(n_words.sum()) + (n_documents > 0),
    )


def _train(texts: DataFrame, lexicon: Lexicon, config: TrainingConfig) -> Network:
    network = Network.untrained(
        config.hidden, config.classes, lexicon.unit_masses, config.seed
    )
    accumulator = np.full_like(network.flat, _INITIAL_ACCUMULATOR)
    for epoch in range(config.epochs):
        split_key = uniform_hash(
            lit(config.seed), lit(epoch), col(DOC_ID), octet_length(TEXT)
        )
        for low, high in pairwise((np.linspace(0, 1, config.phases + 1) ** 2).tolist()):
            phase_texts = texts.filter((split_key >= low) & (split_key < high)).select(
                TEXT
            )
            network, accumulator = _train_and_average(
                phase_texts, lexicon, network, accumulator, config
            )
    return network


def _train_and_average(
    texts: DataFrame,
    lexicon: Lexicon,
    network: Network,
    accumulator: np.ndarray,
    config: TrainingConfig,
) -> tuple[Network, np.ndarray]:
    """Train one replica per partition, then average the parameters and AdaGrad state, weighted by token count."""

    def train_partition(batches: Batches) -> np.ndarray | None:
        replica = network.with_parameters(network.flat.copy())
        replica_accumulator = accumulator.copy()
        n_tokens = 0
        for batch in filter(len, batches):
            token_ids = np.concatenate(
                [lexicon.tokens(chunk[TEXT]).units for chunk in chunks([batch])]
            )
            replica.train(
                token_ids, replica_accumulator, config.window, config.learning_rate
            )
            n_tokens += len(token_ids)
        return (
            np.concatenate([replica.flat, replica_accumulator, [1]]) * n_tokens
            if n_tokens
            else None
        )

    weighted_sum = sum_vectors(texts, train_partition, 2 * len(accumulator) + 1)
    if not weighted_sum[-1]:
        return network, accumulator
    params, accumulator = np.split(
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32), 2
    )
    return network.with_parameters(params), accumulator
