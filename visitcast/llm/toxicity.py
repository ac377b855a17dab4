"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions in addition to per-term weights. Unlike a linear model, it can therefore score
an insult as toxic when it co-occurs with the mention of a group and as harmless otherwise.

A text's terms are its distinct lowercased words and their five-character prefixes, which approximate stems. Terms are
hashed into a fixed number of buckets with no vocabulary pruning. The model is trained on a bounded sample of labelled
rows and then scores full texts in a single pass without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from visitcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    distinct,
    find_sorted_indices,
    hash_strings,
    pack_binary,
    split_words,
    unpack_binary,
)
from visitcast.llm.documents import DOC_ID, TEXT, document_id, sanitize_text
from visitcast.llm.factorization import (
    FactorizationMachine,
    OptimizerConfig,
    fit_factorization_machine,
)

_STEM_LENGTH = 5
_TERM_HASH_BITS = 22
_DISCRIMINATIVE_LOG_RATIO = 4.5
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_PUNCTUATION_AS_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. At most ``max_rows`` labelled ids are sampled, and all terms in their texts are features."""

    max_rows: int = 50_000
    learning: OptimizerConfig = OptimizerConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its vocabulary of term hashes, in ascending order."""

    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1. Features come from the text only.

    Rows with a null id or label are skipped, and examples are deduplicated by text and label. With fewer than two
    classes, the model predicts the smoothed fraction of toxic rows for every text.
    """
    valid_labels = labels.select(document_id(), col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample = valid_labels.orderBy(xxhash64(DOC_ID), "toxic").limit(config.max_rows)
    labelled = docs.select(document_id(), sanitize_text()).join(
        broadcast(sample), DOC_ID
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            row_indices, terms = _extract_terms(chunk[TEXT])
            yield chunk.drop_columns(TEXT).append_column(
                "terms", _to_list_array(row_indices, terms, chunk.num_rows)
            )

    tokenized = labelled.select(
        "toxic", xxhash64(TEXT).alias("text_hash"), TEXT
    ).mapInArrow(tokenize_batches, "toxic int, text_hash bigint, terms array<int>")
    examples = tokenized.dropDuplicates(["toxic", "text_hash"]).orderBy(
        "text_hash", "toxic"
    )
    train_table = examples.limit(config.max_rows).toArrow()
    terms, scales = _compute_term_scales(train_table)
    term_to_index = np.zeros(1 << _TERM_HASH_BITS, np.int32)
    term_to_index[terms] = np.arange(len(terms))
    features = term_to_index[pc.list_flatten(train_table["terms"])]
    lengths = pc.list_value_length(train_table["terms"]).to_numpy()
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            features, lengths, train_table["toxic"].to_numpy(), scales, config.learning
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each input row.

    Null and empty texts score the same as a text with no known terms. Identical texts get identical scores, null ids
    are preserved, and empty input produces an empty result.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            scores = model.machine.probabilities(
                *_extract_terms(chunk[TEXT], among=model.terms), chunk.num_rows
            )
            yield pa.record_batch({DOC_ID: chunk[DOC_ID], "score": scores})

    return docs.select(document_id(), sanitize_text()).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _extract_terms(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term hash) pairs as two arrays.

    If a sorted vocabulary is passed as ``among``, drop unknown terms and return vocabulary indices instead of hashes.
    """
    data, offsets = unpack_binary(texts)
    words = split_words(
        pack_binary(_PUNCTUATION_AS_SPACE.take(data), offsets).view(pa.string())
    )
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _OTHER_PUNCTUATION)
    pairs = []
    for tokens in (normalized, pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)):
        terms = (hash_strings(tokens) >> (64 - _TERM_HASH_BITS)).astype(np.int64)
        selection = slice(None)
        if among is not None:
            terms = find_sorted_indices(among, terms)
            selection = np.flatnonzero((terms < len(among))[words.codes])
        pairs.append(words.owners[selection] << 32 | terms[words.codes[selection]])
    unique_pairs = distinct(np.concatenate(pairs))
    return unique_pairs >> 32, unique_pairs.astype(np.int32)


def _to_list_array(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)),
        values.astype(np.int32),
    )


def _compute_term_scales(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed terms and a scale factor for each term's linear weight.

    The scale grows with the term's absolute log ratio between the classes, so a discriminative term needs a smaller
    weight than a weakly associated one and incurs a lower regularization penalty. Pairwise interactions are not scaled.
    No terms are returned unless both classes are present, since there is nothing to discriminate.
    """
    clean_counts, toxic_counts = counts = np.zeros((2, 1 << _TERM_HASH_BITS), np.int64)
    for batch in examples.to_batches():
        for label, class_counts in enumerate(counts):
            np.add.at(
                class_counts,
                batch["terms"]
                .filter(pc.equal(batch["toxic"], label))
                .flatten()
                .to_numpy(),
                1,
            )
    terms = np.flatnonzero(counts.any(axis=0) & clean_counts.any() & toxic_counts.any())
    toxic_prior = (examples["toxic"].to_numpy().sum() + 0.5) / (examples.num_rows + 1)
    # Discount one document per term so that a word seen only once does not appear to predict its document's label.
    clean_counts, toxic_counts = counts[:, terms] * (
        1 - 1 / counts[:, terms].sum(axis=0)
    )
    strength = (
        np.abs(
            np.log(
                (toxic_counts / toxic_prior + 1)
                / (clean_counts / (1 - toxic_prior) + 1)
            )
        )
        + 0.5
    )
    strength_cap = min(strength.max(initial=0.5), _DISCRIMINATIVE_LOG_RATIO)
    return terms, np.minimum(strength / strength_cap, 1).astype(np.float32) ** 2
