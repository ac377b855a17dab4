"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature for each text's set of word shingles. Identical sets are merged into one node.
2. Put nodes that match on an entire signature band in the same LSH bucket.
3. Compare signatures within each bucket. The resulting connected components are the candidate clusters.
4. Verify edges within each cluster against the full shingle sets. Only these candidate texts are ever shuffled.

Steps 3 and 4 use :mod:`visitcast.llm.set_groups`, so no bucket or cluster is capped, sampled or expanded into pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from visitcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    distinct,
    releasing,
    split_words,
    rolling_hashes,
)
from visitcast.llm.documents import (
    DOC_ID,
    TEXT,
    document_id,
    join_lookup,
    materialize,
    sanitize_text,
)
from visitcast.llm.set_groups import JaccardMatcher, components_within_groups
from visitcast.operators.lookup import join_lookups, build_lookup
from visitcast.scratch import stage_to_parquet

# Probability that signature verification rejects a pair whose similarity is exactly at the threshold.
_VERIFICATION_MISS_RATE = 1e-7
_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class MinHash:
    """MinHash settings for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands: by default 5 in 100,000 at 0.8
    and 4 in 10 million at 0.85. ``block_members`` bounds the work per comparison and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    seed: int = 0
    block_members: int = 1_024

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return distinct 64-bit shingle hashes per ASCII-lowercased text. Texts with too few words get one shingle."""
        words = split_words(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        shingles = rolling_hashes(hashes, width)
        return [
            (
                distinct(shingles[start : stop - width + 1])
                if stop - start >= width
                else rolling_hashes(hashes[start:stop], max(stop - start, 1))
            )
            for start, stop in pairwise(lengths_to_offsets(words.per_text()).tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute signatures with multiply-add hashes. Low bits encode the position, so signatures are also sets."""
        num_hashes = self.bands * self.rows
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_hashes, 1), dtype=np.uint32
        )
        multipliers |= 1
        min_hashes = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            keys = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                hashed += addends
                np.minimum(signature, hashed.min(axis=1), out=signature)
        return (
            min_hashes << num_hashes.bit_length()
            | np.arange(num_hashes, dtype=np.uint32)
        ).view(np.int32)

    def agreements_needed(self) -> int:
        """Return how many MinHash values two signatures must share to qualify for the exact comparison."""
        num_hashes = self.bands * self.rows
        p = self.threshold
        binomial_pmf = (
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= _VERIFICATION_MISS_RATE for cdf in accumulate(binomial_pmf))


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Null, empty or blank text has no shingles and matches nothing. Each row is evaluated on its own text, so duplicate
    rows get the same result. A component's id is null only if it has no non-null id. Empty input produces an empty
    result.
    """
    component_id = col("keeper.doc_id")
    return _with_representatives(docs, minhash).select(
        DOC_ID,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(DOC_ID)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` component, with all its columns.

    Rows with identical id and text are deduplicated to one, even if the text has no words.
    """
    decisions = (
        _with_representatives(docs, minhash)
        .groupBy(DOC_ID, "text_hash")
        .agg(
            F.max(col("keeper") == _dedup_sort_key()).alias("stays"),
            count("*").alias("repeats"),
        )
    )
    duplicates = materialize(decisions.filter("NOT stays OR repeats > 1"))
    flagged = join_lookup(
        docs, duplicates, doc_id=document_id(), text_hash=_text_hash()
    )
    deduplicated = flagged.filter("stays IS NULL")
    if not duplicates.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates([DOC_ID, "text_hash"])
        )
    return deduplicated.select("row.*")


def _text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("text_hash")


def _dedup_sort_key() -> Column:
    """Build a key that is shared only by exact duplicates and sorts the row to keep first."""
    return struct(col(DOC_ID).isNull().alias("unnamed"), DOC_ID, "text_hash")


def _with_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and the component representative (``keeper``) per input row."""
    texts = docs.select(document_id(), _text_hash(), sanitize_text())
    signatures = stage_to_parquet(
        _compute_signatures(texts, minhash).withColumn(
            "row_no", monotonically_increasing_id()
        ),
        "signatures",
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(
            F.min("row_no").alias("node"),
            F.min(_dedup_sort_key()).alias("keeper"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )
    nodes = stage_to_parquet(distinct_sets, "distinct-sets")
    components = _verify_candidates(
        texts, nodes, _find_candidate_clusters(nodes, minhash), minhash
    )

    labelled = nodes.join(_with_root_nodes(components), "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    labelled = materialize(
        labelled.select(
            "digest", "keeper", coalesce("component", "node").alias("component")
        )
    )
    representatives = materialize(
        labelled.groupBy("component").agg(F.min("keeper").alias("keeper"))
    )
    by_digest = materialize(
        join_lookups(
            labelled.drop("keeper"), build_lookup(representatives, "component")
        ).drop("component")
    )
    return join_lookups(
        signatures.drop("signature"), build_lookup(by_digest, "digest")
    ).select(
        DOC_ID,
        "text_hash",
        "n_shingles",
        coalesce("keeper", _dedup_sort_key()).alias("keeper"),
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @releasing
    def hash_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            shingle_sets = minhash.shingle_sets(chunk[TEXT])
            yield pa.record_batch(
                {
                    DOC_ID: chunk[DOC_ID],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in minhash.signatures(shingle_sets)
                    ],
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature binary",
    )


def _find_candidate_clusters(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Find connected components of nodes that share an LSH bucket and enough signature values."""
    num_hashes = minhash.bands * minhash.rows
    band_bytes = 4 * minhash.rows
    band_keys = (
        xxhash64(substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(minhash.bands)
    )
    node_buckets = nodes.select("node", explode(array(*band_keys)).alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        count("*").alias("nodes"), bit_xor(xxhash64("node")).alias("group")
    )
    # Near duplicates collide in many bands, so deduplicate buckets that contain the same nodes.
    distinct_buckets = materialize(
        buckets.filter("nodes > 1")
        .groupBy("group")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates = join_lookups(
        node_buckets, build_lookup(distinct_buckets, "bucket")
    ).filter("group IS NOT NULL")
    members = materialize(
        candidates.select("group", "node", lit(num_hashes).cast("bigint").alias("size"))
    )

    min_matches = minhash.agreements_needed()
    matcher = JaccardMatcher(
        _decode_signatures,
        Fraction(min_matches, 2 * num_hashes - min_matches),
        minhash.block_members,
    )
    return components_within_groups(
        members, nodes.selectExpr("node", "signature AS content"), matcher
    )


def _decode_signatures(signatures: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(signature, np.int32) for signature in signatures.to_pylist()]


def _verify_candidates(
    texts: DataFrame, nodes: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find connected components within each candidate cluster using exact Jaccard similarity."""
    clustered_nodes = nodes.join(_with_root_nodes(clusters), "node")
    members = materialize(
        clustered_nodes.selectExpr("component AS group", "node", "size", "keeper.*")
    )
    texts_with_nodes = join_lookups(
        texts,
        build_lookup(members.select(DOC_ID, "text_hash", "node"), DOC_ID, "text_hash"),
    )
    contents = (
        texts_with_nodes.filter("node IS NOT NULL")
        .selectExpr("node", "text AS content")
        .dropDuplicates(["node"])
    )
    threshold = Fraction(minhash.threshold).limit_denominator(1_000_000)
    matcher = JaccardMatcher(minhash.shingle_sets, threshold, minhash.block_members)
    return components_within_groups(
        members.select("group", "node", "size"),
        stage_to_parquet(contents, "candidates"),
        matcher,
    )


def _with_root_nodes(components: DataFrame) -> DataFrame:
    """Add a row for each component's root, which is its smallest node."""
    return components.union(
        components.selectExpr("component AS node", "component").distinct()
    )
