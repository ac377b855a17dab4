"""Tests that retrieval matches brute-force BM25 and that packed sequences round-trip exactly."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict
from importlib import import_module

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import get_physical_plan, settings, table
from visitcast.llm.batches import lengths_to_offsets
from visitcast.llm.bm25 import (
    Analyzer,
    CorpusStatistics,
    InvertedIndex,
    QueryIndex,
    compute_corpus_statistics,
)
from visitcast.llm.corpus_search import CorpusSearch, RowBitmap
from visitcast.llm.packing import assemble_sequences, pack_by_retrieval
from visitcast.llm.tokens import Vocabulary
from visitcast.scratch import checkpoint

TOPICS = ("bd", "fg", "kl", "mn")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def encode_texts(vocabulary, texts):
    encodings = vocabulary.tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def reassemble_ids(pieces, key_col, offset_col):
    """Concatenate the pieces' token ids per ``key_col``, asserting that the pieces are contiguous."""
    ids_by_key = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == len(ids_by_key[piece[key_col]])
            and len(piece.ids) == 4 * piece.length > 0
        )
        ids_by_key[piece[key_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    return ids_by_key


def brute_force_bm25(bags):
    """Compute all-pairs BM25 scores from bags of words, with one row per query document."""
    doc_freqs = Counter(word for bag in bags for word in bag)
    n_terms = sum(bag.total() for bag in bags)
    idf = {
        word: math.log(1 + (len(bags) - count + 0.5) / (count + 0.5))
        for word, count in doc_freqs.items()
    }

    def score(query, bag):
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() * len(bags) / n_terms)
        return sum(
            idf[word] * bag[word] * 2.2 / (bag[word] + length_norm) for word in query
        )

    return np.array([[score(query, bag) for bag in bags] for query in bags])


def test_neighbour_ranking_matches_brute_force_bm25(spark, vocabulary):
    texts = [
        generate_text(seed, 100 + 9 * seed, "bdk").replace(".", "")
        for seed in range(40)
    ]
    bags = [Counter([*text.split(), None]) for text in texts]
    doc_freqs = Counter(word for bag in bags for word in bag)
    n_terms = sum(bag.total() for bag in bags)

    def score(bag):
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() * len(bags) / n_terms)
        idf = {
            word: math.log(
                1 + (len(bags) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            for word in bags[39]
        }
        return sum(
            weight * bag[word] * 2.2 / (bag[word] + length_norm)
            for word, weight in idf.items()
        )

    analyzer = Analyzer.of(vocabulary)
    encoded = [np.array(ids, "<u2") for ids in encode_texts(vocabulary, texts)]
    ids_df = table(spark, "ids binary", [(ids.tobytes(),) for ids in encoded])
    statistics = compute_corpus_statistics(ids_df, analyzer, len(texts), n_terms)
    index = InvertedIndex(
        *analyzer.terms(
            np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))
        ),
        statistics,
    )
    unused = np.arange(40) % 3
    expected = sorted(
        np.flatnonzero(unused), key=lambda document: -score(bags[document])
    )
    assert index.neighbours(39, unused, wanted=1_000).tolist() == expected


def test_common_terms_are_scored_even_when_rare_terms_retrieve_enough_tokens():
    rare, common = np.arange(64), np.arange(64, 164)
    documents = [np.append(rare, common), common, common, *rare.reshape(-1, 1)]
    doc_freqs = np.bincount(np.concatenate(documents))
    offsets = lengths_to_offsets(list(map(len, documents)))
    idf = np.log1p((len(documents) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    terms = np.concatenate(documents).astype(np.uint32) << 12
    index = InvertedIndex(
        terms, offsets, CorpusStatistics(idf, offsets[-1] / len(documents))
    )
    scores = brute_force_bm25([Counter(document) for document in documents])[0]
    expected = sorted(range(1, len(documents)), key=lambda document: -scores[document])[
        :2
    ]
    assert (
        index.neighbours(0, np.append(0, np.diff(offsets)[1:]), wanted=64).tolist()
        == expected[:1]
        == [1]
    )
    assert (
        index.neighbours(0, np.append(0, np.diff(offsets)[1:]), wanted=101).tolist()
        == expected
    )


@pytest.mark.parametrize("few_hits", [False, True])
def test_windows_use_top_ranked_unused_neighbours_across_shards(
    spark, vocabulary, monkeypatch, few_hits
):
    if few_hits:
        monkeypatch.setattr("visitcast.llm.corpus_search._HITS", 0)
        monkeypatch.setattr("visitcast.llm.corpus_search._HITS_PER_TASK", 2)
    texts = [
        generate_text(seed, 60 + seed, TOPICS[seed % 4]).replace(".", "")
        for seed in range(48)
    ]
    scores = brute_force_bm25([Counter([*text.split(), None]) for text in texts])
    windows = defaultdict(list)
    for piece in (
        pack_by_retrieval(make_corpus(spark, texts), vocabulary, 512, 2_000)
        .orderBy("offset")
        .collect()
    ):
        windows[piece.sequence_id].append(piece.doc_id)
    assert len({sequence_id >> 32 for sequence_id in windows}) > 3

    # There must be a fill order in which every piece was its seed's highest-scoring unplaced neighbour.
    queues = [(seed, neighbours) for seed, *neighbours in windows.values()]
    while unplaced := [document for _, neighbours in queues for document in neighbours]:
        ready = [
            queue
            for seed, queue in queues
            if queue and scores[seed, queue[0]] > scores[seed, unplaced].max() - 1e-3
        ]
        assert ready
        ready[0].pop(0)


def test_search_does_not_materialise_hits_for_all_seeds_at_once(spark, vocabulary):
    n_docs, analyzer = 1_500, Analyzer.of(vocabulary)
    ids = np.random.default_rng(0).integers(1_000, 1_200, (n_docs, 8)).astype("<u2")
    rows = [(row_no, token_ids.tobytes(), 8) for row_no, token_ids in enumerate(ids)]
    encoded = table(spark, "row_no bigint, ids binary, load bigint", rows)
    search = CorpusSearch(
        encoded, analyzer, CorpusStatistics(np.ones(1 << 20, np.float32), 8), 10_000
    )
    unused = RowBitmap(encoded)
    tracemalloc.start()
    try:
        hits = search.hits(range(n_docs), unused)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 12 * n_docs * n_docs
    assert (
        hits.lengths == dict.fromkeys(range(n_docs), 8) and hits.of(7).row_nos[0] == 7
    )


@pytest.mark.parametrize("matrix_terms", [0, 20, 2_048])
def test_query_index_scores_terms_inside_and_outside_matrix(monkeypatch, matrix_terms):
    monkeypatch.setattr("visitcast.llm.bm25._MATRIX_TERMS", matrix_terms)
    monkeypatch.setattr("visitcast.llm.bm25._POSTINGS_AT_ONCE", 100)
    documents = [
        np.random.default_rng(seed).zipf(1.3, 5 + seed) % 500 for seed in range(60)
    ]
    doc_freqs = np.bincount(np.concatenate(list(map(np.unique, documents))))
    terms = np.concatenate(documents).astype(np.uint32) << 12
    offsets = lengths_to_offsets(list(map(len, documents)))
    statistics = CorpusStatistics(
        np.log1p((60 - doc_freqs + 0.5) / (doc_freqs + 0.5), dtype="f4"),
        offsets[-1] / 60,
    )
    scores = QueryIndex(terms[: offsets[25]], offsets[:26], statistics).scores(
        terms, offsets
    )
    np.testing.assert_allclose(
        scores, brute_force_bm25(list(map(Counter, documents)))[:25], rtol=1e-5
    )


def test_search_task_uses_far_less_memory_than_shard_index(
    spark, vocabulary, monkeypatch
):
    ids = np.random.default_rng(0).integers(1_000, 40_000, (1_500, 2_000)).astype("<u2")
    rows = [
        (row_no, token_ids.tobytes(), len(token_ids))
        for row_no, token_ids in enumerate(ids)
    ]
    encoded = checkpoint(
        table(spark, "row_no bigint, ids binary, load bigint", rows).coalesce(1)
    )
    original_map_in_arrow = type(encoded).mapInArrow
    peak_bytes = spark.sparkContext.accumulator(0)

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracing(batches):
            # Arrow imports pandas on first use, so import it up front to exclude it from the measurement.
            import_module("pandas")
            tracemalloc.start()
            yield from func(batches)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return original_map_in_arrow(df, run_with_tracing, schema)

    monkeypatch.setattr(type(encoded), "mapInArrow", traced_map_in_arrow)
    statistics = CorpusStatistics(np.ones(1 << 20, np.float32), 2_000)
    hits = CorpusSearch(encoded, Analyzer.of(vocabulary), statistics, 3_000_000).hits(
        [3, 1_400], RowBitmap(encoded)
    )
    assert [hits.of(seed).row_nos[0] for seed in (3, 1_400)] == [3, 1_400]
    assert sorted(hits.of(3).row_nos) == list(range(1_500))
    assert 0 < peak_bytes.value < 40e6


def test_packing_result_is_independent_of_task_count(spark, vocabulary):
    docs = make_corpus(spark, [generate_text(seed, 60) for seed in range(80)])
    many_tasks_df, few_tasks_df = (
        pack_by_retrieval(docs, vocabulary, 256, 2_000, max_tasks)
        for max_tasks in (100, 3)
    )
    assert (
        few_tasks_df.rdd.getNumPartitions() == 3 < many_tasks_df.rdd.getNumPartitions()
    )
    assert sorted(few_tasks_df.collect()) == sorted(many_tasks_df.collect())


def test_token_ids_are_shuffled_once_when_placements_exceed_broadcast_threshold(
    spark, vocabulary, monkeypatch
):
    docs = make_corpus(spark, [generate_text(seed, 60) for seed in range(12)])
    original_to_local_iterator = type(docs).toLocalIterator
    plans = []
    monkeypatch.setattr(
        type(docs),
        "toLocalIterator",
        lambda df: plans.append(get_physical_plan(df))
        or original_to_local_iterator(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pieces = pack_by_retrieval(
            docs.union(docs.where("doc_id < 2")), vocabulary, 1_024, 2_000
        )
        plans.append(get_physical_plan(pieces))
        assert pieces.where("start = 0").count() == 14
    shuffles = re.findall(
        r"\) Exchange\nInput.*\bids#.*\nArguments: (\w+)", "".join(plans)
    )
    # Only the two duplicate rows are range-partitioned.
    assert shuffles == ["rangepartitioning", "hashpartitioning"]


def test_every_token_is_packed_exactly_once_and_windows_are_full(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(50)),
        generate_text(0, 20_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "none either"),
        *[(99, generate_text(99, 40))] * 3,
    ]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows))
    packed = pack_by_retrieval(docs, vocabulary, window=128, shard_tokens=20_000)
    pieces = packed.collect()

    doc_metadata = {piece.row_no: (piece.doc_id, piece.doc_tokens) for piece in pieces}
    actual = [
        (*doc_metadata[row_no], ids)
        for row_no, ids in reassemble_ids(pieces, "row_no", "start").items()
    ]
    expected = [
        (row[0], len(ids), ids)
        for row, ids in zip(rows, encode_texts(vocabulary, [text for _, text in rows]))
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    sequences = reassemble_ids(pieces, "sequence_id", "offset")
    shards = {sequence_id >> 32 for sequence_id in sequences}
    assert max(map(len, sequences.values())) == 128
    assert sum(len(ids) < 128 for ids in sequences.values()) <= len(shards) > 1
    assembled = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed, 128, pad_id=7).collect()
    }
    padded = {
        key: ids if len(ids).bit_count() == 1 else (ids + [7] * 128)[:128]
        for key, ids in sequences.items()
    }
    assert assembled == {
        key: np.array(ids, "<u4").tobytes() for key, ids in padded.items()
    }


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (3, 4)]
    sequences = assemble_sequences(
        table(spark, "sequence_id int, offset int, length bigint, ids binary", rows), 8
    )
    assert {row.n_tokens: len(row.ids) // 4 for row in sequences.collect()} == {
        3: 8,
        4: 4,
    }


def test_windows_contain_one_topic_and_no_duplicate_documents(spark, vocabulary):
    docs = make_corpus(
        spark, [generate_text(seed, 60, TOPICS[seed % 4]) for seed in range(200)]
    )
    pieces = pack_by_retrieval(docs.union(docs), vocabulary, window=512)
    windows = pieces.groupBy("sequence_id").agg(
        count_distinct(col("doc_id") % 4).alias("topics"),
        (F.count("*") - count_distinct("doc_id")).alias("copies"),
    )
    avg_topics, n_duplicates = windows.agg(avg("topics"), F.sum("copies")).first()
    assert avg_topics < 1.2 and n_duplicates == 0


def test_heavily_duplicated_text_is_distributed_across_shards(spark, vocabulary):
    pieces = pack_by_retrieval(
        make_corpus(spark, [generate_text(1, 50)] * 600),
        vocabulary,
        window=256,
        shard_tokens=20_000,
    )
    docs_per_shard = Counter(
        row.sequence_id >> 32
        for row in pieces.where("start = 0").select("sequence_id").collect()
    )
    assert docs_per_shard.total() == 600 and max(docs_per_shard.values()) < 200


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert pack_by_retrieval(make_corpus(spark, []), vocabulary).isEmpty()


def test_long_queries_are_indexed_in_bounded_memory_with_frequent_terms_as_bitmaps():
    rng = np.random.default_rng(0)
    words = rng.permutation(1 << 20)[:4_000].astype(np.uint32) << 12
    query_term_mask = rng.random((2_000, len(words))) < 0.3
    terms = words[np.nonzero(query_term_mask)[1]]
    offsets = lengths_to_offsets(query_term_mask.sum(axis=1))
    statistics = CorpusStatistics(np.full(1 << 20, 4, np.float32), 100)
    tracemalloc.start()
    try:
        index = QueryIndex(terms, offsets, statistics)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * terms.nbytes and index.matrix.size == 0
    scores = index.scores(words[:200], np.array([0, 100, 200]))
    np.testing.assert_allclose(
        scores, 4 * query_term_mask[:, :200].reshape(-1, 2, 100).sum(axis=2), rtol=1e-5
    )


def test_driver_does_not_build_tokenizer(vocabulary, monkeypatch):
    token_to_id = vocabulary.tokenizer().get_vocab()
    monkeypatch.delattr("visitcast.llm.tokens.Tokenizer")
    loaded = Vocabulary.load("word_bpe_49k.json", end_id=2)
    assert loaded.size == max(token_to_id.values()) + 1
    word_end_ids = sorted(
        token_id for token, token_id in token_to_id.items() if token.endswith("</w>")
    )
    assert np.flatnonzero(Analyzer.of(loaded).ends_word).tolist() == word_end_ids
