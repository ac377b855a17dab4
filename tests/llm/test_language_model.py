"""Tests comparing the GRU with a reference implementation and numerical gradients, and scores with exact counts."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import collect_column, collect_sorted_rows
from visitcast.llm.batches import lengths_to_offsets
from visitcast.llm.gru import END, PADDING, Network
from visitcast.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from visitcast.llm.queries import gru_scores

CLASS_BOUNDS = np.array([0, 1, 4, 9])


@pytest.fixture
def network():
    base_network = Network(3, CLASS_BOUNDS)
    return base_network.with_parameters(
        np.random.default_rng(0).normal(0, 0.8, len(base_network.flat))
    )


def reference_log_likelihood(network, units):
    """Compute one document's log likelihood directly from the standard GRU equations."""
    w = network.views(network.flat)
    state = np.zeros(network.hidden)
    total = 0.0
    for previous, unit in zip([END, *units], units):
        input_proj = np.split(w.input @ w.embedding[previous] + w.gate_bias[:, 0], 3)
        hidden_proj = np.split(w.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        target_class = np.searchsorted(CLASS_BOUNDS, unit, side="right") - 1
        class_scores = np.exp(w.class_output @ state + w.class_bias[:, 0])
        unit_scores = np.exp(w.unit_output @ state + w.unit_bias[:, 0])
        total += math.log(class_scores[target_class] / class_scores.sum())
        total += math.log(
            unit_scores[unit]
            / unit_scores[
                CLASS_BOUNDS[target_class] : CLASS_BOUNDS[target_class + 1]
            ].sum()
        )
    return total


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(1)
    documents = [
        [*rng.integers(1, 9, length), END] for length in (0, 5, 9_000, 1, 300, 0, 40)
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents),
        lengths_to_offsets([len(units) for units in documents]),
    )
    np.testing.assert_allclose(
        actual,
        [reference_log_likelihood(network, units) for units in documents],
        rtol=1e-9,
    )


def test_backpropagation_matches_numerical_gradients(network):
    documents = [[3, 8, END], [5, END], [1, 1, 7, END]]
    targets = np.array([[3, 8, END, 5, END], [1, 1, 7, END, PADDING]]).T
    gradient, _ = network.gradient(
        np.vstack([[END, END], targets[:-1]]), targets, np.zeros((3, 2))
    )

    def compute_loss(params):
        return -sum(
            reference_log_likelihood(network.with_parameters(params), units)
            for units in documents
        )

    steps = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (compute_loss(network.flat + step) - compute_loss(network.flat - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


@pytest.mark.parametrize("head_words", [10, 100_000])
def test_counts_are_exact_for_head_and_tail_words(spark, head_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "The THE the É é",
        *[generate_text(1, 300)] * 2,
        generate_text(2, 12_000),
    ]
    eval_rows = [
        *enumerate(train_texts),
        (None, "the unseen"),
        *[(50, generate_text(3, 200))] * 2,
    ]
    counts = Counter(
        token for text in train_texts for token in [*tokenize_lowercase(text), None]
    )

    def compute_expected(text):
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )

    model = fit_language_model(
        with_conflicting_columns(make_corpus(spark, train_texts)),
        TrainingConfig(head_words=head_words, phases=1),
    )
    actual = (
        score_documents(
            with_conflicting_columns(make_docs_with_ids(spark, eval_rows)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        model.lexicon.n_tokens == counts.total()
        and len(model.lexicon.hashes) <= head_words
    )
    sorted_rows = sorted(eval_rows, key=lambda row: -1 if row[0] is None else row[0])
    assert [row[:4] for row in actual] == [
        (doc_id, *compute_expected(text)) for doc_id, text in sorted_rows
    ]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_model_learns_word_order_and_context_beyond_previous_word(spark):
    texts = ["open the red door now", "shut the red window now"] * 1_500
    config = TrainingConfig(phases=2, window=8)
    model = fit_language_model(make_corpus(spark, texts).coalesce(2), config)
    eval_docs = make_corpus(
        spark,
        ["open the red door now", "open the red window now", "door now red open the"],
    )
    seen_score, mismatched_score, scrambled_score = collect_column(
        score_documents(eval_docs, model), "score", "doc_id"
    )
    assert 10**seen_score == pytest.approx(0.5, abs=0.15)
    assert seen_score > mismatched_score + 1 > scrambled_score + 2


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = gru_scores(spark, data_dir).toArrow().to_pandas()
    assert list(scores["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores["doc_id"]
    ]
    assert set(scores["train_tokens"]) == {
        scores["n_tokens"][~scores["held_out"]].sum()
    }
    held_out = scores[scores["held_out"]].sum()
    assert (held_out["score"] - held_out["base_score"]) / held_out["n_tokens"] > 0.2


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(make_corpus(spark, []), TrainingConfig(phases=1))
    assert collect_sorted_rows(
        score_documents(make_corpus(spark, ["a b"]), model),
        "n_tokens",
        "n_known",
        "base_score",
    ) == [(3, 0, 0)]
    assert score_documents(make_corpus(spark, []), model).isEmpty()


def test_scoring_does_not_retain_backpropagation_buffers():
    untrained = Network.untrained(16, 4, np.ones(16), seed=0)
    units = np.tile(np.arange(16)[::-1], 1_024)
    tracemalloc.start()
    try:
        actual = untrained.log_likelihoods(units, np.arange(0, len(units) + 1, 16))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(actual, 16 * math.log(1 / 16), rtol=1e-6)
    assert peak_bytes < 6 * len(units) * untrained.hidden * untrained.flat.itemsize


@pytest.mark.filterwarnings("error")
def test_large_logits_do_not_overflow_float32(network):
    weights = network.views(network.flat)
    units = np.array([3, 8, 1, 5, 7, END])
    for matrix in (weights.class_output, weights.unit_output, weights.unit_bias):
        matrix *= 100
    weights.gate_bias[0] = -200
    float32_network = network.with_parameters(network.flat.astype(np.float32))
    assert float32_network.log_likelihoods(units, np.array([0, 6])) == pytest.approx(
        [reference_log_likelihood(network, units)], rel=1e-5
    )

    gradient, _ = float32_network.gradient(
        np.roll(units, 1)[:, None], units[:, None], np.zeros((3, 1), np.float32)
    )
    steps = np.eye(len(gradient)) * 1e-6
    lower, upper = (
        np.array(
            [
                reference_log_likelihood(
                    network.with_parameters(network.flat + sign * step), units
                )
                for step in steps
            ]
        )
        for sign in (-1, 1)
    )
    np.testing.assert_allclose(gradient, (lower - upper) / 2e-6, atol=1e-2)
