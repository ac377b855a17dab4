"""Tests for the factorization machine against a brute-force pairwise sum, and for toxicity scores on held-out documents.

The insults and group names in the hand-written cases are invented words.
"""

import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import auc, collect_column, collect_sorted_rows, table
from visitcast.llm.factorization import FactorizationMachine
from visitcast.llm.queries import toxicity_scores
from visitcast.llm.toxicity import ToxicityTrainingConfig, fit_toxicity, score_toxicity


def make_labels(spark, rows):
    return table(spark, "doc_id bigint, toxic int", list(rows))


def test_linear_time_formula_matches_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    values = rng.random(6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    rows = [[0, 2, 3, 5], [], [4], [1, 2]]

    def compute_probability(feature_ids):
        interactions = sum(
            factors[:, i] @ factors[:, j] * values[i] * values[j]
            for i, j in combinations(feature_ids, 2)
        )
        return 1 / (
            1
            + math.exp(
                -(0.3 + weights[feature_ids] @ values[feature_ids] + interactions)
            )
        )

    model = FactorizationMachine(values, np.array([0.3]), weights, factors)
    actual = model.probabilities(
        np.repeat(range(4), list(map(len, rows))), np.array(sum(rows, [])), 4
    )
    np.testing.assert_allclose(actual, list(map(compute_probability, rows)))


def test_learns_interactions_that_are_not_linearly_separable(spark):
    # Each insult is toxic for only one group, so no single word predicts the label.
    cases = list(product(["grumph", "snarl"], ["Zorbs", "Quills"]))
    labels = [1, 0, 0, 1]
    texts = [
        f"{insult} {generate_text(seed, 8, 'b')} {group}!"
        for seed in range(60)
        for insult, group in cases
    ]
    docs = make_corpus(spark, texts)
    model = fit_toxicity(
        docs, make_labels(spark, enumerate(labels * 50)), ToxicityTrainingConfig()
    )
    scores = np.array(
        collect_column(
            score_toxicity(docs.where("doc_id >= 200"), model), "score", "doc_id"
        )
    )
    assert np.abs(scores - labels * 10).max() < 0.3


def test_learns_interactions_alongside_standalone_toxic_term(spark):
    cases = [
        *product(["grumph", "snarl"], ["Zorbs", "Quills"]),
        ("vexwit", ""),
        ("", ""),
    ]
    labels = [1, 0, 0, 1, 1, 0]
    docs = make_corpus(
        spark,
        [
            f"{insult} {generate_text(seed, 8, 'b')} {group}!"
            for seed in range(110)
            for insult, group in cases
        ],
    )
    model = fit_toxicity(docs, make_labels(spark, enumerate(labels * 100)))
    scores = np.array(
        collect_column(
            score_toxicity(docs.where("doc_id >= 600"), model), "score", "doc_id"
        )
    )
    assert np.abs(scores - labels * 10).max() < 0.3


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_data_dir
):
    scores = toxicity_scores(spark, large_data_dir).toArrow().to_pandas()
    assert list(scores["predicted"]) == list(scores["score"] >= 0.7)
    held_out = scores[scores["held_out"]].merge(
        pd.read_parquet(f"{large_data_dir}/labels.parquet")
    )
    flag_rates = held_out.groupby("toxic")["predicted"].mean()
    assert auc(held_out["toxic"] == 1, held_out["score"]) > 0.95
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


def test_fits_and_scores_edge_case_rows_without_truncation(spark):
    texts = [
        f"{generate_text(seed, 30)} {'grumph' * (seed % 4 == 0)}" for seed in range(80)
    ]
    labels_df = make_labels(
        spark,
        [
            *((n, int(n % 4 == 0)) for n in range(86)),
            (0, 1),
            (None, 1),
            (3, None),
            (999, 1),
        ],
    )
    model = fit_toxicity(
        with_conflicting_columns(make_corpus(spark, texts + EDGE_CASE_TEXTS)), labels_df
    )

    rows = [
        (None, "«GRUMPH»"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, f"{generate_text(1, 60_000, 'vwz')},grumph.")] * 2,
    ]
    actual = collect_sorted_rows(
        score_toxicity(with_conflicting_columns(make_docs_with_ids(spark, rows)), model)
    )
    assert [(doc_id, score > 0.7) for doc_id, score in actual] == [
        (row[0], row[0] in (None, 50)) for row in rows
    ]


def test_max_rows_limits_training_sample(spark):
    docs = make_corpus(spark, [generate_text(seed, 5) for seed in range(40)])
    model = fit_toxicity(
        docs,
        make_labels(spark, ((n, 0) for n in range(40))),
        ToxicityTrainingConfig(max_rows=9),
    )
    assert score_toxicity(docs, model).first().score == pytest.approx(0.5 / 10)


def test_fits_and_scores_empty_input(spark):
    model = fit_toxicity(make_corpus(spark, []), make_labels(spark, []))
    assert collect_sorted_rows(
        score_toxicity(make_corpus(spark, ["any text"]), model)
    ) == [(0, 0.5)]
    assert score_toxicity(make_corpus(spark, []), model).isEmpty()
