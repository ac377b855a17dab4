"""Test tree ensemble scoring, error metrics and visitor-level aggregation of predictions."""

import math
import random

import pytest

from tests.support import rmse, collect_sorted_rows, settings, table
from visitcast.models.trees import TreeEnsemble
from visitcast.operators import scoring
from visitcast.operators.lookup import BROADCAST_BYTES_SETTING

LN_2 = math.log(2)
NODE_SCHEMA = """model_no bigint, tree_no bigint, node_no bigint, feature string, threshold double, category string,
    gain double, leaf_value double, best_iteration bigint"""
ROWS = "row_id bigint, number bigint, text string, label double"
BEST_ITERATIONS = {1: 6, 2: 3, 5: 0}
TREE_NUMBERS = range(1, 7)


def random_nodes(rng):
    """Generate unbalanced trees with missing nodes, null leaf values and splits that mismatch the feature type."""
    nodes = {}
    queue = [
        (model_no, tree_no, 1)
        for model_no in BEST_ITERATIONS
        for tree_no in TREE_NUMBERS
    ]
    for model_no, tree_no, node_no in queue:
        node = {"leaf_value": rng.choice([None, *[rng.uniform(-1, 1)] * 9])}
        if node_no < 16 and rng.random() < 0.7:
            split = rng.choice(
                [
                    {"threshold": rng.randrange(4)},
                    {"category": rng.choice(["", "a", "1"])},
                ]
            )
            node = {
                "feature": rng.choice(["number", "number", "text", "text", "absent"]),
                **split,
            }
            queue += [
                (model_no, tree_no, 2 * node_no + child_offset)
                for child_offset in (0, 1)
            ]
        if rng.random() < 0.95:
            nodes[model_no, tree_no, node_no] = node
    return nodes


def walk(nodes, model_no, tree_no, row, node_no=1):
    node = nodes.get((model_no, tree_no, node_no), {})
    if "feature" not in node:
        return node.get("leaf_value") or 0.0
    value = row.get(node["feature"])
    within_threshold = isinstance(value, int) and value <= node.get(
        "threshold", -math.inf
    )
    matches_category = isinstance(value, str) and value == node.get("category")
    return walk(
        nodes,
        model_no,
        tree_no,
        row,
        2 * node_no + (0 if within_threshold or matches_category else 1),
    )


def make_node_df(spark, nodes):
    columns = ("model_no", "tree_no", "node_no", "best_iteration")
    rows = [
        dict(zip(columns, (*key, BEST_ITERATIONS[key[0]]))) | node
        for key, node in nodes.items()
    ]
    return table(spark, NODE_SCHEMA, rows)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2_500])
def test_predictions_and_error_curves_match_reference_traversal(spark, broadcast_bytes):
    nodes = random_nodes(random.Random(5))
    feature_values = [
        (number, text)
        for number in (None, 0, 1, 2, 3, 4)
        for text in (None, "", "a", "A", "1")
    ]
    rows = [
        dict(row_id=i, number=number, text=text, label=i / 10)
        for i, (number, text) in enumerate(feature_values)
    ]

    def predict(model_no, max_tree_no, row):
        return sum(
            walk(nodes, model_no, tree_no, row)
            for tree_no in TREE_NUMBERS
            if tree_no <= max_tree_no
        )

    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        ensemble = TreeEnsemble(make_node_df(spark, nodes))
        df = table(spark, ROWS, rows)
        predictions = collect_sorted_rows(
            ensemble.per_model(ensemble.with_predictions(df), "row_id")
        )
        curve = collect_sorted_rows(ensemble.error_curve(df))

    assert predictions == [
        (row["row_id"], model_no, pytest.approx(predict(model_no, best_iteration, row)))
        for row in rows
        for model_no, best_iteration in BEST_ITERATIONS.items()
    ]
    assert [point[:2] for point in curve] == sorted({key[:2] for key in nodes})
    for model_no, tree_no, error, within_best_iteration in curve:
        expected_predictions = [predict(model_no, tree_no, row) for row in rows]
        assert error == pytest.approx(
            rmse([row["label"] for row in rows], expected_predictions)
        )
        assert within_best_iteration == (tree_no <= BEST_ITERATIONS[model_no])


def test_empty_ensemble_predicts_zero(spark):
    scored_df = TreeEnsemble(make_node_df(spark, {})).with_mean_prediction(
        table(spark, ROWS, [(1, 1, "a", 0.0)])
    )
    assert collect_sorted_rows(scored_df, "prediction") == [(0.0,)]


def test_ensemble_clips_negative_scores_and_drops_missing_and_duplicates(spark):
    raw_scores = [
        (1, 1, 3.0),
        (1, 1, 3.0),
        (1, 2, -1.0),
        (1, 3, None),
        (1, 4, math.nan),
        (9, 1, 1.0),
    ]
    clean_scores_df = scoring.clean_scores(
        table(spark, "row_id bigint, model_no bigint, prediction double", raw_scores)
    )
    scored_df = scoring.with_ensemble_score(
        table(spark, "row_id bigint", [(1,), (2,)]), clean_scores_df
    )
    assert collect_sorted_rows(scored_df) == [(1, 2, 1.5), (2, 0, 0.0)]


def test_visitor_predictions_compute_log_total_revenue_and_log_score_sum(spark):
    scored_df = table(
        spark,
        "fullVisitorId string, prediction double",
        [("7", LN_2), ("7", LN_2), ("7", 0.0)],
    )
    (visitor,) = scoring.visitor_predictions(scored_df).collect()
    assert (visitor.log_total_revenue, visitor.log_score_sum) == pytest.approx(
        (math.log(3), math.log1p(2 * LN_2))
    )


def test_model_errors_use_population_stddev(spark):
    scores_df = table(
        spark,
        "model_no bigint, label double, prediction double",
        [(1, 0, 1), (2, 0, 3), (2, None, 9)],
    )
    assert collect_sorted_rows(scoring.model_errors(scores_df)) == [
        (1, 1, 1, 2, 1),
        (2, 1, 3, 2, 1),
    ]
