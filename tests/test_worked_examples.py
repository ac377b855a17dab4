"""Tests that check query results on small tables against hand-calculated values."""

import datetime as dt
from math import log, sqrt

import pytest

from tests.support import export, collect_sorted_rows, sessions, write_parquet, table
from visitcast.columns import (
    BROWSER,
    CITY,
    HITS,
    PAGEVIEWS,
    REVENUE,
    VISIT_START_TIME,
    VISITOR_ID,
)
from visitcast.functions.dates import to_epoch_seconds
from visitcast.queries import (
    encoding,
    features,
    profiles,
    revenue,
    scoring,
    splits,
    streams,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, df in tables.items():
            write_parquet(df, tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_visitor_rmse(spark, run):
    # Visitor a: actual 7, predicted (2 - 1) + (3 - 1). Visitor b: actual 0, predicted 8 - 1. Visitor c: log is undefined.
    revenue_rows = [
        (1, "a", 7.0),
        (2, "a", None),
        (3, "b", None),
        (4, "b", None),
        (5, "c", -3.0),
    ]
    score_rows = [
        (1, 1, log(4)),
        (1, 2, -5.0),
        (2, 1, log(3)),
        (2, 1, log(3)),
        (2, 2, None),
        (3, 1, log(8)),
        (9, 1, 1.0),
    ]
    result_df = run(
        scoring.visitor_rmse,
        scored_sessions=table(
            spark, "row_id bigint, fullVisitorId string, revenue double", revenue_rows
        ),
        session_scores=table(
            spark, "row_id bigint, model_no bigint, prediction double", score_rows
        ),
    )
    assert tuple(result_df.first()) == pytest.approx(
        (2, log(2) * sqrt(5), log(8) / sqrt(2))
    )


def test_visitor_overlap(spark, run):
    train_df, test_df = (
        export(spark, *({VISITOR_ID: visitor_id} for visitor_id in ids.split()))
        for ids in ("7 7 8 9", "7 7 7 007 10")
    )
    assert run(
        revenue.visitor_overlap, export_train=train_df, export_test=test_df
    ).first().asDict() == {
        "train_sessions": 4,
        "test_sessions": 5,
        "train_visitors": 3,
        "test_visitors": 3,
        "common_visitors": 1,
        "returning_test_sessions": 3,
    }


def test_fold_leakage(spark, run):
    # Eleven sessions are split into ten folds: two in the first fold and one in each of the rest.
    train_df = sessions(
        spark,
        *(
            {VISITOR_ID: visitor_id, VISIT_START_TIME: start_time}
            for start_time, visitor_id in enumerate("abaacdefghi")
        ),
    )
    result_df = run(splits.fold_leakage_report, reduced_train=train_df).filter(
        "fold IN (1, 2, 4)"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 2, 2, 1, 1, 2, 7),
        (2, 1, 1, 1, 1, 2, 8),
        (4, 1, 1, 0, 0, 0, 10),
    ]


def test_visitor_period_targets(spark, run):
    observation_end = to_epoch_seconds(dt.date(2017, 1, 15))
    target_time = to_epoch_seconds(dt.date(2017, 3, 1))
    train_df = sessions(
        spark,
        {
            VISITOR_ID: "back",
            VISIT_START_TIME: observation_end,
            HITS: 2,
            PAGEVIEWS: 1,
            REVENUE: 3.0,
        },
        {
            VISITOR_ID: "back",
            VISIT_START_TIME: observation_end + 1,
            HITS: 50,
            REVENUE: 50.0,
        },
        *[{VISITOR_ID: "back", VISIT_START_TIME: target_time, HITS: 9, REVENUE: 4.0}]
        * 2,
        {VISITOR_ID: "gone", HITS: 5, PAGEVIEWS: 4},
        {VISITOR_ID: "new", VISIT_START_TIME: target_time},
    )
    assert collect_sorted_rows(
        run(features.visitor_period_targets, reduced_train=train_df)
    ) == [
        ("period_1", "back", 1, 2, 1, pytest.approx(log(4)), 2, pytest.approx(log(9))),
        ("period_1", "gone", 1, 5, 4, 0, 0, 0),
    ]


def test_column_type_counts(spark, run):
    # The non-JSON columns are three bigints, one int and four strings.
    devices = [
        {"flag": True, "number": 1, "quoted": "1", "mixed": 1, "empty": {}},
        {"flag": None, "mixed": False},
    ]
    train_df = export(spark, *({"device": device} for device in devices))
    assert collect_sorted_rows(
        run(
            profiles.column_type_counts,
            export_train=train_df,
            export_test=export(spark, {}),
        )
    ) == [
        *(
            ("test", *type_count)
            for type_count in [("bigint", 3), ("int", 1), ("string", 4)]
        ),
        *(
            ("train", *type_count)
            for type_count in [
                ("bigint", 3),
                ("boolean", 1),
                ("double", 1),
                ("int", 1),
                ("string", 6),
            ]
        ),
    ]


def test_unseen_categories(spark, run):
    cities = {
        "reduced_train": ["Oslo", "Rome", None],
        "reduced_test": ["Oslo", "oslo", "oslo", "Lima", None],
    }
    tables = {
        name: sessions(spark, *({CITY: city} for city in values))
        for name, values in cities.items()
    }
    result_df = run(profiles.unseen_category_report, **tables)
    assert collect_sorted_rows(result_df.filter(f"column_name = '{CITY}'")) == [
        (CITY, 2, 3, 2, 3, 1, 0.8)
    ]


def test_baseline_feature_matrix(spark, run):
    # The labels sort as "(not set)", "Firefox", "nan", "opera".
    purchase_row = {
        "device": {"browser": "opera"},
        "totals": {"hits": "3", "transactionRevenue": "9"},
        "date": 20170531,
    }
    train_df = export(
        spark, purchase_row, {"device": {"browser": "(not set)"}, "date": 20170601}
    )
    test_df = export(
        spark, {"device": {"browser": "Firefox"}}, {"totals": {"hits": "many"}}
    )
    matrix_df = run(
        features.baseline_feature_matrix, legacy_train=train_df, legacy_test=test_df
    )
    assert collect_sorted_rows(matrix_df, "split_name", BROWSER, HITS, "label") == [
        ("development", 3, 3, pytest.approx(log(10))),
        ("test", 1, None, None),
        ("test", 2, None, None),
        ("validation", 0, None, 0),
    ]


def test_encodes_all_binary_columns(spark, run):
    train_df = sessions(
        spark, *({BROWSER: browser, CITY: city} for browser, city in zip("bab", "xyz"))
    )
    encoded_df = run(encoding.binary_encode_sessions, reduced_train=train_df).filter(
        f"column_name IN {BROWSER, CITY}"
    )
    assert collect_sorted_rows(encoded_df) == [
        (1, BROWSER, 1),
        (2, BROWSER, 0),
        (3, BROWSER, 1),
    ]


def test_streaming_visitor_scores(spark, run):
    # For hits > 1, model 1 predicts ln 9 and model 2 is clipped to 0, so the predicted session revenue is 3 - 1.
    schema = """model_no bigint, tree_no bigint, node_no bigint, feature string, threshold double, leaf_value double,
        category string, best_iteration bigint"""
    first_model_nodes = [
        (1, 1, 1, HITS, 1.0, None),
        (1, 1, 2, None, None, -1.0),
        (1, 1, 3, None, None, log(9)),
    ]
    second_model_nodes = [(2, 1, 1, None, None, -4.0), (2, 2, 1, None, None, 50.0)]
    result_df = run(
        streams.stream_visitor_scoring,
        tree_nodes=table(
            spark,
            schema,
            [(*node, None, 1) for node in first_model_nodes + second_model_nodes],
        ),
        reduced_test=sessions(
            spark,
            *(
                {VISITOR_ID: visitor_id, HITS: hits}
                for visitor_id, hits in zip("aaab", [5, 1, 2, 1])
            ),
        ),
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 3, pytest.approx(log(5))),
        ("b", 1, 0),
    ]
