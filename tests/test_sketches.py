"""Test that approximate reports match exact results within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import export, collect_sorted_rows, run_sql, table
from visitcast.columns import REVENUE, VISIT_START_TIME, VISITOR_ID
from visitcast.operators import sketches
from visitcast.operators.frequent_values import frequent_values
from visitcast.queries import shared_sql
from visitcast.queries import sketches as queries
from visitcast.queries.revenue_sql import VISITOR_LOG_REVENUE


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def test_calendar_visitor_counts_are_within_five_percent(spark, large_data_dir):
    sessions_pdf = read(large_data_dir, "reduced_train")
    start = pd.to_datetime(sessions_pdf[VISIT_START_TIME], unit="s").dt
    parts = {
        "month": start.month,
        "day": start.day,
        "weekday": start.weekday,
        "weekofyear": start.isocalendar().week,
    }
    expected = {
        (part, value): (
            len(visitor_ids),
            pytest.approx(visitor_ids.nunique(), rel=0.05, abs=2),
        )
        for part, values in parts.items()
        for value, visitor_ids in sessions_pdf[VISITOR_ID].groupby(values)
    }
    actual = queries.approx_calendar_visitors(spark, large_data_dir).collect()
    assert {
        (row.calendar_part, row.part_value): (row.sessions, row.visitors)
        for row in actual
    } == expected


def test_leaf_cardinalities_are_within_five_percent(spark, large_data_dir):
    leaf_values_sql = shared_sql.build_leaf_values_sql(
        "(SELECT 'train' AS dataset, * FROM export_train)"
    )
    exact = run_sql(
        f"SELECT column_name, count(*), count(DISTINCT text) FROM {leaf_values_sql} WHERE kind != 'null' GROUP BY 1",
        large_data_dir,
    )
    expected = [
        (name, row_count, pytest.approx(cardinality, rel=0.05))
        for name, row_count, cardinality in zip(*exact.to_pydict().values())
    ]
    assert collect_sorted_rows(
        queries.approx_column_cardinality(spark, large_data_dir)
    ) == sorted(expected)


def test_cardinality_counts_empty_strings_and_decodes_escapes(spark):
    payloads = [
        '{"a": "", "b": "\\u00e9", "c": null}',
        '{"a": "", "b": "é"}',
        '{"a": "cut',
    ]
    cardinalities_df = sketches.leaf_cardinalities(
        export(spark, *({"device": payload} for payload in payloads))
    )
    assert collect_sorted_rows(cardinalities_df) == [
        ("device_a", 2, 1),
        ("device_b", 2, 1),
    ]


def test_visitor_overlap_is_within_tolerance_beyond_sketch_capacity(spark):
    train_df, test_df = (
        spark.range(*bounds).selectExpr(f"string(id) AS {VISITOR_ID}")
        for bounds in [(400_000,), (380_000, 500_000)]
    )
    (actual,) = sketches.overlap(train_df, test_df.union(test_df)).collect()
    assert (actual.train_sessions, actual.test_sessions) == (400_000, 240_000)
    assert actual[2:5] == pytest.approx((400_000, 120_000, 500_000), rel=0.03)
    assert actual.common_visitors == pytest.approx(20_000, abs=0.03 * 120_000)


def test_export_visitor_overlap_is_within_three_percent(spark, data_dir):
    train_ids, test_ids = (
        set(read(data_dir, f"export_{name}")[VISITOR_ID]) for name in ("train", "test")
    )
    (actual,) = queries.approx_visitor_overlap(spark, data_dir).collect()
    assert actual[2:] == pytest.approx(
        (
            len(train_ids),
            len(test_ids),
            len(train_ids | test_ids),
            len(train_ids & test_ids),
        ),
        rel=0.03,
    )


def test_revenue_percentiles_are_within_rank_error_bound(spark, large_data_dir):
    totals = run_sql(VISITOR_LOG_REVENUE, large_data_dir)["revenue"].to_numpy()
    totals = np.sort(totals[totals > 0])
    actual = sorted(queries.approx_revenue_quantiles(spark, large_data_dir).collect())
    assert [(row.percentile_no, row.paying_visitors) for row in actual] == [
        (p, len(totals)) for p in range(1, 100)
    ]
    for row in actual:
        ranks = np.flatnonzero(totals == row.revenue) + 1
        assert (
            np.abs(ranks - len(totals) * row.percentile_no / 100).min()
            <= 0.002 * len(totals) + 1
        )


def test_frequent_value_counts_are_within_error_bound(spark, large_data_dir):
    sessions_pdf = read(large_data_dir, "reduced_train")
    tolerance = len(sessions_pdf) / 1_000
    actual = (
        queries.approx_frequent_values(spark, large_data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("rank_no")
    )
    assert actual["column_name"].nunique() == 3
    for name, top_values in actual.groupby("column_name"):
        exact = sessions_pdf[name].value_counts()
        assert list(top_values["rank_no"]) == list(range(1, 11))
        assert set(top_values["filled_rows"]) == {exact.sum()}
        assert list(top_values["sessions"]) == pytest.approx(
            list(exact[top_values["category"]]), abs=tolerance
        )
        assert (
            exact.drop(top_values["category"]).max()
            <= exact[top_values["category"]].min() + 2 * tolerance
        )


def test_frequent_values_are_returned_without_heavy_hitters(spark):
    df = spark.range(100_000).selectExpr(
        "string(id) AS unique", "IF(id = 0, '', NULL) AS sparse"
    )
    frequent_df = frequent_values(df, ["unique", "sparse"])
    assert (
        frequent_df.where("column_name = 'unique'")
        .select("category")
        .distinct()
        .count()
        == 10
    )
    assert collect_sorted_rows(
        frequent_df.where("column_name = 'sparse'"),
        "category",
        "sessions",
        "filled_rows",
    ) == [("", 1, 1)]


def test_frequent_visitors_are_detected_in_high_cardinality_column(spark):
    visitor_expr = "CASE WHEN id % 10 = 1 THEN 'shared' WHEN id % 500 = 0 THEN 'regular ' || id % 10000 ELSE string(id) END"
    frequent_df = frequent_values(
        spark.range(4_000_000).selectExpr(f"{visitor_expr} AS visitor"), ["visitor"]
    )
    actual = [
        (name.split()[0], count)
        for _, name, count in collect_sorted_rows(
            frequent_df, "rank_no", "category", "sessions"
        )
    ]
    assert actual == [("shared", 400_000), *[("regular", 400)] * 9]


def test_empty_input_returns_zeros_or_no_rows(spark):
    empty_df = table(spark, f"{VISITOR_ID} string, {REVENUE} double", [])
    assert collect_sorted_rows(sketches.overlap(empty_df, empty_df)) == [
        (0, 0, 0, 0, 0, 0)
    ]
    assert sketches.revenue_percentiles(empty_df).isEmpty()
    assert frequent_values(empty_df, [VISITOR_ID]).isEmpty()
