"""Test edge cases in column profiling, revenue reports and schema helpers."""

import datetime as dt
import math

import pytest

from tests.support import collect_column, collect_sorted_rows, table
from visitcast.columns import REVENUE, VISITOR_ID
from visitcast.operators import profiling, revenue, schema


def make_revenue_df(spark, *rows):
    return table(spark, f"{VISITOR_ID} string, {REVENUE} double", rows)


def test_constant_detection_treats_null_as_distinct_value(spark):
    df = table(
        spark,
        "same string, empty int, mixed string",
        [("it's", None, "x"), ("it's", None, None)],
    )
    assert collect_sorted_rows(profiling.constant_values(df)) == [
        ("empty", None),
        ("same", "it's"),
    ]


def test_column_is_not_constant_when_only_last_row_differs(spark):
    df = spark.range(10_000).selectExpr("id = 9999 AS late", "true AS always")
    assert collect_sorted_rows(profiling.constant_values(df)) == [("always", "true")]


def test_empty_or_varying_input_has_no_constant_columns(spark):
    assert profiling.constant_column_names(table(spark, "a int", [])) == []
    assert profiling.constant_column_names(table(spark, "a int", [(1,), (2,)])) == []


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = table(
        spark, "text string, number double", [("", math.nan), ("nan", None), ("x", 1.0)]
    )
    assert collect_sorted_rows(profiling.missing_values({"train": df})) == [
        ("train", "number", 2, 66.7, 1)
    ]


def test_columns_are_counted_by_type(spark):
    assert collect_sorted_rows(
        profiling.type_counts(table(spark, "a int, b string, c int", []))
    ) == [("int", 2), ("string", 1)]


def test_reports_list_every_column_for_empty_input(spark):
    empty_df = table(spark, "a string", [])
    assert collect_sorted_rows(profiling.cardinalities(empty_df, ["a"])) == [
        ("a", "string", 0, False, True)
    ]
    assert collect_sorted_rows(
        profiling.unseen_categories(empty_df, empty_df, ["a"])
    ) == [("a", 0, 0, 0, 0, 0, None)]
    assert collect_sorted_rows(revenue.conversion_rates(make_revenue_df(spark))) == [
        (0, 0, None, 0, 0, None)
    ]


def test_rank_curve_sorts_zero_revenue_between_negative_and_positive_totals(spark):
    visits_df = make_revenue_df(
        spark,
        ("a", 3.0),
        ("b", None),
        ("c", -0.5),
        ("d", 2.0),
        ("d", -2.0),
        ("e", -9.0),
        ("f", 1.0),
    )
    curve_df = revenue.rank_curve(visits_df)
    assert collect_column(curve_df, "rank_no", "rank_no") == [0, 1, 2, 3, 4, 5]
    expected = [None, math.log(0.5), 0, 0, math.log(2), math.log(4)]
    assert collect_column(curve_df, "log_revenue", "rank_no") == pytest.approx(expected)


def test_concentration_rounds_visitor_count_up(spark):
    shares = collect_sorted_rows(
        revenue.concentration(
            make_revenue_df(spark, ("a", 6.0), ("b", 3.0), ("c", 1.0), ("d", None))
        )
    )
    assert [shares[percent - 1] for percent in (1, 33, 34, 100)] == [
        (1, 1, 6, 0.6, 0.25),
        (33, 1, 6, 0.6, 0.25),
        (34, 2, 9, 0.9, 0.5),
        (100, 3, 10, 1, 0.75),
    ]


def test_concentration_revenue_shares_are_null_without_paying_visitors(spark):
    shares = collect_sorted_rows(
        revenue.concentration(make_revenue_df(spark, ("a", None)))
    )
    assert shares == [(percent, 0, 0, None, 0) for percent in range(1, 101)]


def test_breakdown_applies_top_n_only_to_dimensions_with_a_limit(spark):
    rows = [
        ("b", "b", 4.0),
        ("b", "b", None),
        ("c", "c", None),
        ("a", "a", 0.0),
        (None, None, 1.0),
    ]
    df = table(spark, f"top string, every string, {REVENUE} double", rows)
    assert collect_sorted_rows(
        revenue.revenue_breakdown(df, {"top": 2, "every": None})
    ) == [
        ("every", "a", 2, 1, 1, 0.0),
        ("every", "b", 1, 2, 1, 4.0),
        ("every", "c", 3, 1, 0, None),
        ("top", "a", 2, 1, 1, 0.0),
        ("top", "b", 1, 2, 1, 4.0),
    ]


def test_breakdown_without_dimensions_is_empty(spark):
    assert revenue.revenue_breakdown(make_revenue_df(spark, ("a", 1.0)), {}).isEmpty()


def test_daily_counts_exclude_invalid_dates(spark):
    df = table(
        spark,
        f"date int, {REVENUE} double",
        [(20170101, 0.0), (20170101, None), (20170230, 1.0)],
    )
    assert collect_sorted_rows(revenue.daily_counts(df)) == [
        (dt.date(2017, 1, 1), 2, 1)
    ]


def test_columns_are_selected_by_type_pattern_and_exclusion(spark):
    df = table(spark, "geo_city string, geo_size int, other_geo string", [])
    assert schema.columns_of_type(df, ["string"], excluding=["geo_city"]) == [
        "other_geo"
    ]
    assert schema.columns_matching(df, "geo") == ["geo_city", "geo_size"]
    assert schema.columns_except(df, ["geo_size", "absent"]) == [
        "geo_city",
        "other_geo",
    ]
    with pytest.raises(ValueError, match="Train lacks the columns absent"):
        schema.require_columns(df, ["geo_city", "absent"], "Train")


def test_tables_are_aligned_and_appended_by_column_name(spark):
    first_df = table(spark, "a int, b int, c int", [(1, 2, 3)])
    second_df = table(spark, "c int, d int, a int", [(4, 5, 6)])
    assert [
        collect_sorted_rows(df) for df in schema.align_columns(first_df, second_df)
    ] == [[(1, 3)], [(6, 4)]]
    appended_df = schema.append_tables({"x": first_df, "y": second_df})
    assert collect_sorted_rows(appended_df) == [
        ("x", 1, 2, 3, None),
        ("y", 6, None, 4, 5),
    ]


def test_column_is_cast_to_string_when_string_in_either_table(spark):
    boolean_df = table(spark, "a boolean", [(True,)])
    string_df = table(spark, "a string", [("maybe",)])
    assert collect_sorted_rows(
        schema.append_tables({"x": boolean_df, "y": string_df})
    ) == [("x", "true"), ("y", "maybe")]
    assert [df.dtypes for df in schema.align_columns(boolean_df, string_df)] == [
        [("a", "string")]
    ] * 2
