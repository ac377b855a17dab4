"""Test date, numeric and string column expressions."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, lit

from tests.support import NEW_YEAR_2017, table
from visitcast.functions import dates, numbers
from visitcast.functions.sql import quoted, text_literal
from visitcast.functions.text import cross_categories


def evaluate(spark, column_fn, data_type, values):
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_epoch_seconds_are_interpreted_in_utc(spark):
    epoch_seconds = [NEW_YEAR_2017 - 1, -1, 2**62]
    assert evaluate(spark, dates.utc_time, "bigint", epoch_seconds) == [
        dt.datetime(2016, 12, 31, 23, 59, 59),
        dt.datetime(1969, 12, 31, 23, 59, 59),
        None,
    ]
    assert evaluate(spark, dates.utc_date, "bigint", epoch_seconds) == [
        dt.date(2016, 12, 31),
        dt.date(1969, 12, 31),
        None,
    ]
    assert evaluate(spark, dates.utc_month, "bigint", epoch_seconds) == [
        "2016-12",
        "1969-12",
        None,
    ]


def test_invalid_dates_parse_to_null(spark):
    actual = evaluate(
        spark,
        dates.compact_date,
        "int",
        [20160229, 20170229, 20171301, 2017, -20170101, None],
    )
    assert actual == [dt.date(2016, 2, 29), None, None, None, None, None]


def test_parse_number_accepts_only_finite_decimal_values(spark):
    assert evaluate(
        spark, numbers.parse_number, "string", ["7", " -1.5 ", "1e3", ".5"]
    ) == [7, -1.5, 1000, 0.5]
    invalid_values = ["", "NaN", "Infinity", "1e999", "1d", "0x10", "(not set)", None]
    assert evaluate(spark, numbers.parse_number, "string", invalid_values) == [
        None
    ] * len(invalid_values)


def test_undefined_logarithms_are_null(spark):
    actual = evaluate(
        spark, numbers.to_log, "double", [0.0, 1.0, -1.0, -2.0, math.nan, None]
    )
    assert actual == [0, pytest.approx(math.log(2)), None, None, None, None]


def test_from_log_inverts_to_log(spark):
    amounts = [0.0, 1e-9, 25e6]
    actual = evaluate(
        spark,
        lambda amount: numbers.from_log(numbers.to_log(amount)),
        "double",
        amounts,
    )
    assert actual == pytest.approx(amounts)


def test_label_is_zero_for_null_or_invalid_revenue(spark):
    assert evaluate(
        spark, numbers.revenue_label, "double", [None, -5.0, math.nan, math.inf]
    ) == [0, 0, 0, 0]


def test_floor_at_zero_preserves_null(spark):
    assert evaluate(spark, numbers.floor_at_zero, "double", [-1.0, 2.0, None]) == [
        0,
        2,
        None,
    ]


def test_percentages_round_half_to_even(spark):
    actual = evaluate(
        spark,
        lambda count: numbers.percent_to_one_decimal(count, lit(2000)),
        "bigint",
        [1, 3, 5, 7],
    )
    assert actual == [0.0, 0.2, 0.2, 0.4]


def test_cross_categories_propagates_null(spark):
    assert evaluate(
        spark,
        lambda column: cross_categories(column, lit("b")),
        "string",
        ["a", "", None],
    ) == ["a_b", "_b", None]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "it's",
        "back\\slash\\",
        "a`b.c",
        "${spark.app.name}",
        "two\nlines",
        "\\u0041",
    ],
)
def test_string_literal_round_trips_through_sql(spark, text):
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text


@pytest.mark.parametrize("name", ["a`b.c", "select", "two words"])
def test_quoted_identifier_round_trips_through_sql(spark, name):
    assert spark.range(1).selectExpr(f"1 AS {quoted(name)}").columns == [name]
