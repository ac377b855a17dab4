"""Tests for dictionary encoding and one-hot encoding of categorical columns."""

import pandas as pd
import pytest

from tests.support import collect_column, collect_sorted_rows, settings, table
from visitcast.operators import one_hot
from visitcast.operators.encoding import (
    Dictionary,
    fit_first_seen,
    fit_sorted,
    fit_with_unknown_level,
)
from visitcast.operators.lookup import BROADCAST_BYTES_SETTING, build_lookup
from visitcast.operators.one_hot import encode_binary, fit_one_hot
from visitcast.queries.encoding import calendar_indicators


def make_text_df(spark, *values):
    return table(spark, "row_id bigint, text string", list(enumerate(values)))


def test_fit_sorted_orders_by_code_point_and_treats_null_as_nan_label(
    spark, either_join
):
    df = make_text_df(
        spark, "opera", "2", "10", None, "nan", "Safari", "", "\U0001f600", "Ａ"
    )
    assert collect_column(fit_sorted(df, ["text"]).encode(df), "text") == [
        5,
        2,
        1,
        4,
        4,
        3,
        0,
        7,
        6,
    ]


def test_booleans_use_true_and_false_string_labels(spark):
    df = table(spark, "flag boolean", [(True,), (None,), (False,)])
    assert collect_sorted_rows(fit_sorted(df, ["flag"]).entries, "code", "label") == [
        (0, "False"),
        (1, "True"),
        (2, "nan"),
    ]


def test_fit_first_seen_encodes_unseen_and_null_values_as_minus_one(spark, either_join):
    dictionary = fit_first_seen(make_text_df(spark, "b", None, "a", "b"), ["text"])
    assert collect_column(
        dictionary.encode(make_text_df(spark, "a", "c", None, "b", "nan")), "text"
    ) == [1, -1, -1, 0, -1]


def test_dictionary_save_and_load_preserves_encoding(spark, tmp_path):
    df = make_text_df(spark, "z", None, "a")
    fit_sorted(df, ["text"]).save(str(tmp_path))
    loaded = Dictionary.load(spark, str(tmp_path))
    assert loaded.columns == ("text",)
    assert collect_column(loaded.encode(df), "text") == [2, 1, 0]


def test_unknown_level_gets_last_code_and_decode_restores_labels(spark, either_join):
    df = make_text_df(spark, "Z", None, "A", "N/A")
    dictionary = fit_with_unknown_level(df, ["text"], "N/A")
    encoded_df = dictionary.encode(df)
    assert collect_column(encoded_df, "text") == [1, 2, 0, 2]
    assert collect_column(dictionary.decode(encoded_df), "text") == [
        "Z",
        "N/A",
        "A",
        "N/A",
    ]


def test_verify_raises_on_unseen_labels(spark):
    with pytest.raises(ValueError, match="1 rows"):
        fit_sorted(make_text_df(spark, "a"), ["text"]).verify(
            make_text_df(spark, "a", "b")
        )


def test_encode_combines_broadcast_and_joined_columns_with_extra_lookups(spark):
    rows = [(i, "ab"[i % 2], f"domain-{i:03d}") for i in range(100)]
    df = table(spark, "row_id bigint, small string, large string", rows)
    extra_lookup = build_lookup(
        df.selectExpr("large", "row_id * 2 AS doubled"), "large"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: 500}):
        encoded_df = fit_sorted(df, ["large", "small"]).encode(df, extra_lookup)
        assert collect_sorted_rows(encoded_df) == [
            (i, i % 2, i, i * 2) for i in range(100)
        ]


def test_encode_handles_dictionary_without_entries_or_columns(spark):
    df = make_text_df(spark, None)
    assert collect_column(fit_first_seen(df, ["text"]).encode(df), "text") == [-1]
    assert collect_sorted_rows(fit_sorted(df, []).encode(df)) == [(0, None)]


@pytest.fixture
def places(spark):
    rows = [(1, "b", True), (2, "it's", False), (3, None, True), (4, "a", True)]
    return table(spark, "row_id bigint, city string, direct boolean", rows)


def test_dense_one_hot_encodes_null_as_all_zeros(places):
    dense_df = fit_one_hot(places, ["city", "direct"]).dense(places)
    assert dense_df.columns == [
        "row_id",
        "city_a",
        "city_b",
        "city_it's",
        "direct_0",
        "direct_1",
    ]
    assert collect_sorted_rows(dense_df) == [
        (1, 0, 1, 0, 0, 1),
        (2, 0, 0, 1, 1, 0),
        (3, 0, 0, 0, 0, 1),
        (4, 1, 0, 0, 0, 1),
    ]


def test_calendar_indicators_match_pandas(spark, data_dir):
    sessions = pd.read_parquet(f"{data_dir}/reduced_train.parquet").set_index("row_id")
    start_time = pd.to_datetime(sessions["visitStartTime"], unit="s").dt
    date_parts = pd.DataFrame(
        {
            "month": start_time.month,
            "day": start_time.day,
            "weekday": start_time.weekday,
        }
    ).astype(str)
    actual = (
        calendar_indicators(spark, data_dir).toArrow().to_pandas().set_index("row_id")
    )
    pd.testing.assert_frame_equal(
        actual.sort_index(), pd.get_dummies(date_parts, dtype="int32").sort_index()
    )


def test_missing_as_level_adds_null_indicator(places):
    sparse_df = fit_one_hot(places, ["city", "direct"], missing_as_level=True).sparse(
        places, ["row_id"]
    )
    assert collect_sorted_rows(sparse_df.where("row_id = 3")) == [
        (3, "city", "city_nan", 3, 6),
        (3, "direct", "direct_1", 5, 6),
    ]


def test_dense_one_hot_raises_above_max_width(places, monkeypatch):
    monkeypatch.setattr(one_hot, "MAX_DENSE_WIDTH", 2)
    with pytest.raises(ValueError, match="sparse"):
        fit_one_hot(places, ["city"]).dense(places)


def test_encode_binary_only_encodes_two_valued_columns(places):
    encoded_df, binary_columns = encode_binary(places, ["city", "direct"])
    assert binary_columns == ["direct"]
    assert collect_sorted_rows(encoded_df) == [
        (1, "b", 1),
        (2, "it's", 0),
        (3, None, 1),
        (4, "a", 1),
    ]
