"""Test schema inference, flattening and cleaning of JSON columns. The malformed values are synthetic."""

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_column, export, collect_sorted_rows, table
from visitcast.columns import REVENUE, SESSION_TYPES
from visitcast.functions.names import exact_name
from visitcast.operators.flatten import declared_leaves, flatten, with_revenue
from visitcast.operators.profiling import constant_values
from visitcast.plans.preparation import flatten_all

MALFORMED_JSON_CELLS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"browser": "x"}]',
    '{"browser": "x"',
    '{"browser": "x"} tail',
    '{"browser": "x"}, {}',
    '{"browser": "x"}]',
    '{"browser": "x"}, null] tail',
    '{"browser": "x"}, null]} tail',
    '{"browser": "x"}], "items": [{"browser": "x"}',
    '{"browser": "x",}',
    "{'browser': 'x'}",
    '{"browser": NaN}',
    '{"browser": 01}',
    '{"browser": "raw\ttab"}',
    '{"browser": "never closed\t, "next": "x"}',
    '{"browser": "never closed\\q}',
    '{"browser": "x", "skipped": {"deep": "\\q"}}',
]


def numbered(column_name, values):
    return [
        {"visitId": visit_id, column_name: value}
        for visit_id, value in enumerate(values)
    ]


def test_flatten_accepts_only_a_single_well_formed_json_object(spark):
    raw_df = export(
        spark,
        *numbered("device", MALFORMED_JSON_CELLS),
        {"visitId": 99, "device": ' {"browser" : "ok"}\n'},
    )
    result = flatten(raw_df, declared_leaves(["device_browser"]))
    assert collect_sorted_rows(result.accepted, "visitId", "device_browser") == [
        (99, "ok")
    ]
    assert collect_column(result.rejected, "device", "visitId") == MALFORMED_JSON_CELLS
    assert set(collect_column(result.rejected, "invalid_cell", "visitId")) == {"device"}


def test_strict_mode_raises_on_invalid_json(spark):
    with pytest.raises(PySparkException, match="Invalid JSON in totals"):
        flatten(export(spark, {}, {"totals": "{"}), [], strict=True).accepted.collect()


def test_leaf_values_are_unescaped_and_otherwise_unchanged(spark):
    payloads = [
        '{"browser": " \\u00e9\\"\\\\ "}',
        {"browser": ""},
        {"browser": None},
        {"Browser": "x"},
        {"browser": "{}"},
    ]
    flat_df = flatten(
        export(spark, *numbered("device", payloads)),
        declared_leaves(["device_browser"]),
    ).accepted
    assert collect_column(flat_df, "device_browser", "visitId") == [
        ' é"\\ ',
        "",
        None,
        None,
        "{}",
    ]


def test_type_mismatch_nulls_only_the_affected_fields(spark):
    payload = {
        "isTrueDirect": "yes",
        "adwordsClickInfo": "none",
        "medium": {"an": "object"},
        "source": "kept",
    }
    flat_df = flatten(
        export(spark, {"trafficSource": payload}), declared_leaves(SESSION_TYPES)
    ).accepted
    columns = [
        f"trafficSource_{key}"
        for key in ("isTrueDirect", "adwordsClickInfo_page", "medium", "source")
    ]
    assert collect_sorted_rows(flat_df, *columns) == [(None, None, None, "kept")]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="device_a_b"):
        flatten_all(export(spark, {"device": {"a_b": "1", "a": {"b": "2"}}}))


def test_keys_differing_in_case_flatten_to_distinct_columns(spark):
    payload = {
        "key": "lower",
        "KEY": "upper",
        "Browser": "unusual",
        "in": {"a": "1"},
        "IN": {"a": "2", "b": "3"},
    }
    (row,) = flatten_all(export(spark, {"device": payload})).accepted.collect()
    fields = {
        exact_name(name).removeprefix("device_"): row[name]
        for name in row.asDict()
        if "device" in name
    }
    assert fields == {
        "key": "lower",
        "KEY": "upper",
        "Browser": "unusual",
        "in_a": "1",
        "IN_a": "2",
        "IN_b": "3",
    }
    assert "device_browser" not in map(str.lower, row.asDict())


def test_key_can_be_scalar_or_object_across_rows(spark):
    flat_df = flatten_all(
        export(spark, *numbered("device", [{"a": "text"}, {"a": {"b.c": "below"}}]))
    ).accepted
    assert collect_sorted_rows(flat_df, "visitId", "device_a", "`device_a_b.c`") == [
        (0, "text", None),
        (1, None, "below"),
    ]


def test_revenue_is_extracted_only_from_well_formed_totals(spark):
    payloads = [
        {"transactionRevenue": "5"},
        {"transactionRevenue": 6},
        '{"transaction\\u0052evenue": "7"}',
        '{"transactionRevenue": "8", "cut',
        {"nested": {"transactionRevenue": "9"}},
        {"transactionRevenue": "Infinity"},
        None,
    ]
    revenue_df = with_revenue(export(spark, *numbered("totals", payloads)))
    assert collect_column(revenue_df, REVENUE, "visitId") == [
        5,
        6,
        7,
        None,
        None,
        None,
        None,
    ]
