"""Test the jobs that write tables and reports from exports, and the incremental merge of visitor totals."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    export,
    read_latest_output,
    collect_sorted_rows,
    sessions,
    write_parquet,
)
from visitcast.columns import HITS, VISITOR_ID
from visitcast.functions.names import exact_name
from visitcast.plans.exploration import explore
from visitcast.plans.preparation import align_exports, append_editions, prepare_exports
from visitcast.plans.visitor_totals import merge_period
from visitcast.sources.runs import FINISHED_MARKER, get_latest_run


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Write train and test exports and return their paths. The truncated JSON value is synthetic."""
    export_dir = tmp_path_factory.mktemp("exports")
    train_df = export(
        spark,
        {
            VISITOR_ID: "1",
            "device": {"browser": "a", "language": "(not set)"},
            "totals": {"transactionRevenue": "5"},
        },
        {
            VISITOR_ID: "2",
            "device": {"browser": "b"},
            "trafficSource": {"campaignCode": "x"},
        },
        {VISITOR_ID: "3", "device": '{"browser": "cut'},
    )
    test_df = export(
        spark,
        {VISITOR_ID: "1", "device": {"browser": "a", "language": "en", "new": True}},
    )
    return write_parquet(train_df, export_dir / "train"), write_parquet(
        test_df, export_dir / "test"
    )


def test_columns_constant_in_train_are_dropped_from_both_tables(
    spark, exports, tmp_path
):
    train_df, test_df = prepare_exports(spark, *exports, str(tmp_path))
    assert train_df.columns == [
        VISITOR_ID,
        "device_browser",
        "totals_transactionRevenue",
    ]
    assert test_df.columns == [VISITOR_ID, "device_browser", "device_new"]
    assert ("device_language", None) in collect_sorted_rows(
        read_latest_output(spark, tmp_path, "constant_columns")
    )
    assert collect_sorted_rows(
        read_latest_output(spark, tmp_path, "quarantine/train"), VISITOR_ID, "device"
    ) == [("3", '{"browser": "cut')]


def test_prepared_rows_are_unchanged_after_failed_run_or_rerun(
    spark, exports, tmp_path
):
    expected = [("1", "a", 5.0), ("2", "b", 0.0)]
    prepare_exports(spark, *exports, str(tmp_path))
    with pytest.raises(PySparkException, match="Invalid JSON"):
        prepare_exports(spark, *exports, str(tmp_path), strict=True)
    assert collect_sorted_rows(read_latest_output(spark, tmp_path, "train")) == expected
    prepare_exports(spark, *exports, str(tmp_path))
    assert collect_sorted_rows(read_latest_output(spark, tmp_path, "train")) == expected


def test_aligned_exports_are_written_with_the_same_columns(spark, exports, tmp_path):
    report_df = align_exports(spark, *exports, str(tmp_path))
    train_df, test_df = (
        read_latest_output(spark, tmp_path, name) for name in ("train", "test")
    )
    assert train_df.columns == test_df.columns
    assert sorted(train_df.columns) == [
        name for (name,) in collect_sorted_rows(report_df.filter("kept"), "column_name")
    ]
    assert (train_df.count(), test_df.count()) == (2, 1)


def test_appended_editions_contain_union_of_leaf_columns(spark, exports, tmp_path):
    appended_df = append_editions(
        spark, dict(zip(["old", "new"], exports)), str(tmp_path)
    )
    assert "hits" not in appended_df.columns
    actual = collect_sorted_rows(
        appended_df, "edition", "device_new", "trafficSource_campaignCode"
    )
    assert actual == [("new", True, None), ("old", None, None), ("old", None, "x")]


def test_keys_differing_in_case_remain_distinct_columns_across_exports(spark, tmp_path):
    first_df = export(
        spark,
        {"device": {"browser": "a", "os": "same"}},
        {VISITOR_ID: "2", "device": {"os": "same"}},
    )
    second_df = export(spark, {"device": {"Browser": "b", "OS": "kept"}})
    paths = write_parquet(first_df, tmp_path / "first"), write_parquet(
        second_df, tmp_path / "second"
    )

    def collect_device_values(df):
        return {
            exact_name(name): set(collect_sorted_rows(df, f"`{name}`"))
            for name in df.columns
            if "device" in name
        }

    append_editions(spark, dict(zip("ab", paths)), f"{tmp_path}/appended")
    device_values = collect_device_values(
        read_latest_output(spark, tmp_path / "appended", "sessions").filter(
            "edition = 'b'"
        )
    )
    assert device_values == {
        "device_browser": {(None,)},
        "device_Browser": {("b",)},
        "device_os": {(None,)},
        "device_OS": {("kept",)},
    }
    dropped_columns_df = align_exports(spark, *paths, f"{tmp_path}/aligned").filter(
        "NOT kept"
    )
    assert [
        name for (name,) in collect_sorted_rows(dropped_columns_df, "column_name")
    ] == sorted(device_values)
    assert set(
        collect_device_values(
            prepare_exports(spark, *paths, f"{tmp_path}/prepared").test
        )
    ) == {"device_Browser", "device_OS"}


def test_prepare_exports_respects_row_limit(spark, tmp_path):
    path = write_parquet(
        export(spark, *({VISITOR_ID: str(i)} for i in range(9))), tmp_path / "export"
    )
    assert [
        df.count()
        for df in prepare_exports(spark, path, path, f"{tmp_path}/trial", rows=4)
    ] == [4, 4]


def test_exploration_writes_every_report(spark, exports, tmp_path):
    explore(spark, *exports, str(tmp_path))

    def read_report(name, *columns):
        return collect_sorted_rows(read_latest_output(spark, tmp_path, name), *columns)

    assert read_report("preview", VISITOR_ID) == [("1",), ("2",)]
    assert read_report("revenue_curve", "rank_no") == [(0,), (1,)]
    assert read_report("revenue_shares") == [(2, 1, 0.5, 2, 1, 0.5)]
    assert read_report("train_only_columns") == [
        ("totals_transactionRevenue",),
        ("trafficSource_campaignCode",),
    ]
    assert read_report("breakdowns", "category", "mean_revenue") == [
        ("a", 5.0),
        ("b", None),
    ]
    assert read_report("daily_counts", "dataset", "sessions", "revenue_sessions") == [
        ("test", 1, None),
        ("train", 2, 1),
    ]
    assert read_report("summary", "dataset", "rejected_rows", "common_visitors") == [
        ("test", 0, 1),
        ("train", 1, 1),
    ]


def test_merge_period_is_idempotent(spark, tmp_path):
    store_path = str(tmp_path)
    january_df = sessions(spark, {VISITOR_ID: "a", HITS: 1}, {VISITOR_ID: "b", HITS: 2})
    february_df = sessions(
        spark, {VISITOR_ID: "b", HITS: 4}, {VISITOR_ID: "c", HITS: 8}
    )
    merge_period(january_df, "2017-01", store_path)
    merge_period(february_df, "2017-02", store_path)
    (Path(get_latest_run(spark, store_path).folder) / FINISHED_MARKER).unlink()

    expected = [
        ("a", "unchanged", 1, 1.0),
        ("b", "updated", 2, 3.0),
        ("c", "inserted", 1, 8.0),
    ]
    for replay_df, period in (
        (february_df, "2017-02"),
        (february_df, "2017-02"),
        (january_df, "2017-01"),
    ):
        assert (
            collect_sorted_rows(
                merge_period(replay_df, period, store_path),
                VISITOR_ID,
                "outcome",
                "sessions",
                "hits_mean",
            )
            == expected
        )
