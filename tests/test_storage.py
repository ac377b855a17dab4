"""Tests for run directories, stores and table I/O."""

import csv
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import export, read_latest_output, collect_sorted_rows, table
from visitcast.sources import folders
from visitcast.sources.runs import POINTER_FILE, get_latest_run, new_run, resolve_latest
from visitcast.sources.stores import KeyedStore, PartitionStore
from visitcast.sources.tables import (
    read_csv_header,
    load_table,
    read_export_csv,
    save_table,
)


def make_key_value_df(spark, *rows):
    return table(spark, "key string, value int", rows)


def test_latest_output_comes_from_last_successful_run(spark, tmp_path):
    output_path = str(tmp_path)
    assert get_latest_run(spark, output_path) is None
    for value in (1, 2):
        with new_run(spark, output_path, f"part-{value}") as run_dir:
            save_table(make_key_value_df(spark, ("a", value)), f"{run_dir}/table")
    with pytest.raises(InterruptedError), new_run(spark, output_path) as run_dir:
        save_table(make_key_value_df(spark, ("a", 3)), f"{run_dir}/table")
        raise InterruptedError

    assert get_latest_run(spark, output_path).label == "part-2"
    assert collect_sorted_rows(read_latest_output(spark, output_path, "table")) == [
        ("a", 2)
    ]


def test_resolve_latest_preserves_directory_literally_named_latest(spark, tmp_path):
    assert (
        resolve_latest(spark, f"{tmp_path}/latest/table") == f"{tmp_path}/latest/table"
    )


def test_new_run_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"), new_run(
        spark, str(tmp_path), "x/../../elsewhere"
    ):
        pass


def test_save_table_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        save_table(make_key_value_df(spark), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_partition_store_overwrites_only_given_partitions(spark, tmp_path):
    store = PartitionStore(spark, str(tmp_path), make_key_value_df(spark).schema, "key")
    assert store.read().isEmpty()
    store.replace(make_key_value_df(spark, ("01", 1), ("01", 2), ("02", 3)))
    store.replace(make_key_value_df(spark, ("01", 4)))
    assert collect_sorted_rows(store.read()) == [("01", 4), ("02", 3)]
    assert collect_sorted_rows(store.read(only=["02", "03"])) == [("02", 3)]


def test_keyed_store_returns_latest_rows_across_snapshots(spark, tmp_path):
    store = KeyedStore(
        spark, str(tmp_path), make_key_value_df(spark).schema, ["key"], snapshot_every=2
    )
    expected = {}
    for changes in ({"a": 1, "b": 1}, {"b": 2}, {"c": 3}, {}, {"a": None}):
        store.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert collect_sorted_rows(store.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*/snapshot"))) == 2


def test_stores_without_manifests_can_be_read_and_updated(spark, tmp_path):
    keyed_store = KeyedStore(
        spark, f"{tmp_path}/keyed", make_key_value_df(spark).schema, ["key"]
    )
    partition_store = PartitionStore(
        spark, f"{tmp_path}/partitioned", make_key_value_df(spark).schema, "key"
    )
    for kind, rows in [
        ("changes", [("a", 0)]),
        ("snapshot", [("a", 1), ("b", 1)]),
        ("changes", [("b", 2)]),
    ]:
        with new_run(spark, keyed_store.path) as run_dir:
            save_table(make_key_value_df(spark, *rows), f"{run_dir}/{kind}")
        with new_run(spark, partition_store.path) as run_dir:
            save_table(make_key_value_df(spark, *rows), f"{run_dir}/rows", ["key"])
    assert (
        collect_sorted_rows(keyed_store.read())
        == collect_sorted_rows(partition_store.read())
        == [("a", 1), ("b", 2)]
    )

    keyed_store.upsert(make_key_value_df(spark, ("c", 3)))
    partition_store.replace(make_key_value_df(spark, ("c", 3)))
    assert (
        collect_sorted_rows(keyed_store.read())
        == collect_sorted_rows(partition_store.read())
        == [("a", 1), ("b", 2), ("c", 3)]
    )


def test_filesystem_calls_per_store_update_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    keyed_store = KeyedStore(
        spark, f"{tmp_path}/keyed", make_key_value_df(spark).schema, ["key"]
    )
    partition_store = PartitionStore(
        spark, f"{tmp_path}/partitioned", make_key_value_df(spark).schema, "key"
    )
    original_locate = folders.locate
    accessed_paths = []
    monkeypatch.setattr(
        folders,
        "locate",
        lambda spark, path: accessed_paths[-1].append(path)
        or original_locate(spark, path),
    )
    for value in range(4):
        accessed_paths.append([])
        keyed_store.upsert(make_key_value_df(spark, ("a", value)))
        partition_store.replace(make_key_value_df(spark, (str(value), value)))
        partition_store.read()
    assert len({len(paths) for paths in accessed_paths[1:]}) == 1
    assert not {keyed_store.path, partition_store.path} & set(accessed_paths[-1])


def test_latest_run_is_found_despite_truncated_pointer_file(spark, tmp_path):
    for run_number in (1, 2):
        with new_run(spark, str(tmp_path)):
            # Simulate a partially written pointer file.
            (tmp_path / POINTER_FILE).write_text('["run-0')
        assert get_latest_run(spark, str(tmp_path)).number == run_number


def test_export_round_trips_through_csv(spark, tmp_path):
    edge_case_row = {
        "fullVisitorId": "007",
        "device": {"browser": 'a, "b" \\'},
        "hits": "[{'x': 1}]" * 9_000,
    }
    raw_df = export(
        spark, edge_case_row, {"fullVisitorId": "9" * 19, "channelGrouping": " x "}
    )
    path = tmp_path / "train.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([raw_df.columns, *raw_df.collect()])

    assert read_csv_header(spark, str(path)) == raw_df.columns
    assert collect_sorted_rows(load_table(spark, str(path))) == collect_sorted_rows(
        raw_df
    )
    assert read_export_csv(spark, str(path), rows=1).count() == 1
