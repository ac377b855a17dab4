"""Tests for reading, validating and merging delivered CSV files. The malformed lines are synthetic."""

import csv
import gzip
import io
import json
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    NEW_YEAR_2017,
    collect_column,
    read_latest_output,
    collect_sorted_rows,
    write_parquet,
    table,
)
from visitcast.operators.flatten import declared_leaves
from visitcast.operators.records import first_records, header_inventory, parse_records
from visitcast.plans.deliveries import (
    ingest_lines,
    merge_deliveries,
    read_merged_sessions,
    validate_lines,
)
from visitcast.plans.preparation import prepare_exports
from visitcast.plans.rescoring import score_delivered_files
from visitcast.sources.runs import FINISHED_MARKER, get_latest_run

HEADER = "fullVisitorId,visitId,visitStartTime,device,geoNetwork,totals,trafficSource"
FEBRUARY_2017 = NEW_YEAR_2017 + 31 * 86_400
NEW_JSON_KEY_LINE = '8,1,5,"{""isMobile"": true}",{},{},{}'


def record(visitor="7", start=NEW_YEAR_2017, hits="1"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [visitor, 1, start, "{}", "{}", json.dumps({"hits": hits}), "{}"]
    )
    return buffer.getvalue()


def lines(spark, **files):
    rows = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return table(spark, "file_name string, line_no bigint, line_text string", rows)


def write_files(directory, **files):
    directory.mkdir()
    for name, file_lines in files.items():
        (directory / f"{name}.csv").write_text("\n".join(file_lines) + "\n")
    return str(directory)


def test_csv_field_values_round_trip(spark):
    values = [
        "007",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "é" * 60_000,
        '",' * 20_000,
    ]
    csv_lines = [record(visitor=value, hits=value) for value in values]
    accepted_df = parse_records(
        lines(spark, a=[HEADER, *csv_lines]), declared_leaves(["totals_hits"])
    ).accepted
    assert collect_column(accepted_df, "fullVisitorId", "line_no") == values
    assert collect_column(accepted_df, "totals_hits", "line_no") == values


def test_parses_each_file_with_its_own_header(spark):
    reordered_lines = [
        "sessionId," + ",".join(reversed(HEADER.split(","))),
        "s1,{},{},{},{},5,4,003",
    ]
    accepted_df = parse_records(
        lines(spark, a=[HEADER, record(start=9)], b=reordered_lines), []
    ).accepted
    assert collect_sorted_rows(
        accepted_df, "fullVisitorId", "visitStartTime", "sessionId"
    ) == [("003", 5, "s1"), ("7", 9, None)]


def test_quarantines_invalid_lines_unchanged_with_first_failure_reason(spark, tmp_path):
    failures = [
        ("", "blank", None),
        ('7,1,5,{},{},{},"{}', "fields", None),
        ("7,1,5,{},{},{}", "fields", None),
        ("7,1,5,{},{},{},{},extra", "fields", None),
        ('"",x,5,{,{},{},{}', "key", "fullVisitorId"),
        ("7,1.5,5,{},{},{},{}", "key", "visitId"),
        ("7,1,99999999999999999999,{},{},{},{}", "key", "visitStartTime"),
        ("7,1,5,{},,[],{}", "json", "geoNetwork"),
    ]
    validate_lines(
        lines(spark, a=[HEADER, record(), *(line for line, _, _ in failures)]),
        str(tmp_path),
    )
    quarantine_df = (
        read_latest_output(spark, tmp_path, "quarantine")
        .orderBy("line_no")
        .select("line_text", "reason", "column_name")
    )
    assert [tuple(row) for row in quarantine_df.collect()] == failures


def test_strict_ingest_raises_on_invalid_json_and_publishes_nothing(spark, tmp_path):
    with pytest.raises(PySparkException, match="Invalid JSON in device at a:3"):
        ingest_lines(
            lines(spark, a=[HEADER, "", "7,1,5,{,{},{},{}"]), str(tmp_path), strict=True
        )
    assert get_latest_run(spark, str(tmp_path)) is None


def test_header_inventory_counts_duplicate_columns_once_per_file(spark):
    inventory_df = header_inventory(
        lines(spark, a=['x,"x",'], b=["x"], ignored=["", "x"])
    )
    assert collect_sorted_rows(inventory_df) == [
        ("a", 1, "x", 2, True),
        ("a", 2, "x", 2, True),
        ("a", 3, "", 1, False),
        ("b", 1, "x", 2, True),
    ]


@pytest.mark.parametrize("limit", [1, 3, 100])
def test_first_records_limit_excludes_invalid_lines(spark, limit):
    lines_df = lines(
        spark,
        b=[HEADER, record("3"), record("4")],
        a=[HEADER, record("1"), *[""] * 2_000, record("2")],
    )
    expected = [(1, "1"), (2, "2"), (3, "3"), (4, "4")][:limit]
    assert (
        collect_sorted_rows(
            first_records(lines_df, [], limit), "record_no", "fullVisitorId"
        )
        == expected
    )


def test_merge_keeps_latest_record_and_rewrites_only_affected_partition(
    spark, tmp_path
):
    store_dir = str(tmp_path)
    initial_df = lines(
        spark, a=[HEADER, record(hits="1"), record(start=FEBRUARY_2017, hits="2"), ""]
    )
    updates_df = lines(spark, b=[HEADER, record(hits="8"), record(hits="9")])
    expected = [("2017-01", "b", 9), ("2017-02", "a", 2)]
    merge_deliveries(initial_df, store_dir)

    merge_deliveries(updates_df, store_dir)
    interrupted_run_dir = Path(get_latest_run(spark, f"{store_dir}/sessions").folder)
    assert [
        partition.name for partition in interrupted_run_dir.glob("rows/visit_month=*")
    ] == ["visit_month=2017-01"]
    (interrupted_run_dir / FINISHED_MARKER).unlink()
    assert (
        collect_sorted_rows(
            merge_deliveries(updates_df, store_dir),
            "visit_month",
            "file_name",
            "totals_hits",
        )
        == expected
    )

    assert (
        collect_sorted_rows(
            merge_deliveries(initial_df, store_dir),
            "visit_month",
            "file_name",
            "totals_hits",
        )
        == expected
    )
    assert collect_sorted_rows(
        read_merged_sessions(spark, store_dir, ["2017-02"]), "totals_hits"
    ) == [(2,)]


def test_ingest_and_merge_support_schema_evolution(spark, tmp_path):
    base_df = lines(spark, a=[HEADER, record()])
    evolved_df = lines(
        spark,
        b=[f"{HEADER},coupon,file_name,hits", f"{NEW_JSON_KEY_LINE},SPRING,theirs,[]"],
    )
    columns = ["fullVisitorId", "device_isMobile", "coupon", "header_file_name"]
    expected = [("7", None, None, None), ("8", True, "SPRING", "theirs")]

    ingest_lines(base_df.union(evolved_df), f"{tmp_path}/loaded")
    sessions_df = read_latest_output(spark, tmp_path / "loaded", "sessions")
    assert collect_sorted_rows(sessions_df, *columns) == expected and not {
        "hits",
        "_rejected",
    } & set(sessions_df.columns)
    assert sorted(path.name for path in tmp_path.glob("loaded/run-*/[a-z]*")) == [
        "quarantine",
        "sessions",
    ]

    merge_deliveries(base_df, f"{tmp_path}/store")
    assert (
        collect_sorted_rows(merge_deliveries(evolved_df, f"{tmp_path}/store"), *columns)
        == expected
    )


def test_prepare_exports_reads_directories_and_quarantines_invalid_lines(
    spark, tmp_path
):
    train_dir = write_files(
        tmp_path / "train",
        a=[HEADER, record(hits="3"), "cut,off"],
        b=[HEADER, NEW_JSON_KEY_LINE, record("9")],
    )
    test_dir = write_files(
        tmp_path / "test",
        c=[f"{HEADER},coupon", f"{record()},SPRING"],
        d=[f"{HEADER},unused", ""],
    )
    prepared = prepare_exports(
        spark, train_dir, test_dir, f"{tmp_path}/prepared", rows=2
    )
    train_rows = collect_sorted_rows(
        prepared.train, "fullVisitorId", "totals_hits", "device_isMobile"
    )
    assert train_rows == [("7", 3, None), ("8", 0, True)]
    assert prepared.test.columns == [
        "file_name",
        "line_no",
        "fullVisitorId",
        "visitStartTime",
        "coupon",
        "totals_hits",
    ]
    quarantine_df = read_latest_output(spark, tmp_path / "prepared", "quarantine/train")
    assert collect_sorted_rows(quarantine_df) == [
        ("a.csv", 3, "cut,off", "fields", None)
    ]


def test_scoring_deliveries_writes_single_sorted_file(spark, tmp_path):
    schema = """model_no bigint, tree_no bigint, node_no bigint, feature string, threshold double, category string,
        leaf_value double, best_iteration bigint"""
    nodes = [
        (1, "totals_hits", 1.5, None, None),
        (2, None, None, None, -1.0),
        (3, None, None, None, 2.0),
    ]
    models_path = write_parquet(
        table(spark, schema, [(1, 1, *node, 1) for node in nodes]), tmp_path / "models"
    )
    input_dir = write_files(
        tmp_path / "in",
        a=[HEADER, record("7", hits="5"), "", record("7"), record("10"), record("007")],
    )
    score_delivered_files(
        spark, input_dir, models_path, f"{tmp_path}/out", single_file=True
    )

    (submission_path,) = tmp_path.glob(
        "out/*/submissions/deliveries_1.00000_st_0.00000_*"
    )
    header, *records = csv.reader(submission_path.read_text().splitlines())
    assert header == ["fullVisitorId", "predictedLogRevenue"]
    scores = [(visitor, float(score)) for visitor, score in records]
    assert scores == [("007", 0), ("10", 0), ("7", pytest.approx(math.log(3)))]
    assert read_latest_output(spark, tmp_path / "out", "quarantine").count() == 1
