"""Tests that streams process rows exactly once, regardless of arrival order or restarts."""

import datetime as dt
import math

import pytest

from tests.support import export, collect_sorted_rows, write_parquet
from visitcast.columns import VISIT_START_TIME, VISITOR_ID
from visitcast.streaming import jobs
from visitcast.streaming.backfill import backfill


def delete_last_commit(stream_dir):
    """Delete the last checkpoint commit to simulate a crash just after a batch was written."""
    commits_dir = stream_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


def test_visitor_revenue_counts_replayed_and_late_rows_once(spark, tmp_path):
    purchase_row = {VISITOR_ID: "007", "totals": {"transactionRevenue": "2"}}
    write_parquet(
        export(
            spark,
            purchase_row | {VISIT_START_TIME: 9},
            {VISITOR_ID: "7", VISIT_START_TIME: 1, "totals": None},
        ),
        tmp_path / "inbox" / "first",
    )
    stream = jobs.visitor_revenue_stream(
        spark, jobs.FileSource(str(tmp_path / "inbox")), str(tmp_path)
    )
    stream.catch_up()
    delete_last_commit(tmp_path)

    write_parquet(
        export(spark, purchase_row | {VISIT_START_TIME: 3}), tmp_path / "inbox" / "late"
    )
    stream.catch_up()
    assert collect_sorted_rows(stream.read_table()) == [
        ("007", 2, 9, 4, pytest.approx(math.log(5))),
        ("7", 1, 1, 0, 0),
    ]


def test_stream_quarantines_malformed_rows_once_and_continues(spark, tmp_path):
    # The truncated JSON is synthetic test data.
    write_parquet(
        export(spark, {VISITOR_ID: "a"}, {VISITOR_ID: "b", "device": '{"cut'}),
        tmp_path / "inbox" / "first",
    )
    stream = jobs.session_stream(
        spark, jobs.FileSource(str(tmp_path / "inbox")), str(tmp_path)
    )
    stream.catch_up()
    delete_last_commit(tmp_path)

    write_parquet(export(spark, {VISITOR_ID: "a"}), tmp_path / "inbox" / "second")
    stream.catch_up()
    assert (
        collect_sorted_rows(stream.read_table(), VISITOR_ID, "visit_month")
        == [("a", "2017-01")] * 2
    )
    assert collect_sorted_rows(
        jobs.read_quarantine(spark, str(tmp_path)), VISITOR_ID, "invalid_cell"
    ) == [("b", "device")]


def test_stream_processes_live_files_after_backfill(spark, tmp_path):
    backfill(
        export(spark, {"date": 20170301}), jobs.daily_activity_stream, str(tmp_path)
    )
    write_parquet(
        export(spark, {"date": 20170101}, {"date": 20170301}),
        tmp_path / "inbox" / "live",
    )
    stream = jobs.daily_activity_stream(
        spark,
        jobs.FileSource(str(tmp_path / "inbox"), files_per_batch=1),
        str(tmp_path),
    )
    stream.catch_up()
    assert collect_sorted_rows(stream.read_table()) == [
        (dt.date(2017, 1, 1), 1, 0),
        (dt.date(2017, 3, 1), 2, 0),
    ]
