"""Tests for the CLI, from train and test CSV exports to prediction files."""

import datetime as dt

import pandas as pd
import pytest

from tests.support import assert_same_table, read_latest_output
from visitcast.cli import build_parser, main


@pytest.mark.slow
def test_prepare_predict_and_score_run_end_to_end(spark, data_dir, tmp_path):
    for split in ("train", "test"):
        pd.read_parquet(f"{data_dir}/export_{split}.parquet").to_csv(
            tmp_path / f"{split}.csv", index=False
        )
    prepared_dir = tmp_path / "prepared"
    predictions_dir = tmp_path / "predicted"
    main(
        ["prepare", f"{tmp_path}/train.csv", f"{tmp_path}/test.csv", str(prepared_dir)]
    )
    main(
        [
            "predict",
            f"{prepared_dir}/latest/train",
            f"{prepared_dir}/latest/test",
            str(predictions_dir),
            "--rounds=1",
            "--depth=1",
        ]
    )

    num_visitors = (
        read_latest_output(spark, prepared_dir, "test")
        .select("fullVisitorId")
        .distinct()
        .count()
    )
    for scheme in ("visitor", "time"):
        (submission_path,) = predictions_dir.glob(
            f"*/{scheme}/submissions/{scheme}_*_st_*.csv"
        )
        assert spark.read.csv(str(submission_path), header=True).count() == num_visitors
        for report in ("fold_errors", "test_errors", "split_importance"):
            assert (
                read_latest_output(spark, predictions_dir, f"{scheme}/{report}").count()
                == 10
            )
        assert not read_latest_output(
            spark, predictions_dir, f"{scheme}/gain_importance"
        ).isEmpty()

    artifact_paths = [
        f"{predictions_dir}/latest/time/models",
        f"{predictions_dir}/latest/matrices/dictionary",
    ]
    main(["score", f"{prepared_dir}/latest/test", *artifact_paths, f"{tmp_path}/again"])
    rescored_df = read_latest_output(spark, tmp_path / "again", "visitors")
    assert_same_table(
        rescored_df.toArrow(),
        read_latest_output(spark, predictions_dir, "time/visitors").toArrow(),
    )


@pytest.mark.parametrize(
    ("command", "table"), [("validate-csv", "quarantine"), ("load-csv", "sessions")]
)
def test_csv_commands_read_delivery_directory(spark, tmp_path, command, table):
    header = (
        "fullVisitorId,visitId,visitStartTime,device,geoNetwork,totals,trafficSource"
    )
    (tmp_path / "deliveries").mkdir()
    # The last line is deliberately truncated.
    (tmp_path / "deliveries" / "monday.csv").write_text(
        header + "\n007,1,5,{},{},{},{}\n007,2"
    )
    main([command, f"{tmp_path}/deliveries", f"{tmp_path}/output"])
    assert read_latest_output(spark, tmp_path / "output", table).count() == 1


def test_query_writes_and_prints_result(spark, data_dir, tmp_path, capsys):
    main(["query", "revenue_rates", data_dir, str(tmp_path)])
    assert read_latest_output(spark, tmp_path, "revenue_rates").count() == 2
    assert "paying_visitors" in capsys.readouterr().out


def test_rejects_unknown_query(spark, tmp_path):
    with pytest.raises(SystemExit, match="no query named"):
        main(["query", "absent", "tables", str(tmp_path)])


def test_backtest_ranges_default_to_the_validation_period():
    args = build_parser().parse_args(
        ["backtest", "sessions", "out", "--target", "2018-02-01", "2018-02-28"]
    )
    assert list(args.observe) == [dt.date(2017, 5, 1), dt.date(2017, 10, 15)]
    assert list(args.target) == [dt.date(2018, 2, 1), dt.date(2018, 2, 28)]
