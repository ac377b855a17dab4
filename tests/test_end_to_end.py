"""End-to-end tests of job outputs and resume behavior, from raw exports to prediction files."""

import csv
from dataclasses import replace

import pytest

from tests.support import export, read_latest_output, collect_sorted_rows, write_parquet
from visitcast.columns import VISITOR_ID
from visitcast.plans.baseline import BASELINE_BOOSTING, predict_baseline


def make_visit(visitor_id, **totals):
    return {
        VISITOR_ID: f"{visitor_id:03d}",
        "totals": {"hits": str(visitor_id % 2 * 30), **totals},
    }


@pytest.mark.slow
def test_baseline_writes_predictions_early_stopping_report_and_split_importance(
    spark, tmp_path
):
    visits = [
        make_visit(visitor_id, transactionRevenue=str(visitor_id % 2 * 1000))
        for visitor_id in range(60)
    ]
    train_df = export(
        spark, *visits[:40], *(visit | {"date": 20170601} for visit in visits[40:])
    )
    input_paths = write_parquet(train_df, tmp_path / "train"), write_parquet(
        export(spark, make_visit(7), make_visit(6)), tmp_path / "test"
    )
    settings = replace(
        BASELINE_BOOSTING, min_leaf_rows=5, patience=2, feature_fraction=1.0
    )
    predict_baseline(
        spark, *input_paths, str(tmp_path / "out"), settings=settings, single_file=True
    )

    header, *records = csv.reader(
        (tmp_path / "out/run-000001/baseline.csv").read_text().splitlines()
    )
    assert header == [VISITOR_ID, "PredictedLogRevenue"]
    assert [
        (visitor_id, round(float(prediction), 4)) for visitor_id, prediction in records
    ] == [("006", 0), ("007", 6.9088)]
    (early_stopping,) = read_latest_output(
        spark, tmp_path / "out", "stopping"
    ).collect()
    assert (early_stopping.validation_sessions, early_stopping.stop_reason) == (
        20,
        "validation",
    )
    assert early_stopping.validation_rmse < 1e-9
    assert collect_sorted_rows(
        read_latest_output(spark, tmp_path / "out", "split_importance"), "feature"
    ) == [("totals_hits",)]
