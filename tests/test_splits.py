"""Test cross-validation folds, time slices and the holdout split."""

import datetime as dt
import math
from collections import Counter
from dataclasses import replace

from tests.support import (
    collect_column,
    export,
    read_latest_output,
    collect_sorted_rows,
    sessions,
)
from visitcast.columns import VISIT_START_TIME, VISITOR_ID
from visitcast.functions.dates import to_epoch_seconds
from visitcast.operators.periods import PERIODS, tag_slices
from visitcast.plans.baseline import split_export
from visitcast.queries import splits


def test_stable_folds_are_balanced_and_consistent_across_train_and_test(
    spark, large_data_dir
):
    assignments = (
        splits.stable_visitor_folds(spark, large_data_dir)
        .select(VISITOR_ID, "fold")
        .distinct()
        .collect()
    )
    visitor_count = len({visitor_id for visitor_id, _ in assignments})
    fold_sizes = Counter(fold for _, fold in assignments)
    assert len(assignments) == visitor_count
    assert sorted(fold_sizes) == list(range(1, 11))
    assert all(
        abs(size - visitor_count / 10) <= 1.5 * math.sqrt(visitor_count)
        for size in fold_sizes.values()
    )


def test_approximate_time_block_folds_are_ordered_and_balanced(spark, large_data_dir):
    folds_pdf = (
        splits.approx_time_block_folds(spark, large_data_dir)
        .toArrow()
        .to_pandas()
        .sort_values([VISIT_START_TIME, "fold"])
    )
    assert folds_pdf["fold"].is_monotonic_increasing
    assert folds_pdf.groupby(VISIT_START_TIME)["fold"].nunique().max() == 1
    tolerance = (
        0.002 * len(folds_pdf) + folds_pdf[VISIT_START_TIME].value_counts().max()
    )
    assert all(
        abs((folds_pdf["fold"] == fold).sum() - len(folds_pdf) / 10) <= tolerance
        for fold in range(1, 11)
    )


def test_date_range_ends_at_midnight_unless_whole_last_day_is_set(spark):
    date_range = PERIODS["period_1"].observation
    df = sessions(
        spark,
        *(
            {VISIT_START_TIME: to_epoch_seconds(date_range.last) + seconds}
            for seconds in (0, 1, 86_399, 86_400)
        ),
    )
    assert collect_column(df.where(date_range.holds_session()), "row_id") == [1]
    assert collect_column(
        df.where(replace(date_range, whole_last_day=True).holds_session()), "row_id"
    ) == [1, 2, 3]


def test_session_is_tagged_with_every_matching_time_slice(spark):
    df = sessions(
        spark,
        {VISIT_START_TIME: to_epoch_seconds(dt.date(2017, 7, 1))},
        {VISIT_START_TIME: 0},
    )
    expected = [(1, "period_2", "observation"), (1, "validation", "observation")]
    assert collect_sorted_rows(tag_slices(df), "row_id", "period", "phase") == expected


def test_development_split_includes_cutoff_date(spark, tmp_path):
    split_export(
        export(spark, {"date": 20170531}, {"date": 20170601}, {"date": 20170532}),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        read_latest_output(spark, tmp_path, "development"), "date"
    ) == [(20170531,)]
    assert collect_sorted_rows(
        read_latest_output(spark, tmp_path, "validation"), "date"
    ) == [(20170601,)]
