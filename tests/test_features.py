"""Test session features and visitor aggregations against hand-computed values and pandas."""

import math
import random

import pytest

from tests.support import collect_column, collect_sorted_rows, sessions
from visitcast.columns import (
    BROWSER,
    DEVICE_CATEGORY,
    HITS,
    PAGEVIEWS,
    REGION,
    REVENUE,
    VISIT_START_TIME,
    VISITOR_ID,
)
from visitcast.operators.features import with_all_features, with_daily_sequence
from visitcast.operators.rollup import ACTIVITY_STATISTICS, roll_up_visitors

LN_2 = math.log(2)

FIVE_SESSIONS = [
    dict(
        zip(
            [
                VISITOR_ID,
                VISIT_START_TIME,
                BROWSER,
                DEVICE_CATEGORY,
                REGION,
                HITS,
                PAGEVIEWS,
                REVENUE,
            ],
            values,
        )
    )
    for values in [
        ("007", 1483228800, "Chrome", "desktop", "CA", 1, 1, 0.0),
        ("007", 1484438400, "Chrome", "mobile", "CA", 3, 3, 1e6),
        ("007", 1484438401, "Safari", "mobile", None, 7, 0, 3e6),
        ("7", 1487116800, None, "tablet", "NY", 1, 0, 0.0),
        ("9999999999999999999", 1515974400, "opera", "desktop", "CA", 3, 1, 0.0),
    ]
]


def test_features_match_hand_computed_values(spark, either_join):
    sessions_df = sessions(spark, *FIVE_SESSIONS)
    features_df = with_all_features(sessions_df)
    actual = features_df.orderBy("row_id").toArrow().to_pydict()
    assert len(features_df.columns) == len(sessions_df.columns) + 36
    assert actual["weekday"] == [6, 6, 6, 2, 0]
    assert actual["weekofyear"] == [52, 2, 2, 7, 3]
    assert actual["browser_category"] == [
        "Chrome_desktop",
        "Chrome_mobile",
        "Safari_mobile",
        None,
        "opera_desktop",
    ]
    assert actual["day_unique_user_count"] == [1, 3, 3, 3, 3]
    assert actual["month_unique_user_count"] == [2, 2, 2, 1, 2]
    assert actual["count_hits_per_network_domain"] == [None] * 5
    assert actual["sum_hits_per_region"] == pytest.approx(
        [5 * LN_2, 5 * LN_2, None, LN_2, 5 * LN_2]
    )
    assert actual["user_hits_sum_to_mean"] == pytest.approx(
        [10 / 7, 10 / 7, 10 / 7, 5 / 21, 10 / 21]
    )
    assert actual["user_pageviews_to_region"] == pytest.approx(
        [2.25, 2.25, None, None, 0.75]
    )


def test_undefined_logarithms_are_skipped(spark):
    (row,) = with_all_features(sessions(spark, {HITS: -1, REGION: "CA"})).collect()
    assert (
        row.sum_hits_per_region,
        row.count_hits_per_region,
        row.mean_hits_per_region,
    ) == (0, 0, None)
    assert (row[HITS], row.user_hits_sum, row.user_hits_sum_to_mean) == (None, 0, None)


def test_empty_input_returns_no_feature_rows(spark):
    assert with_all_features(sessions(spark)).collect() == []


def test_daily_sequence_orders_visits_by_time_within_utc_day(spark):
    sequence_df = with_daily_sequence(
        sessions(
            spark, *({VISIT_START_TIME: start} for start in (86_399, 5, 5, 86_400))
        )
    )
    assert collect_column(sequence_df, "user_cumcnt_per_day") == [3, 1, 2, 1]
    assert collect_column(
        sequence_df, "user_cumcnt_sum_ratio_per_day"
    ) == pytest.approx([1, 1 / 3, 2 / 3, 1])


def test_visitor_rollup_matches_pandas(spark):
    rng = random.Random(3)
    visitor_ids = ["shared"] * 100 + [str(rng.randrange(60)) for _ in range(200)]
    df = sessions(
        spark,
        *(
            {VISITOR_ID: v}
            | {name: rng.randrange(-1, 9) for name in ACTIVITY_STATISTICS}
            for v in visitor_ids
        ),
    )
    expected = df.toArrow().to_pandas().groupby(VISITOR_ID).agg(ACTIVITY_STATISTICS)
    actual = (
        roll_up_visitors(df).toArrow().to_pandas().set_index(VISITOR_ID).sort_index()
    )
    for name, statistic in expected:
        assert list(actual[f"{name}_{statistic}"]) == pytest.approx(
            list(expected[name, statistic])
        )


def test_target_is_log_total_revenue_and_requires_revenue_column(spark):
    df = sessions(spark, *FIVE_SESSIONS)
    assert collect_sorted_rows(roll_up_visitors(df), "target") == [
        (0,),
        (0,),
        (pytest.approx(math.log1p(4e6)),),
    ]
    assert "target" not in roll_up_visitors(df.drop(REVENUE)).columns
