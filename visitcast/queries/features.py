"""Session features, visitor-level aggregates and feature matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitcast.columns import (
    CATEGORICAL_COLUMNS,
    DATE,
    HITS,
    LABEL,
    NETWORK_DOMAIN,
    PAGEVIEWS,
    REVENUE,
    ROW_ID,
    VISIT_START_TIME,
    VISIT_ID,
    VISIT_NUMBER,
    VISITOR_ID,
)
from visitcast.functions.dates import CALENDAR_PARTS
from visitcast.functions.numbers import to_log
from visitcast.operators import features
from visitcast.operators.features import (
    BY_COUNTRY,
    BY_DAY,
    BY_NETWORK_DOMAIN,
    BY_REGION,
)
from visitcast.operators.periods import PERIODS, SPLIT, period_targets
from visitcast.operators.rollup import roll_up_visitors
from visitcast.operators.schema import append_tables
from visitcast.plans.baseline import NUMERIC_FEATURES, store_baseline_matrix
from visitcast.plans.matrices import (
    ACTUAL_REVENUE,
    store_backtest_matrices,
    store_ensemble_matrices,
)
from visitcast.plans.visitor_totals import merge_period
from visitcast.queries.inputs import get_train_test_paths, read_train_test
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table

_CALENDAR_FEATURES = (
    *CALENDAR_PARTS,
    *features.CALENDAR_VISITOR_FEATURES,
    *BY_DAY.features,
)


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_row_features(read_table(spark, data_dir, "reduced_train"))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 36 calendar, device, network, geographic and visitor features for each train session.

    Hits, pageviews and visit number are log1p-transformed, and all aggregates use the transformed values. A null
    grouping key or a zero denominator yields null.
    """
    return features.with_all_features(
        read_table(spark, data_dir, "reduced_train")
    ).select(
        *(ROW_ID, VISITOR_ID, DATE, VISIT_NUMBER, HITS, PAGEVIEWS),
        *_CALENDAR_FEATURES,
        *features.DEVICE_FEATURES,
        *BY_NETWORK_DOMAIN.features,
        *BY_REGION.features,
        *BY_COUNTRY.features,
        *features.VISITOR_FEATURES,
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's date parts, with distinct visitor counts and hit aggregates grouped by date part.

    Each part is grouped independently: month 1 covers every January, and day 1 covers the first of every month.
    """
    return features.with_calendar_statistics(_load_train_rows(spark, data_dir)).select(
        ROW_ID, *_CALENDAR_FEATURES
    )


def network_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit and pageview aggregates for each session's network domain.

    The key is skewed: a few domains account for most sessions, while the long tail grows with the data.
    """
    sessions = features.with_group_statistics(
        _load_train_rows(spark, data_dir), [BY_NETWORK_DOMAIN]
    )
    return sessions.select(ROW_ID, NETWORK_DOMAIN, *BY_NETWORK_DOMAIN.features)


def region_country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregates for each session's region and country.

    Regions are grouped by name only, so same-named regions in different countries share a group.
    """
    sessions = features.with_group_statistics(
        _load_train_rows(spark, data_dir), [BY_REGION, BY_COUNTRY]
    )
    return sessions.select(ROW_ID, *BY_REGION.features, *BY_COUNTRY.features)


def visitor_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's visitor activity totals and their ratios to the global and regional means.

    The global mean is computed over sessions, so frequent visitors are weighted more heavily.
    """
    sessions = features.with_visitor_statistics(_load_train_rows(spark, data_dir))
    return sessions.select(ROW_ID, VISITOR_ID, *features.VISITOR_FEATURES)


def daily_visit_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's sequence number per visitor and day, and its ratio to the visitor's daily session count.

    Days are in UTC. Sessions are ordered by start time, so late-arriving rows are sequenced correctly.
    """
    sessions = read_table(spark, data_dir, "reduced_train").select(
        ROW_ID, VISITOR_ID, VISIT_START_TIME
    )
    return features.with_daily_sequence(sessions).drop(VISIT_START_TIME)


def visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions to one row per visitor with 16 activity statistics and the log revenue target.

    The statistics use untransformed counts, and medians are exact even for the visitor with the most sessions.
    """
    return roll_up_visitors(read_table(spark, data_dir, "reduced_train")).drop(
        "sessions"
    )


def visitor_period_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed visitor's activity and target-window revenue for each backtest period.

    Rows are labeled examples for forecasting. Visitors who did not return have a target of 0.
    """
    return period_targets(read_table(spark, data_dir, "reduced_train"))


def visitor_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train visitor totals, upsert the later test period, and return the merged table.

    The result matches a full recompute over both tables, but the incremental merge never rereads the train sessions.
    """
    train, test = read_train_test(spark, data_dir, "reduced").values()
    totals_path = new_scratch_path(spark, "visitor-totals")
    merge_period(train, "train", totals_path)
    return merge_period(test, "test", totals_path)


def baseline_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline model's 29 numeric features, label and time-based split from the legacy exports.

    Categorical columns are label-encoded over train and test combined. No cleaning is applied, and missing numeric
    values remain null.
    """
    paths = dict(zip(("train", "test"), get_train_test_paths(data_dir, "legacy")))
    matrix = store_baseline_matrix(spark, paths, new_scratch_path(spark, "baseline"))
    numeric_columns = [col(name).cast("double") for name in NUMERIC_FEATURES]
    return matrix.select(
        SPLIT,
        VISITOR_ID,
        VISIT_ID,
        *CATEGORICAL_COLUMNS,
        *numeric_columns,
        to_log(col(REVENUE)).alias(LABEL),
    )


def ensemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main job's train and test feature matrices and return their union.

    Features are computed per table, and categorical columns are label-encoded over both. Every column except
    ``dataset``, ``row_id``, the visitor ID and ``label`` is a feature.
    """
    matrices = store_ensemble_matrices(
        **read_train_test(spark, data_dir, "reduced"),
        folder=new_scratch_path(spark, "matrices"),
    )
    return append_tables(matrices._asdict()).drop(ACTUAL_REVENUE, VISIT_START_TIME)


def backtest_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the backtest matrices: ``train`` is the observation window and ``test`` the target window.

    Features are computed per window, and strings are label-encoded in order of first appearance in the observation
    window, so no future data leaks into ``train``.
    """
    sessions = read_table(spark, data_dir, "reduced_train")
    matrices = store_backtest_matrices(
        sessions, PERIODS["validation"], new_scratch_path(spark, "matrices")
    )
    return append_tables(matrices._asdict()).drop(ACTUAL_REVENUE, VISIT_START_TIME)
