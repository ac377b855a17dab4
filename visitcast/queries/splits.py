"""Time slices, the holdout split and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import DATASET, ROW_ID, VISIT_START_TIME, VISITOR_ID
from visitcast.operators import folds
from visitcast.operators.folds import FOLD
from visitcast.operators.periods import tag_slices
from visitcast.operators.schema import append_tables
from visitcast.plans.baseline import split_export
from visitcast.queries.inputs import read_train_test
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table


def time_slice_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in each observation and target slice of the three backtest periods.

    Slices end at 00:00 on their last day and may overlap, so a session can appear twice or not at all.
    """
    return tag_slices(read_table(spark, data_dir, "reduced_train")).select(
        ROW_ID, "period", "phase", VISITOR_ID, VISIT_START_TIME
    )


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy train export as development and validation tables, and return summary statistics for both.

    Validating on dates after 31 May 2017 simulates predicting on future data.
    """
    return split_export(
        read_table(spark, data_dir, "legacy_train"), new_scratch_path(spark, "holdout")
    )


def distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct visitor IDs in the train set, numbered in lexicographic order."""
    return folds.number_visitors(read_table(spark, data_dir, "reduced_train")).rows


def visitor_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sessions to ten folds grouped by visitor, with an equal number of visitors per fold.

    This ensures no model is validated on a visitor it was trained on. The folds depend only on the set of IDs.
    """
    return folds.with_visitor_folds(
        read_table(spark, data_dir, "reduced_train").select(ROW_ID, VISITOR_ID)
    )


def stable_visitor_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visitors to ten roughly equal folds that are stable across tables and as data grows.

    The fold is a hash of the visitor ID, so no shuffle is needed.
    """
    sessions_df = append_tables(read_train_test(spark, data_dir, "reduced"))
    return sessions_df.select(
        DATASET, ROW_ID, VISITOR_ID, folds.stable_visitor_fold().alias(FOLD)
    )


def time_block_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number sessions chronologically and assign them to ten contiguous folds of equal size.

    Ties are broken by ``row_id``, and any remainder goes to the first folds.
    """
    return folds.with_time_folds(
        read_table(spark, data_dir, "reduced_train").select(ROW_ID, VISIT_START_TIME)
    )


def approx_time_block_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sessions to ten nearly equal time-block folds without a global sort.

    Each boundary has a rank error of at most 0.05%, and sessions with the same start time share a fold.
    """
    sessions_df = read_table(spark, data_dir, "reduced_train")
    return sessions_df.select(
        ROW_ID, VISIT_START_TIME, folds.approximate_time_fold(sessions_df).alias(FOLD)
    )


def fold_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visitor overlap between each time-block fold and its training set.

    This leakage makes time-block scores overly optimistic. Visitor folds have no such overlap.
    """
    sessions_df = read_table(spark, data_dir, "reduced_train")
    return folds.leakage(sessions_df.withColumn(FOLD, folds.time_fold(sessions_df)))
