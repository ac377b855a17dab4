"""Visitor and revenue metrics computed from the raw exports. All rows are included, even those with malformed JSON."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import ROW_ID, VISITOR_ID
from visitcast.operators import revenue
from visitcast.operators.flatten import declared_leaves, with_leaves, with_revenue
from visitcast.operators.lookup import with_membership_flag
from visitcast.operators.schema import append_tables
from visitcast.queries.inputs import read_train_test
from visitcast.sources.tables import read_table


def visitor_log_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's total revenue and log revenue, the models' prediction target.

    The log transform is applied after summing. Non-paying visitors are included with a value of 0.
    """
    return revenue.visitor_revenue(
        with_revenue(read_table(spark, data_dir, "export_train"))
    ).drop("revenue_sessions")


def revenue_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all visitors in the legacy export by log revenue.

    Plotting log revenue against ``rank_no`` shows how few visitors pay.
    """
    return revenue.rank_curve(with_revenue(read_table(spark, data_dir, "legacy_train")))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top N% of paying visitors, for N from 1 to 100.

    This tests the 80/20 rule. ``top_percent`` is relative to paying visitors, and ``visitor_share`` to all visitors.
    """
    return revenue.concentration(
        with_revenue(read_table(spark, data_dir, "export_train"))
    )


def revenue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session-level and visitor-level conversion rates for each export.

    A session with a recorded revenue of 0 counts as a revenue session, but a paying visitor must have a total above 0.
    """
    exports = read_train_test(spark, data_dir, "export")
    return append_tables(
        {
            name: revenue.conversion_rates(with_revenue(raw_df))
            for name, raw_df in exports.items()
        }
    )


def visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and visitors in the train and test exports, and the visitors common to both.

    A small overlap means that a model cannot rely on having seen a visitor during training.
    """
    return revenue.overlap(**read_train_test(spark, data_dir, "export"))


def returning_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored test session's visitor also appears in train.

    Filter on ``seen_in_train`` to evaluate a model separately on returning and new visitors.
    """
    train, test = read_train_test(spark, data_dir, "reduced").values()
    return with_membership_flag(
        test.select(ROW_ID, VISITOR_ID), train, [VISITOR_ID], "seen_in_train"
    )


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions and revenue for the most frequent values of ten dimensions.

    The dimensions cover device, geography, traffic and engagement. No cleaning is applied, so placeholders form their
    own categories, and ``mean_revenue`` covers only sessions with revenue.
    """
    raw_df = read_table(spark, data_dir, "legacy_train", spread=True)
    return revenue.revenue_breakdown(
        with_leaves(with_revenue(raw_df), declared_leaves(revenue.BREAKDOWN_DIMENSIONS))
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions in the legacy exports and, for train, daily sessions with revenue.

    Days come from the ``date`` column, the shop's local date, which may differ from the UTC date of the start time.
    """
    train, test = read_train_test(spark, data_dir, "legacy").values()
    return append_tables(
        {
            "train": revenue.daily_counts(with_revenue(train)),
            "test": revenue.daily_counts(test),
        }
    )
