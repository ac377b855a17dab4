"""Column profiling queries for the session tables."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import VISITOR_ID
from visitcast.operators import profiling
from visitcast.operators.schema import append_tables, columns_of_type
from visitcast.plans.exploration import explore
from visitcast.plans.matrices import coded_columns
from visitcast.plans.preparation import flatten_all
from visitcast.queries.inputs import get_train_test_paths, read_train_test
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report for the legacy exports and return its summary.

    The summary has one row each for train and test: row count, rejected rows, columns, visitors, revenue and date range.
    """
    return explore(
        spark,
        *get_train_test_paths(data_dir, "legacy"),
        new_scratch_path(spark, "exploration")
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constant columns in the flattened legacy train export.

    These carry no information. Null counts as a distinct value, so a column with one value plus nulls is not constant.
    """
    return profiling.constant_values(
        flatten_all(read_table(spark, data_dir, "legacy_train", spread=True)).accepted
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored session columns that have missing values, ranked by missing count.

    Null and NaN count as missing; empty strings do not. Percentages are rounded half-to-even to one decimal place.
    """
    return profiling.missing_values(read_train_test(spark, data_dir, "reduced"))


def column_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's flattened columns by data type to reveal schema drift between train and test.

    A JSON leaf is inferred as boolean or double if all its values have that type, and as string otherwise.
    """
    exports = read_train_test(spark, data_dir, "export", spread=True)
    return append_tables(
        {name: profiling.flat_type_counts(raw_df) for name, raw_df in exports.items()}
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality of each categorical column and flag binary columns.

    This guides the choice of encoding. Null counts as one distinct value.
    """
    sessions = read_table(spark, data_dir, "reduced_train")
    return profiling.cardinalities(
        sessions,
        columns_of_type(sessions, ["string", "boolean"], excluding=[VISITOR_ID]),
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per string column, how much of the test data falls outside a vocabulary fitted on train.

    Unseen and missing values share one code, so a high ``uncoded_share`` indicates a feature that will not generalize.
    """
    train, test = read_train_test(spark, data_dir, "reduced").values()
    return profiling.unseen_categories(train, test, coded_columns(train, ["string"]))
