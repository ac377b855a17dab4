"""Low-cost approximations of reports whose exact versions shuffle every distinct value."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import NETWORK_DOMAIN, SOURCE, VISITOR_ID
from visitcast.operators import sketches
from visitcast.operators.flatten import with_revenue
from visitcast.operators.frequent_values import frequent_values
from visitcast.queries.inputs import read_train_test
from visitcast.sources.tables import read_table


def approx_calendar_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per month, day of the month, weekday and week.

    Session counts are exact, and visitor counts have a standard error under 1%.
    """
    return sketches.calendar_visitors(read_table(spark, data_dir, "reduced_train"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every JSON leaf in the train export.

    Use this to size the encoding dictionaries before building them.
    """
    return sketches.leaf_cardinalities(
        read_table(spark, data_dir, "export_train", spread=True)
    )


def approx_visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors in the train export, the test export, their union and their intersection.

    Each table is scanned once to build a small sketch, and the set operations run on the sketches.
    """
    return sketches.overlap(**read_train_test(spark, data_dir, "export"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of total revenue per paying visitor.

    Each percentile is an actual visitor's total, with a rank error of at most 0.05%.
    """
    return sketches.revenue_percentiles(
        with_revenue(read_table(spark, data_dir, "export_train"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent visitors, network domains and traffic sources, with their session counts.

    These are the keys that would skew a join. No omitted value outnumbers a listed one by 0.1% of the rows or more.
    """
    top_df = frequent_values(
        read_table(spark, data_dir, "reduced_train"),
        [VISITOR_ID, NETWORK_DOMAIN, SOURCE],
    )
    return top_df.select(
        "column_name", "rank_no", "category", "sessions", "filled_rows"
    )
