"""Queries that backfill each streaming job from a stored table and return the stream's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import (
    BROWSER,
    CITY,
    COUNTRY,
    HITS,
    IS_TRUE_DIRECT,
    KEYWORD,
    MONTH,
    PAGEVIEWS,
    REVENUE,
)
from visitcast.operators.records import SESSION_KEY
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table
from visitcast.streaming import jobs
from visitcast.streaming.backfill import backfill


def stream_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, clean and append sessions as export files arrive.

    Rows with invalid JSON are quarantined, and each row is written exactly once, even across restarts.
    """
    export_df = read_table(spark, data_dir, "export_train", spread=True)
    sessions_df = backfill(
        export_df, jobs.session_stream, new_scratch_path(spark, "stream")
    )
    leaf_columns = [
        BROWSER,
        CITY,
        COUNTRY,
        KEYWORD,
        HITS,
        PAGEVIEWS,
        REVENUE,
        IS_TRUE_DIRECT,
    ]
    return sessions_df.select(*SESSION_KEY, MONTH, *leaf_columns)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sessions and sessions with revenue per shop-local date, including late-arriving rows.

    Rows can arrive weeks late, so daily counts are never finalized.
    """
    export_df = read_table(spark, data_dir, "export_train")
    return backfill(
        export_df, jobs.daily_activity_stream, new_scratch_path(spark, "stream")
    )


def stream_visitor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's running revenue total and its log transform.

    Visitor state never expires, and each batch writes only the visitors it updated.
    """
    export_df = read_table(spark, data_dir, "export_train")
    return backfill(
        export_df, jobs.visitor_revenue_stream, new_scratch_path(spark, "stream")
    )


def stream_visitor_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visitor's log revenue by scoring incoming sessions with the saved models.

    The result does not depend on how the sessions are split into batches.
    """
    stream_factory = partial(
        jobs.visitor_score_stream, nodes=read_table(spark, data_dir, "tree_nodes")
    )
    return backfill(
        read_table(spark, data_dir, "reduced_test"),
        stream_factory,
        new_scratch_path(spark, "stream"),
    )
