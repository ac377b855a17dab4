"""Incrementally update a table of per-visitor totals by period, without rereading earlier sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, some, when

from visitcast.columns import HITS, REVENUE, VISIT_START_TIME, VISITOR_ID
from visitcast.functions.numbers import to_log, total
from visitcast.sources.runs import read_latest_manifest, new_run, write_manifest
from visitcast.sources.tables import load_table, save_table

# Maps each stored metric to the aggregate function that merges its partial values.
_MERGE_AGGREGATES = {
    "sessions": total,
    "first_start": F.min,
    "last_start": F.max,
    "hits_sum": total,
    "hits_max": F.max,
    "revenue": total,
}


def merge_period(sessions: DataFrame, period: str, store_path: str) -> DataFrame:
    """Merge one period's sessions into the store and return the totals. Idempotent per period name.

    ``outcome`` records how the latest merge affected each visitor: ``inserted``, ``updated`` or ``unchanged``.
    """
    spark = sessions.sparkSession
    manifest = read_latest_manifest(spark, store_path)
    merged_periods = [] if manifest is None else manifest["periods"]
    if period not in merged_periods:
        partial_totals = _sessions_to_totals(sessions).withColumn("is_new", lit(True))
        if merged_periods:
            partial_totals = partial_totals.unionByName(
                _load_stored_totals(spark, store_path)
                .drop("outcome")
                .withColumn("is_new", lit(False))
            )
        outcome = (
            when(every("is_new"), "inserted")
            .when(some("is_new"), "updated")
            .otherwise("unchanged")
        )
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()
        ]
        with new_run(spark, store_path, period) as run_dir:
            save_table(
                partial_totals.groupBy(VISITOR_ID).agg(
                    outcome.alias("outcome"), *aggregates
                ),
                f"{run_dir}/totals",
            )
            write_manifest(spark, run_dir, {"periods": [*merged_periods, period]})
    return read_totals(spark, store_path)


def read_totals(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the stored totals, adding mean hits and replacing revenue with log revenue."""
    derived_columns = {
        "hits_mean": col("hits_sum") / col("sessions"),
        "log_revenue": to_log(col("revenue")),
    }
    return (
        _load_stored_totals(spark, store_path)
        .withColumns(derived_columns)
        .drop("revenue")
    )


def _load_stored_totals(spark: SparkSession, store_path: str) -> DataFrame:
    return load_table(spark, f"{store_path}/latest/totals")


def _sessions_to_totals(sessions: DataFrame) -> DataFrame:
    """Convert each session to a single-session partial aggregate in the totals schema."""
    return sessions.select(
        VISITOR_ID,
        lit(1).alias("sessions"),
        col(VISIT_START_TIME).alias("first_start"),
        col(VISIT_START_TIME).alias("last_start"),
        col(HITS).alias("hits_sum"),
        col(HITS).alias("hits_max"),
        col(REVENUE).alias("revenue"),
    )
