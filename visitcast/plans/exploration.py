"""Exploratory analysis of train and test exports: shape, revenue, visitors, constants, breakdowns and daily counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from visitcast.columns import (
    DATASET,
    DATE,
    REVENUE,
    VISIT_START_TIME,
    VISIT_ID,
    VISITOR_ID,
)
from visitcast.functions.numbers import parse_number, total
from visitcast.functions.sql import string_array_sql, text_literal
from visitcast.operators.flatten import Screened
from visitcast.operators.ordering import preview
from visitcast.operators.profiling import constant_values
from visitcast.operators.revenue import (
    BREAKDOWN_DIMENSIONS,
    revenue_breakdown,
    daily_counts,
    conversion_rates,
    rank_curve,
    visitor_revenue,
)
from visitcast.operators.schema import append_tables, columns_except, constant_rows
from visitcast.plans.preparation import load_flat, quarantine_tables
from visitcast.sources.runs import new_run
from visitcast.sources.tables import save_table, save_tables

_COUNT_COLUMNS = (
    "sessions",
    "rejected_rows",
    "column_count",
    "constant_columns",
    "own_columns",
    "visitors",
    "common_visitors",
    "revenue_sessions",
    "paying_visitors",
)


def explore(
    spark: SparkSession, train_path: str, test_path: str, output_path: str
) -> DataFrame:
    """Parse both exports once, write every report as a table, and return the ``summary``.

    The data is not cleaned: placeholders count as values, and missing revenue stays null rather than 0.
    """
    exports = load_flat(spark, {"train": train_path, "test": test_path})
    flat_dfs = {name: export.accepted for name, export in exports.items()}
    session_dfs = {name: _with_numeric_revenue(df) for name, df in flat_dfs.items()}
    train = session_dfs["train"]
    dimensions = {
        name: limit
        for name, limit in BREAKDOWN_DIMENSIONS.items()
        if name in train.columns
    }
    train_only_columns = columns_except(flat_dfs["train"], flat_dfs["test"].columns)

    reports = {
        "preview": lambda: preview(
            flat_dfs["train"], [VISIT_START_TIME, VISITOR_ID, VISIT_ID]
        ),
        "revenue_curve": lambda: rank_curve(train),
        "revenue_shares": conversion_rates(train),
        "constant_columns": lambda: append_tables(
            {name: constant_values(df) for name, df in flat_dfs.items()}
        ),
        "train_only_columns": constant_rows(
            spark, f"explode({string_array_sql(train_only_columns)}) AS column_name"
        ),
        "breakdowns": lambda: revenue_breakdown(train, dimensions),
        "daily_counts": append_tables(
            {
                "train": daily_counts(train),
                "test": daily_counts(flat_dfs["test"].select(DATE)),
            }
        ),
        "visitors": _visitor_counts(session_dfs),
    }
    with new_run(spark, output_path) as run_dir:
        saved_reports = save_tables(
            spark, reports | quarantine_tables(exports), run_dir
        )
        return save_table(
            _build_summary(spark, exports, saved_reports), f"{run_dir}/summary"
        )


def _with_numeric_revenue(flat_df: DataFrame) -> DataFrame:
    raw_revenue = col(REVENUE) if REVENUE in flat_df.columns else lit(None)
    return flat_df.withColumn(REVENUE, parse_number(raw_revenue.cast("string")))


def _visitor_counts(session_dfs: dict[str, DataFrame]) -> DataFrame:
    all_sessions = append_tables(
        {name: df.select(VISITOR_ID, REVENUE) for name, df in session_dfs.items()}
    )
    # Each window partition has at most one row per dataset.
    is_common = count("*").over(Window.partitionBy(VISITOR_ID)) > 1
    return (
        visitor_revenue(all_sessions, within=[DATASET])
        .withColumn("is_common", is_common)
        .groupBy(DATASET)
        .agg(
            F.sum("sessions").alias("sessions"),
            count("*").alias("visitors"),
            count_if("is_common").alias("common_visitors"),
            F.sum("revenue_sessions").alias("revenue_sessions"),
            count_if(col("revenue") > 0).alias("paying_visitors"),
        )
    )


def _build_summary(
    spark: SparkSession, exports: dict[str, Screened], reports: dict[str, DataFrame]
) -> DataFrame:
    """Aggregate the saved reports into one summary row per dataset."""
    metric_dfs = [
        reports["constant_columns"].selectExpr(DATASET, "1L AS constant_columns"),
        reports["daily_counts"].select(DATASET, "visit_date"),
    ]
    for name, other_name in (("train", "test"), ("test", "train")):
        flat_df = exports[name].accepted
        dataset_expr = f"{text_literal(name)} AS {DATASET}"
        exclusive_columns = columns_except(
            flat_df, exports[other_name].accepted.columns
        )
        metric_dfs.append(
            constant_rows(
                spark,
                dataset_expr,
                f"{len(flat_df.columns)}L column_count",
                f"{len(exclusive_columns)}L own_columns",
            )
        )
        metric_dfs.append(
            reports[f"quarantine/{name}"].selectExpr(
                dataset_expr, "1L AS rejected_rows"
            )
        )

    combined_df = reports["visitors"]
    for metric_df in metric_dfs:
        combined_df = combined_df.unionByName(metric_df, allowMissingColumns=True)
    return combined_df.groupBy(DATASET).agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
    )
