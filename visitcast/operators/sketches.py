"""Approximate reports that use mergeable sketches to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from visitcast.columns import DATASET, REVENUE, VISIT_START_TIME, VISITOR_ID
from visitcast.functions.dates import CALENDAR_PARTS, CYCLICAL_PARTS, utc_date
from visitcast.functions.numbers import to_log, total
from visitcast.operators.discovery import count_leaves
from visitcast.operators.revenue import visitor_revenue
from visitcast.operators.schema import append_tables

# Sketch sizes and their expected errors.
_HLL_BITS = 14  # 0.8% standard error
_THETA_BITS = 15  # 0.55% standard error
_QUANTILE_ACCURACY = 2_000  # rank error within 0.05%

# Reports with few groups pre-merge their per-task sketches into this many buckets before the final merge.
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def _distinct_sketch(value: Column) -> Column:
    # Hash values first because sketches ignore empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_BITS).alias(
        "sketch"
    )


def _distinct_estimate(count_column: str) -> Column:
    return least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum(count_column))


def calendar_visitors(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct visitors per value of each cyclical calendar part, using daily sketches."""
    daily_sketches = sessions.groupBy(
        utc_date(col(VISIT_START_TIME)).alias("visit_date")
    ).agg(count("*").alias("sessions"), _distinct_sketch(col(VISITOR_ID)))
    part_columns = [
        CALENDAR_PARTS[part]("visit_date").alias(part) for part in CYCLICAL_PARTS
    ]
    unpivoted_df = daily_sketches.unpivot(
        ["sessions", "sketch"], part_columns, "calendar_part", "part_value"
    )
    return unpivoted_df.groupBy("calendar_part", "part_value").agg(
        F.sum("sessions").alias("sessions"),
        _distinct_estimate("sessions").alias("visitors"),
    )


def leaf_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Return the non-null row count and approximate distinct count of each JSON leaf."""
    value_counts = count_leaves(raw_df, by_value=True).filter("kind != 'null'")
    buckets = value_counts.select("*", _merge_bucket()).groupBy(
        array_join("path", "_").alias("column_name"), "lane"
    )
    buckets = buckets.agg(F.sum("rows").alias("rows"), _distinct_sketch(col("value")))
    return buckets.groupBy("column_name").agg(
        F.sum("rows").alias("filled_rows"),
        _distinct_estimate("rows").alias("distinct_values"),
    )


def overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with exact session counts and estimated visitors per dataset, their union and their intersection."""
    combined_df = append_tables(
        {"train": train.select(VISITOR_ID), "test": test.select(VISITOR_ID)}
    )
    buckets = combined_df.select("*", _merge_bucket()).groupBy(DATASET, "lane")
    buckets = buckets.agg(
        count("*").alias("rows"),
        theta_sketch_agg(xxhash64(VISITOR_ID), _THETA_BITS).alias("sketch"),
    )

    def mask_to_dataset(dataset: str, column: str) -> Column:
        return when(col(DATASET) == dataset, col(column))

    merged_df = buckets.agg(
        *(
            total(mask_to_dataset(dataset, "rows")).alias(f"{dataset}_sessions")
            for dataset in ("train", "test")
        ),
        *(
            theta_union_agg(mask_to_dataset(dataset, "sketch"), _THETA_BITS).alias(
                dataset
            )
            for dataset in ("train", "test")
        ),
    )
    estimate = theta_sketch_estimate
    return merged_df.select(
        "train_sessions",
        "test_sessions",
        estimate("train").alias("train_visitors"),
        estimate("test").alias("test_visitors"),
        estimate(theta_union("train", "test", _THETA_BITS)).alias("all_visitors"),
        least(
            estimate(theta_intersection("train", "test")),
            estimate("train"),
            estimate("test"),
        ).alias("common_visitors"),
    )


def revenue_percentiles(sessions: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of total revenue per paying visitor. Only sessions with revenue are shuffled."""
    paying_visitors = visitor_revenue(sessions.dropna(subset=REVENUE)).filter(
        "revenue > 0"
    )
    quantiles = ", ".join(f"{percentile}D / 100" for percentile in range(1, 100))
    summary = paying_visitors.selectExpr(
        "count(*) AS paying_visitors",
        f"percentile_approx(revenue, array({quantiles}), {_QUANTILE_ACCURACY}) AS amounts",
    )
    return summary.selectExpr(
        "paying_visitors", "posexplode(amounts) AS (position, revenue)"
    ).select(
        (col("position") + 1).alias("percentile_no"),
        "paying_visitors",
        "revenue",
        to_log(col("revenue")).alias("log_revenue"),
    )
