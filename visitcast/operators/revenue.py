"""Traffic and revenue reports. Input sessions have a numeric revenue column that is null if none was recorded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    try_divide,
    when,
)

from visitcast.columns import DATE, REVENUE, VISITOR_ID
from visitcast.concurrency import run_concurrently
from visitcast.functions.constants import map_lookup
from visitcast.functions.dates import compact_date
from visitcast.functions.numbers import to_log, total
from visitcast.operators.ordering import NumberedRows, number_rows, top_per_group
from visitcast.operators.profiling import (
    string_expressions,
    sessions_per_dataset,
    value_counts,
)
from visitcast.operators.schema import append_tables

# Default breakdown dimensions, mapped to the number of top values to keep; None keeps all.
BREAKDOWN_DIMENSIONS = {
    "device_browser": 10,
    "device_deviceCategory": 10,
    "device_operatingSystem": 10,
    "geoNetwork_continent": 10,
    "geoNetwork_subContinent": None,
    "geoNetwork_networkDomain": 10,
    "trafficSource_source": 10,
    "trafficSource_medium": None,
    "totals_pageviews": 60,
    "totals_hits": 60,
}


def visitor_revenue(sessions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate session count, count of sessions with revenue, total revenue and log revenue per visitor."""
    return sessions.groupBy(*within, VISITOR_ID).agg(
        count("*").alias("sessions"),
        count(REVENUE).alias("revenue_sessions"),
        total(REVENUE).alias("revenue"),
        to_log(total(REVENUE)).alias("log_revenue"),
    )


def conversion_rates(sessions: DataFrame) -> DataFrame:
    """Return one row with the counts and rates of sessions with revenue and of paying visitors."""
    paying_count = count_if(col("revenue") > 0)
    return visitor_revenue(sessions).agg(
        total("sessions").alias("sessions"),
        total("revenue_sessions").alias("revenue_sessions"),
        try_divide(F.sum("revenue_sessions"), F.sum("sessions")).alias("session_rate"),
        count("*").alias("visitors"),
        paying_count.alias("paying_visitors"),
        try_divide(paying_count, count("*")).alias("visitor_rate"),
    )


def rank_curve(sessions: DataFrame) -> DataFrame:
    """Rank visitors by ascending log revenue, with a 0-based ``rank_no``.

    Nearly all totals are 0. These occupy a contiguous rank range, so they are counted and only the rest are sorted.
    """
    (ranked_df, nonzero_count), visitor_count = _rank_totals(
        sessions, col("revenue") != 0, asc("revenue")
    )
    negative_count = ranked_df.filter("revenue < 0").count()
    zero_count = visitor_count - nonzero_count
    zeros_df = sessions.sparkSession.range(
        negative_count, negative_count + zero_count
    ).withColumn("revenue", lit(0.0))
    curve = ranked_df.selectExpr(
        f"rank_no + IF(revenue < 0, 0, {zero_count}L) AS rank_no", "revenue"
    ).union(zeros_df)
    return curve.select("rank_no", to_log(col("revenue")).alias("log_revenue"))


def concentration(sessions: DataFrame) -> DataFrame:
    """Return the cumulative revenue of the highest-paying visitors for each ``top_percent`` from 1 to 100."""
    (ranked_df, paying_count), visitor_count = _rank_totals(
        sessions, col("revenue") > 0, desc("revenue")
    )
    band = expr(f"rank_no * 100 div {max(paying_count, 1)} + 1 AS band")
    bands = ranked_df.groupBy(band).agg(F.sum("revenue").alias("sum"))
    # At most 100 bands remain. Summing them in a fixed order keeps the cumulative shares non-decreasing.
    percents = bands.selectExpr(
        "sort_array(collect_list(struct(band, sum))) AS bands"
    ).selectExpr("bands", "explode(sequence(1, 100)) AS top_percent")
    cumulative_df = percents.selectExpr(
        "top_percent",
        f"(top_percent * {paying_count}L + 99) div 100 AS visitors",
        "aggregate(bands, 0D, (so_far, next) -> so_far + IF(next.band <= top_percent, next.sum, 0)) AS revenue",
        "aggregate(bands, 0D, (so_far, next) -> so_far + next.sum) AS all_revenue",
    )
    return cumulative_df.select(
        "top_percent",
        "visitors",
        "revenue",
        try_divide("revenue", "all_revenue").alias("revenue_share"),
        try_divide("visitors", lit(visitor_count)).alias("visitor_share"),
    )


def overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row counting each dataset's sessions and visitors, the common visitors and their test sessions."""
    combined_df = append_tables(
        {"train": train.select(VISITOR_ID), "test": test.select(VISITOR_ID)}
    )
    visitors = combined_df.groupBy(VISITOR_ID).agg(
        *sessions_per_dataset("train", "test")
    )
    in_train = col("train_sessions") > 0
    in_test = col("test_sessions") > 0
    return visitors.agg(
        total("train_sessions").alias("train_sessions"),
        total("test_sessions").alias("test_sessions"),
        count_if(in_train).alias("train_visitors"),
        count_if(in_test).alias("test_visitors"),
        count_if(in_train & in_test).alias("common_visitors"),
        total(when(in_train, col("test_sessions"))).alias("returning_test_sessions"),
    )


def revenue_breakdown(
    sessions: DataFrame, dimensions: Mapping[str, int | None] = BREAKDOWN_DIMENSIONS
) -> DataFrame:
    """Aggregate sessions and revenue per dimension value in a single scan, ranked by session count.

    ``mean_revenue`` covers only sessions with revenue. Null dimension values are excluded.
    """
    groups = value_counts(
        sessions,
        string_expressions(list(dimensions)),
        count("*").alias("sessions"),
        count(REVENUE).alias("revenue_sessions"),
        avg(REVENUE).alias("mean_revenue"),
    )
    groups = groups.dropna(subset="label").withColumnsRenamed(
        {"column_name": "dimension", "label": "category"}
    )
    order = [desc("sessions"), "category"]
    limit = map_lookup(col("dimension"), dimensions, "int")
    # Trim long tails before sorting. Dimensions without a limit are also grouped by category, so all values are kept.
    group_keys = ["dimension", when(limit.isNull(), col("category"))]
    top_categories = top_per_group(
        groups, group_keys, order, max(filter(None, dimensions.values()), default=1)
    )
    ranked_df = number_rows(
        top_categories, order, "position", restart_at="dimension"
    ).rows
    return ranked_df.filter(limit.isNull() | (col("position") < limit)).selectExpr(
        "dimension",
        "category",
        "int(position + 1) AS rank_no",
        "sessions",
        "revenue_sessions",
        "mean_revenue",
    )


def daily_counts(sessions: DataFrame) -> DataFrame:
    """Count sessions per shop-local date, plus sessions with revenue if that column exists. Supports streaming."""
    counts = [count("*").alias("sessions")]
    if REVENUE in sessions.columns:
        counts.append(count(REVENUE).alias("revenue_sessions"))
    daily_df = sessions.groupBy(DATE).agg(*counts)
    return daily_df.select(
        compact_date(col(DATE)).alias("visit_date"), *daily_df.columns[1:]
    ).dropna(subset="visit_date")


def _rank_totals(
    sessions: DataFrame, condition: Column, order: Column
) -> tuple[NumberedRows, int]:
    """Return the visitor totals matching ``condition``, with ``rank_no`` by ``order``, and the total visitor count."""
    totals = (
        visitor_revenue(sessions.dropna(subset=REVENUE))
        .filter(condition)
        .select(VISITOR_ID, "revenue")
    )
    ranked, visitor_count = run_concurrently(
        sessions.sparkSession,
        lambda: number_rows(totals, [order, VISITOR_ID], "rank_no"),
        sessions.select(VISITOR_ID).distinct().count,
    )
    return ranked, visitor_count
