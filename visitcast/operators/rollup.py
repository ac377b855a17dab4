"""Aggregate sessions to one row per visitor."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from visitcast.columns import BOUNCES, HITS, NEW_VISITS, PAGEVIEWS, REVENUE, VISITOR_ID
from visitcast.functions.numbers import to_log, total

ACTIVITY_STATISTICS = {
    HITS: ("sum", "min", "max", "mean", "median"),
    PAGEVIEWS: ("sum", "min", "max", "mean", "median"),
    BOUNCES: ("sum", "mean", "median"),
    NEW_VISITS: ("sum", "mean", "median"),
}
ACTIVITY_FEATURES = tuple(
    f"{column}_{name}"
    for column, names in ACTIVITY_STATISTICS.items()
    for name in names
)


def roll_up_visitors(
    sessions: DataFrame, statistics: Mapping[str, Sequence[str]] = ACTIVITY_STATISTICS
) -> DataFrame:
    """Compute ``sessions``, each ``<column>_<statistic>`` and ``target`` (log total revenue, if available) per visitor.

    Sessions are pre-aggregated into a histogram of each visitor's counter values to limit skew. Medians stay exact,
    and even a visitor with a third of all rows contributes only a few distinct combinations to the window.
    """
    has_revenue = REVENUE in sessions.columns
    histogram = sessions.groupBy(VISITOR_ID, *statistics).agg(
        count("*").alias("sessions"),
        *([F.sum(REVENUE).alias("revenue")] if has_revenue else []),
    )
    balances = {
        f"_lead_{column}": _cumulative_weight_balance(column)
        for column, names in statistics.items()
        if "median" in names
    }
    aggregates = [
        _histogram_aggregate(column, name).alias(f"{column}_{name}")
        for column, names in statistics.items()
        for name in names
    ]
    if has_revenue:
        aggregates.append(to_log(total("revenue")).alias("target"))
    return (
        histogram.withColumns(balances)
        .groupBy(VISITOR_ID)
        .agg(F.sum("sessions").alias("sessions"), *aggregates)
    )


def _histogram_aggregate(column: str, statistic: str) -> Column:
    """Compute a statistic of ``column`` over histogram rows, weighted by their ``sessions`` count."""
    value = col(column)
    match statistic:
        case "sum":
            return total(value * col("sessions"))
        case "min":
            return F.min(value)
        case "max":
            return F.max(value)
        case "mean":
            return F.sum(value.cast("double") * col("sessions")) / F.sum(
                _weight(column)
            )
        case "median":
            double_value = value.cast("double")
            balance = col(f"_lead_{column}")
            return (
                F.min(when(balance >= 0, double_value))
                + F.min(when(balance > 0, double_value))
            ) / 2
    raise ValueError(f"Unknown statistic {statistic!r}")


def _cumulative_weight_balance(column: str) -> Column:
    """Return the visitor's cumulative weight up to this row's value minus the weight of all larger values.

    The lower median is the first value with a balance >= 0, and the upper median is the first with a balance > 0.
    """
    visitor_window = Window.partitionBy(VISITOR_ID)
    weight_sum = F.sum(_weight(column))
    return 2 * weight_sum.over(visitor_window.orderBy(column)) - weight_sum.over(
        visitor_window
    )


def _weight(column: str) -> Column:
    return when(col(column).isNotNull(), col("sessions"))
