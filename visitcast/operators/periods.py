"""Time-based session splits for backtesting and holdout validation."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from visitcast.columns import (
    DATE,
    HITS,
    PAGEVIEWS,
    REVENUE,
    VISIT_START_TIME,
    VISITOR_ID,
)
from visitcast.functions.dates import (
    SECONDS_PER_DAY,
    compact_date,
    to_date_key,
    to_epoch_seconds,
)
from visitcast.functions.numbers import to_log, total

SPLIT = "split_name"
DEVELOPMENT = "development"
VALIDATION = "validation"


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of session start times, from midnight UTC on ``first`` to midnight UTC on ``last``.

    This excludes nearly all of the last day unless ``whole_last_day`` is set.
    """

    first: dt.date
    last: dt.date
    whole_last_day: bool = False

    @property
    def end(self) -> int:
        """The inclusive upper bound in epoch seconds."""
        return to_epoch_seconds(self.last) + (
            SECONDS_PER_DAY - 1 if self.whole_last_day else 0
        )

    def holds_session(self) -> Column:
        """Return a range predicate on the stored start time, which can be pushed down to skip Parquet row groups."""
        return col(VISIT_START_TIME).between(to_epoch_seconds(self.first), self.end)


@dataclass(frozen=True)
class Period:
    """An observation window for visitor activity and a later target window for their revenue."""

    observation: TimeRange
    target: TimeRange


def time_range(start_date: str, end_date: str) -> TimeRange:
    """Build a time range from two ISO date strings."""
    return TimeRange(dt.date.fromisoformat(start_date), dt.date.fromisoformat(end_date))


# The default backtest periods and the last store-local date in the baseline model's training data.
PERIODS = {
    "period_1": Period(
        time_range("2016-08-01", "2017-01-15"), time_range("2017-03-01", "2017-04-30")
    ),
    "period_2": Period(
        time_range("2017-06-01", "2017-11-15"), time_range("2018-01-01", "2018-02-28")
    ),
    "validation": Period(
        time_range("2017-05-01", "2017-10-15"), time_range("2017-12-01", "2018-01-31")
    ),
}
HOLDOUT_CUTOFF = dt.date(2017, 5, 31)


def tag_slices(
    sessions: DataFrame, periods: Mapping[str, Period] = PERIODS
) -> DataFrame:
    """Return one row per session and matching time slice, tagged with ``period`` and ``phase``, without a join."""
    predicates = {
        (name, phase): time_window.holds_session()
        for name, period in periods.items()
        for phase, time_window in (
            ("observation", period.observation),
            ("target", period.target),
        )
    }
    tags = [
        struct(
            lit(name).alias("period"),
            lit(phase).alias("phase"),
            predicate.alias("_inside"),
        )
        for (name, phase), predicate in predicates.items()
    ]
    candidates = sessions.filter(reduce(or_, predicates.values()))
    return (
        candidates.select("*", inline(array(*tags))).filter("_inside").drop("_inside")
    )


def period_targets(
    sessions: DataFrame, periods: Mapping[str, Period] = PERIODS
) -> DataFrame:
    """Aggregate observation-window activity and target-window revenue per period and observed visitor."""
    is_observed = col("phase") == "observation"

    def sum_if(condition: Column, column: str) -> Column:
        return total(when(condition, col(column)))

    by_visitor = tag_slices(sessions, periods).groupBy("period", VISITOR_ID)
    return by_visitor.agg(
        count_if(is_observed).alias("sessions"),
        sum_if(is_observed, HITS).alias("hits_sum"),
        sum_if(is_observed, PAGEVIEWS).alias("pageviews_sum"),
        to_log(sum_if(is_observed, REVENUE)).alias("observed_log_revenue"),
        count_if(~is_observed).alias("target_sessions"),
        to_log(sum_if(~is_observed, REVENUE)).alias("target_log_revenue"),
    ).filter("sessions > 0")


def holdout_split(cutoff: dt.date = HOLDOUT_CUTOFF) -> Column:
    """Assign store-local dates up to and including ``cutoff`` to ``development``, and later ones to ``validation``."""
    return when(col(DATE) <= to_date_key(cutoff), DEVELOPMENT).otherwise(VALIDATION)


def describe_splits(sessions: DataFrame) -> DataFrame:
    """Summarize each ``split_name``: size, date range, mean label and visitor overlap with other splits."""
    label = to_log(coalesce(REVENUE, lit(0.0)))
    visitor_stats = sessions.groupBy(VISITOR_ID, SPLIT).agg(
        count("*").alias("sessions"),
        F.min(DATE).alias("first_day"),
        F.max(DATE).alias("last_day"),
        F.sum(label).alias("label_sum"),
        count(label).alias("labels"),
    )
    # Each window partition has at most one row per split.
    visitor_stats = visitor_stats.withColumn(
        "is_shared", count("*").over(Window.partitionBy(VISITOR_ID)) > 1
    )
    return visitor_stats.groupBy(SPLIT).agg(
        F.sum("sessions").alias("sessions"),
        count("*").alias("visitors"),
        count_if("is_shared").alias("shared_visitors"),
        compact_date(F.min("first_day")).alias("first_date"),
        compact_date(F.max("last_day")).alias("last_date"),
        try_divide(F.sum("label_sum"), F.sum("labels")).alias("mean_label"),
    )
