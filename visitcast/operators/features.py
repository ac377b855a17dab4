"""Session features aggregated by calendar value, network, location and visitor.

Each feature is a statistic over all sessions that share a key. A window function would put an entire weekday, country
or shared visitor id in one skewed task, so the statistics are aggregated first and then joined back. They cover the
whole input, so filter it first if later rows must not leak into the features. The input is scanned several times, so
pass a materialized table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, try_divide

from visitcast.columns import (
    BROWSER,
    COUNTRY,
    DATE,
    DEVICE_CATEGORY,
    HITS,
    NETWORK_DOMAIN,
    OPERATING_SYSTEM,
    PAGEVIEWS,
    REGION,
    ROW_ID,
    VISIT_START_TIME,
    VISIT_NUMBER,
    VISITOR_ID,
)
from visitcast.concurrency import run_concurrently
from visitcast.functions.dates import CALENDAR_PARTS, CYCLICAL_PARTS, utc_date, utc_time
from visitcast.functions.numbers import to_log, total
from visitcast.functions.sql import bigint_array_sql, quoted
from visitcast.functions.text import cross_categories
from visitcast.operators.lookup import (
    Lookup,
    join_lookups,
    build_lookup,
    estimate_lookup_sizes,
)
from visitcast.operators.ordering import number_within_groups
from visitcast.operators.profiling import string_expressions, value_counts
from visitcast.scratch import checkpoint

MEASURES = {"pageviews": PAGEVIEWS, "hits": HITS}
FEATURE_INPUTS = (
    VISITOR_ID,
    VISIT_START_TIME,
    VISIT_NUMBER,
    HITS,
    PAGEVIEWS,
    BROWSER,
    DEVICE_CATEGORY,
    OPERATING_SYSTEM,
    NETWORK_DOMAIN,
    REGION,
    COUNTRY,
)

_AGGREGATES = {"sum": total, "count": F.count, "mean": avg}

# The maximum value of any cyclical calendar part: ISO week 53.
_MAX_CALENDAR_VALUE = 53


@dataclass(frozen=True)
class Grouping:
    """Defines features named ``<statistic>_<measure>_per_<name>``, aggregated over sessions grouped by ``key``."""

    name: str
    key: str
    measures: tuple[str, ...] = tuple(MEASURES)
    statistics: tuple[str, ...] = ("sum", "count", "mean")

    @property
    def features(self) -> dict[str, str]:
        """A mapping from feature name to the name of its aggregate column."""
        aggregates = [
            f"{statistic}_{measure}"
            for measure in self.measures
            for statistic in self.statistics
        ]
        return {f"{aggregate}_per_{self.name}": aggregate for aggregate in aggregates}


BY_DAY = Grouping("day", "day", measures=("hits",), statistics=("sum", "mean"))
BY_NETWORK_DOMAIN = Grouping("network_domain", NETWORK_DOMAIN)
BY_REGION = Grouping("region", REGION)
BY_COUNTRY = Grouping("country", COUNTRY, measures=("hits",))

CALENDAR_VISITOR_FEATURES = {
    f"{part}_unique_user_count": part for part in CYCLICAL_PARTS
}
DEVICE_FEATURES = {
    "browser_category": DEVICE_CATEGORY,
    "browser_operatingSystem": OPERATING_SYSTEM,
}
VISITOR_FEATURES = tuple(
    f"user_{measure}_{statistic}"
    for statistic in ("sum", "count", "sum_to_mean", "to_region")
    for measure in MEASURES
)


class Statistics(NamedTuple):
    """Statistics computed from a table: ``lookups`` to join to its sessions, and columns ``derived`` after the join."""

    lookups: list[Lookup]
    derived: dict[str, Column]

    def add_to(self, sessions: DataFrame) -> DataFrame:
        """Add these statistics to ``sessions`` as feature columns."""
        return join_lookups(sessions, *self.lookups).withColumns(self.derived)


def with_all_features(
    sessions: DataFrame, calendar_parts: Sequence[str] = tuple(CALENDAR_PARTS)
) -> DataFrame:
    """Add all 36 features, replace ``date`` with the start time and log-transform the activity counts."""
    df = with_row_features(sessions, calendar_parts)
    return all_statistics(df).add_to(df)


def with_row_features(
    sessions: DataFrame, calendar_parts: Sequence[str] = tuple(CALENDAR_PARTS)
) -> DataFrame:
    """Add the row-level features: start time, calendar parts, device feature crosses and log transforms."""
    df = with_device_crosses(with_calendar(with_log_activity(sessions), calendar_parts))
    return df.withColumn(DATE, utc_time(col(VISIT_START_TIME)))


def all_statistics(df: DataFrame) -> Statistics:
    """Compute calendar, network, location and visitor statistics. The input must already have its row-level features."""

    def compute_visitor_stats() -> Statistics:
        # Compute the visitor totals and the distinct counts per calendar value from a single shuffle by visitor.
        visitors = checkpoint(
            df.groupBy(VISITOR_ID).agg(*_visitor_totals(), *_calendar_bitmasks())
        )
        totals, calendar_columns = run_concurrently(
            df.sparkSession,
            lambda: _visitor_statistics(visitors),
            lambda: _calendar_visitor_columns(visitors),
        )
        return Statistics(totals.lookups, totals.derived | calendar_columns)

    return _compute_statistics_concurrently(
        df, [BY_DAY, BY_NETWORK_DOMAIN, BY_REGION, BY_COUNTRY], compute_visitor_stats
    )


def with_log_activity(sessions: DataFrame) -> DataFrame:
    """Replace visit number, hits and pageviews with ln(1 + x). All statistics use the transformed values."""
    return sessions.withColumns(
        {name: to_log(col(name)) for name in (VISIT_NUMBER, HITS, PAGEVIEWS)}
    )


def with_calendar(
    sessions: DataFrame, parts: Sequence[str] = tuple(CALENDAR_PARTS)
) -> DataFrame:
    """Add calendar parts of the start time in UTC."""
    visit_date = utc_date(col(VISIT_START_TIME))
    return sessions.withColumns(
        {part: CALENDAR_PARTS[part](visit_date) for part in parts}
    )


def with_device_crosses(sessions: DataFrame) -> DataFrame:
    """Add feature crosses of the browser with the device category and with the operating system."""
    return sessions.withColumns(
        {
            name: cross_categories(BROWSER, column)
            for name, column in DEVICE_FEATURES.items()
        }
    )


def with_calendar_statistics(df: DataFrame) -> DataFrame:
    """Add exact distinct visitor counts per calendar value, and hit statistics per day of the month."""

    def compute_calendar_stats() -> Statistics:
        return Statistics(
            [],
            _calendar_visitor_columns(
                df.groupBy(VISITOR_ID).agg(*_calendar_bitmasks())
            ),
        )

    return _compute_statistics_concurrently(
        df, [BY_DAY], compute_calendar_stats
    ).add_to(df)


def with_group_statistics(df: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Add the features of all ``groupings`` using a single aggregation. Rows with a null key get null features."""
    return join_lookups(df, *_group_lookups(df, groupings))


def with_visitor_statistics(df: DataFrame) -> DataFrame:
    """Add region statistics, visitor activity totals, and the ratios of those totals to the global and region means."""

    def compute_visitor_stats() -> Statistics:
        return _visitor_statistics(
            checkpoint(df.groupBy(VISITOR_ID).agg(*_visitor_totals()))
        )

    return _compute_statistics_concurrently(
        df, [BY_REGION], compute_visitor_stats
    ).add_to(df)


def with_daily_sequence(
    sessions: DataFrame, order_by: Sequence[str] = (VISIT_START_TIME, ROW_ID)
) -> DataFrame:
    """Add each session's row number per visitor and UTC day, the session count for that group, and their ratio."""
    row_number_column = "user_cumcnt_per_day"
    count_column = "user_sum_per_day"
    dated = sessions.withColumn("visit_date", utc_date(col(VISIT_START_TIME)))
    numbered = number_within_groups(
        dated, [VISITOR_ID, "visit_date"], order_by, row_number_column, count_column
    )
    return numbered.withColumn(
        "user_cumcnt_sum_ratio_per_day", col(row_number_column) / col(count_column)
    )


def _compute_statistics_concurrently(
    df: DataFrame,
    groupings: Sequence[Grouping],
    compute_extra: Callable[[], Statistics],
) -> Statistics:
    """Compute the statistics for ``groupings`` concurrently with ``compute_extra`` and merge the results."""
    group_lookups, extra_stats = run_concurrently(
        df.sparkSession, lambda: _group_lookups(df, groupings), compute_extra
    )
    return Statistics([*group_lookups, *extra_stats.lookups], extra_stats.derived)


def _group_lookups(df: DataFrame, groupings: Sequence[Grouping]) -> list[Lookup]:
    aggregates = {
        f"{statistic}_{measure}": _AGGREGATES[statistic](MEASURES[measure])
        for grouping in groupings
        for measure in grouping.measures
        for statistic in grouping.statistics
    }
    keys = string_expressions([grouping.key for grouping in groupings])
    group_stats = value_counts(
        df, keys, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    group_stats = checkpoint(group_stats.dropna(subset="label"))
    sizes = estimate_lookup_sizes(group_stats)
    dtypes = dict(df.dtypes)

    def build_group_lookup(grouping: Grouping) -> Lookup:
        table = group_stats.filter(col("column_name") == grouping.key).selectExpr(
            f"try_cast(label AS {dtypes[grouping.key]}) AS {quoted(grouping.key)}",
            *(
                f"{aggregate} AS {feature}"
                for feature, aggregate in grouping.features.items()
            ),
        )
        return Lookup(table, (grouping.key,), sizes.get(grouping.key, 0))

    return [build_group_lookup(grouping) for grouping in groupings]


def _calendar_bitmasks() -> list[Column]:
    """Build aggregates that encode a visitor's distinct values of each calendar part as an integer bitmask."""
    return [
        expr(f"bit_or(shiftleft(1L, {part})) AS {part}_mask") for part in CYCLICAL_PARTS
    ]


def _calendar_visitor_columns(visitors: DataFrame) -> dict[str, Column]:
    """Count visitors per mask bit. There are only 103 calendar values, so the counts are inlined as array literals."""
    masks = visitors.selectExpr(
        f"posexplode(array({', '.join(f'{part}_mask' for part in CYCLICAL_PARTS)})) AS (part_no, mask)"
    )
    bits = (
        masks.groupBy("part_no", "mask")
        .count()
        .selectExpr("*", f"explode(sequence(0, {_MAX_CALENDAR_VALUE})) bit")
    )
    counts = bits.filter("getbit(mask, bit) = 1").groupBy("part_no", "bit").sum("count")
    visitor_counts = [[0] * (_MAX_CALENDAR_VALUE + 1) for _ in CYCLICAL_PARTS]
    for part_no, value, count in counts.collect():
        visitor_counts[part_no][value] = count
    return {
        name: expr(f"{bigint_array_sql(counts_by_value)}[{part}]")
        for (name, part), counts_by_value in zip(
            CALENDAR_VISITOR_FEATURES.items(), visitor_counts
        )
    }


def _visitor_totals() -> list[Column]:
    sums = [
        total(column).alias(f"user_{measure}_sum")
        for measure, column in MEASURES.items()
    ]
    counts = [
        F.count(column).alias(f"user_{measure}_count")
        for measure, column in MEASURES.items()
    ]
    return [*sums, *counts, F.count("*").alias("sessions")]


def _visitor_statistics(visitors: DataFrame) -> Statistics:
    # The mean is over session rows, so weight each visitor by their session count.
    (means,) = visitors.selectExpr(
        *(
            f"try_divide(sum(user_{measure}_sum * sessions), sum(sessions)) AS {measure}"
            for measure in MEASURES
        )
    ).collect()
    global_ratios = {
        f"user_{name}_sum_to_mean": try_divide(f"user_{name}_sum", lit(means[name]))
        for name in MEASURES
    }
    region_ratios = {
        f"user_{name}_to_region": try_divide(
            f"user_{name}_sum", f"mean_{name}_per_region"
        )
        for name in MEASURES
    }
    totals = visitors.select(
        VISITOR_ID, *(name for name in VISITOR_FEATURES if name in visitors.columns)
    )
    return Statistics([build_lookup(totals, VISITOR_ID)], global_ratios | region_ratios)
