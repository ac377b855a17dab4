"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.features`."""

from visitcast.columns import CATEGORICAL_COLUMNS, FLAG_DEFAULTS, STRING_FIELDS
from visitcast.queries.encoding import CODED_TEXTS
from visitcast.queries.shared_sql import (
    REVENUE,
    SLICED_SESSIONS,
    START_TIME,
    both,
    extract_json_leaf,
    leaves,
    log1p,
    number,
    build_valid_rows_sql,
)


def _row_features_sql(relation: str) -> str:
    return f"""(
        SELECT *, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
            CAST(isodow(date) - 1 AS INT) AS weekday, CAST(weekofyear(date) AS INT) AS weekofyear,
            coalesce(sum(totals_pageviews) OVER (PARTITION BY fullVisitorId), 0) AS user_pageviews_sum,
            coalesce(sum(totals_hits) OVER (PARTITION BY fullVisitorId), 0) AS user_hits_sum
        FROM (SELECT * REPLACE ({START_TIME} AS date, {log1p("visitNumber")} AS visitNumber,
            {log1p("totals_hits")} AS totals_hits, {log1p("totals_pageviews")} AS totals_pageviews) FROM {relation}))"""


def _group_statistics_sql(group_name: str, group_key: str, *measures: str) -> str:
    def window_aggregate_sql(aggregate: str, default: str) -> str:
        return f"CASE WHEN {group_key} IS NOT NULL THEN coalesce({aggregate} OVER (PARTITION BY {group_key}), {default}) END"

    return ", ".join(
        f"{window_aggregate_sql(f'{statistic}(totals_{measure})', default)} AS {statistic}_{measure}_per_{group_name}"
        for measure in measures
        for statistic, default in (("sum", "0"), ("count", "0"), ("mean", "NULL"))
    )


_LOG_SCALED_SESSIONS = _row_features_sql("reduced_train")
_CALENDAR_COLUMNS = """year, month, day, weekday, weekofyear,
    count(DISTINCT fullVisitorId) OVER (PARTITION BY month) AS month_unique_user_count,
    count(DISTINCT fullVisitorId) OVER (PARTITION BY day) AS day_unique_user_count,
    count(DISTINCT fullVisitorId) OVER (PARTITION BY weekday) AS weekday_unique_user_count,
    count(DISTINCT fullVisitorId) OVER (PARTITION BY weekofyear) AS weekofyear_unique_user_count,
    coalesce(sum(totals_hits) OVER (PARTITION BY day), 0) AS sum_hits_per_day,
    avg(totals_hits) OVER (PARTITION BY day) AS mean_hits_per_day"""
_NETWORK_COLUMNS = _group_statistics_sql(
    "network_domain", "geoNetwork_networkDomain", "pageviews", "hits"
)
_REGION_COLUMNS = _group_statistics_sql(
    "region", "geoNetwork_region", "pageviews", "hits"
)
_COUNTRY_COLUMNS = _group_statistics_sql("country", "geoNetwork_country", "hits")
_VISITOR_COLUMNS = """user_pageviews_sum, user_hits_sum,
    count(totals_pageviews) OVER (PARTITION BY fullVisitorId) AS user_pageviews_count,
    count(totals_hits) OVER (PARTITION BY fullVisitorId) AS user_hits_count,
    user_pageviews_sum / nullif(avg(user_pageviews_sum) OVER (), 0) AS user_pageviews_sum_to_mean,
    user_hits_sum / nullif(avg(user_hits_sum) OVER (), 0) AS user_hits_sum_to_mean,
    user_pageviews_sum / nullif(avg(totals_pageviews) FILTER (geoNetwork_region IS NOT NULL)
        OVER (PARTITION BY geoNetwork_region), 0) AS user_pageviews_to_region,
    user_hits_sum / nullif(avg(totals_hits) FILTER (geoNetwork_region IS NOT NULL)
        OVER (PARTITION BY geoNetwork_region), 0) AS user_hits_to_region"""
_ALL_FEATURE_COLUMNS = f"""{_CALENDAR_COLUMNS},
    device_browser || '_' || device_deviceCategory AS browser_category,
    device_browser || '_' || device_operatingSystem AS browser_operatingSystem,
    {_NETWORK_COLUMNS}, {_REGION_COLUMNS}, {_COUNTRY_COLUMNS}, {_VISITOR_COLUMNS}"""

SESSION_FEATURES = f"""
SELECT row_id, fullVisitorId, date, visitNumber, totals_hits, totals_pageviews, {_ALL_FEATURE_COLUMNS}
FROM {_LOG_SCALED_SESSIONS}
"""

CALENDAR_FEATURES = f"SELECT row_id, {_CALENDAR_COLUMNS} FROM {_LOG_SCALED_SESSIONS}"

NETWORK_DOMAIN_FEATURES = f"SELECT row_id, geoNetwork_networkDomain, {_NETWORK_COLUMNS} FROM {_LOG_SCALED_SESSIONS}"

REGION_COUNTRY_FEATURES = (
    f"SELECT row_id, {_REGION_COLUMNS}, {_COUNTRY_COLUMNS} FROM {_LOG_SCALED_SESSIONS}"
)

VISITOR_RATIO_FEATURES = (
    f"SELECT row_id, fullVisitorId, {_VISITOR_COLUMNS} FROM {_LOG_SCALED_SESSIONS}"
)

DAILY_VISIT_SEQUENCE = f"""
SELECT row_id, fullVisitorId, CAST({START_TIME} AS DATE) AS visit_date,
    row_number() OVER (PARTITION BY fullVisitorId, visit_date ORDER BY visitStartTime, row_id) AS user_cumcnt_per_day,
    count(*) OVER (PARTITION BY fullVisitorId, visit_date) AS user_sum_per_day,
    user_cumcnt_per_day / user_sum_per_day AS user_cumcnt_sum_ratio_per_day
FROM reduced_train
"""


def _rollup_sql(column: str, *extra_statistics: str) -> str:
    statistics = ", ".join(
        f"{statistic}({column}) AS {column}_{statistic}"
        for statistic in extra_statistics
    )
    return f"CAST(sum({column}) AS BIGINT) AS {column}_sum, {statistics}"


VISITOR_ROLLUP = f"""
SELECT fullVisitorId,
    {_rollup_sql("totals_hits", "min", "max", "mean", "median")},
    {_rollup_sql("totals_pageviews", "min", "max", "mean", "median")},
    {_rollup_sql("totals_bounces", "mean", "median")},
    {_rollup_sql("totals_newVisits", "mean", "median")},
    {log1p("sum(totals_transactionRevenue)")} AS target
FROM reduced_train
GROUP BY fullVisitorId
"""

VISITOR_PERIOD_TARGETS = f"""
WITH phases AS (
    SELECT period, phase, fullVisitorId, count(*) AS sessions, CAST(sum(totals_hits) AS BIGINT) AS hits_sum,
        CAST(sum(totals_pageviews) AS BIGINT) AS pageviews_sum, {log1p("sum(totals_transactionRevenue)")} AS log_revenue
    FROM {SLICED_SESSIONS} GROUP BY period, phase, fullVisitorId)
SELECT period, fullVisitorId, seen.sessions, seen.hits_sum, seen.pageviews_sum,
    seen.log_revenue AS observed_log_revenue, coalesce(later.sessions, 0) AS target_sessions,
    CASE WHEN later.sessions IS NULL THEN 0 ELSE later.log_revenue END AS target_log_revenue
FROM (FROM phases WHERE phase = 'observation') AS seen
LEFT JOIN (FROM phases WHERE phase = 'target') AS later USING (period, fullVisitorId)
"""

VISITOR_TOTALS_MERGE = f"""
SELECT fullVisitorId,
    CASE WHEN max(dataset) = 'test' THEN 'inserted' WHEN min(dataset) = 'test' THEN 'updated' ELSE 'unchanged' END
        AS outcome,
    count(*) AS sessions, min(visitStartTime) AS first_start, max(visitStartTime) AS last_start,
    CAST(sum(totals_hits) AS BIGINT) AS hits_sum, max(totals_hits) AS hits_max, avg(totals_hits) AS hits_mean,
    {log1p("sum(totals_transactionRevenue)")} AS log_revenue
FROM {both("reduced")}
GROUP BY fullVisitorId
"""

_FLAG_LABEL_COLUMNS = ", ".join(
    f"CASE {extract_json_leaf(name)} WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS {name}"
    for name in FLAG_DEFAULTS
)

BASELINE_FEATURE_MATRIX = f"""
SELECT CASE WHEN dataset = 'test' THEN 'test' WHEN date <= 20170531 THEN 'development' ELSE 'validation' END
        AS split_name,
    fullVisitorId, visitId,
    {", ".join(f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}" for name in CATEGORICAL_COLUMNS)},
    {number(extract_json_leaf("totals_hits"))} AS totals_hits, {number(extract_json_leaf("totals_pageviews"))} AS totals_pageviews,
    CAST(visitNumber AS DOUBLE) AS visitNumber, CAST(visitStartTime AS DOUBLE) AS visitStartTime,
    {number(extract_json_leaf("totals_bounces"))} AS totals_bounces, {number(extract_json_leaf("totals_newVisits"))} AS totals_newVisits,
    CASE WHEN dataset = 'train' THEN {log1p(f"coalesce({REVENUE}, 0)")} END AS label
FROM (SELECT *, {leaves(STRING_FIELDS)}, {_FLAG_LABEL_COLUMNS} FROM {build_valid_rows_sql(both("legacy"))})
"""

_MATRIX_STRING_COLUMNS = (*CODED_TEXTS, "browser_category", "browser_operatingSystem")


def _build_unencoded_matrix_sql(train: str, test: str) -> str:
    """Build SQL that computes features and labels separately for train and test, then unions the results."""
    return " UNION ALL ".join(
        f"""SELECT '{dataset}' AS dataset, row_id, fullVisitorId, {", ".join([*CODED_TEXTS, *FLAG_DEFAULTS])},
            totals_bounces, totals_hits, totals_newVisits, totals_pageviews, totals_timeOnSite, {_ALL_FEATURE_COLUMNS},
            ln(1 + greatest(totals_transactionRevenue, 0)) AS label
        FROM {_row_features_sql(relation)}"""
        for dataset, relation in (("train", train), ("test", test))
    )


def _build_validation_slice_sql(phase: str) -> str:
    return f"(FROM {SLICED_SESSIONS} WHERE period = 'validation' AND phase = '{phase}')"


ENSEMBLE_FEATURE_MATRIX = f"""
SELECT * REPLACE (
    {", ".join(f"dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1 AS {name}" for name in _MATRIX_STRING_COLUMNS)},
    {", ".join(f"dense_rank() OVER (ORDER BY {name}) - 1 AS {name}" for name in FLAG_DEFAULTS)})
FROM ({_build_unencoded_matrix_sql("reduced_train", "reduced_test")})
"""

_FIRST_ROW_ID_COLUMNS = ", ".join(
    f"min(row_id) FILTER (dataset = 'train' AND {name} IS NOT NULL) OVER (PARTITION BY {name}) AS {name}"
    for name in _MATRIX_STRING_COLUMNS
)

BACKTEST_FEATURE_MATRIX = f"""
SELECT * EXCLUDE (year) REPLACE (
    {", ".join(f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name}) - 1) AS {name}" for name in _MATRIX_STRING_COLUMNS)},
    {", ".join(f"CAST({name} AS BIGINT) AS {name}" for name in FLAG_DEFAULTS)})
FROM (
    SELECT * REPLACE ({_FIRST_ROW_ID_COLUMNS})
    FROM ({_build_unencoded_matrix_sql(_build_validation_slice_sql("observation"), _build_validation_slice_sql("target"))}))
"""
