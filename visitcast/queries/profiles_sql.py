"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.profiles`."""

from visitcast.columns import CATEGORICAL_COLUMNS, FLAG_DEFAULTS
from visitcast.queries.encoding import CODED_TEXTS
from visitcast.queries.shared_sql import (
    REVENUE,
    VISIT_DATE,
    both,
    build_flat_values_sql,
    build_unpivot_sql,
    build_valid_rows_sql,
)

_LEGACY_COLUMN_STATS = f"""(
    SELECT dataset, column_name, min(text) AS constant_value,
        count(text) = 0 OR (count(DISTINCT text) = 1 AND count(text) = any_value(row_count)) AS is_constant,
        count(*) OVER (PARTITION BY column_name) = 1 AS is_own
    FROM {build_flat_values_sql("legacy")}
    JOIN (SELECT dataset, count(*) AS row_count FROM {build_valid_rows_sql(both("legacy"))} GROUP BY ALL) USING (dataset)
    GROUP BY dataset, column_name)"""

EXPLORATION_REPORT = f"""
WITH visitors AS (
    SELECT dataset, count(*) AS sessions, count({REVENUE}) AS revenue_sessions, sum({REVENUE}) AS revenue,
        min({VISIT_DATE}) AS first_date, max({VISIT_DATE}) AS last_date,
        count(*) OVER (PARTITION BY fullVisitorId) = 2 AS is_common
    FROM {build_valid_rows_sql(both("legacy"))} GROUP BY dataset, fullVisitorId),
shapes AS (
    SELECT dataset, count(*) AS column_count, count(*) FILTER (is_constant) AS constant_columns,
        count(*) FILTER (is_own) AS own_columns
    FROM {_LEGACY_COLUMN_STATS} GROUP BY ALL),
sizes AS (SELECT dataset, count(*) AS all_rows FROM {both("legacy")} GROUP BY ALL)
SELECT dataset, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(all_rows - sum(sessions) AS BIGINT) AS rejected_rows,
    column_count, constant_columns, own_columns, count(*) AS visitors, count(*) FILTER (is_common) AS common_visitors,
    CAST(sum(revenue_sessions) AS BIGINT) AS revenue_sessions, count(*) FILTER (revenue > 0) AS paying_visitors,
    min(first_date) AS first_date, max(last_date) AS last_date
FROM visitors JOIN shapes USING (dataset) JOIN sizes USING (dataset)
GROUP BY dataset, all_rows, column_count, constant_columns, own_columns
"""

CONSTANT_COLUMNS = f"SELECT column_name, constant_value FROM {_LEGACY_COLUMN_STATS} WHERE dataset = 'train' AND is_constant"

MISSING_VALUE_REPORT = f"""
WITH gaps AS (
    SELECT dataset, column_name, count(*) AS row_count, count(*) - count(text) AS missing_values,
        1000 * missing_values // row_count AS tenths, 2 * (1000 * missing_values % row_count) AS twice_the_rest
    FROM {build_unpivot_sql(both("reduced"), "dataset", "* EXCLUDE (dataset)")} GROUP BY dataset, column_name)
SELECT dataset, column_name, missing_values,
    (tenths + CAST(twice_the_rest + tenths % 2 > row_count AS INT)) / 10 AS missing_percent,
    CAST(row_number() OVER (PARTITION BY dataset ORDER BY missing_values DESC, column_name) AS INT) AS rank_no
FROM gaps
WHERE missing_values > 0
"""

COLUMN_TYPE_COUNTS = f"""
SELECT dataset, count(*) AS column_count,
    CASE WHEN kinds = 'number' THEN 'double' WHEN kinds IN ('boolean', 'int', 'bigint') THEN kinds ELSE 'string' END
        AS data_type
FROM (SELECT dataset, column_name, string_agg(DISTINCT nullif(kind, 'null')) AS kinds
    FROM {build_flat_values_sql("export")} WHERE column_name != 'hits' GROUP BY ALL)
GROUP BY ALL
"""

COLUMN_CARDINALITY = f"""
SELECT column_name, CASE WHEN column_name IN {tuple(FLAG_DEFAULTS)} THEN 'boolean' ELSE 'string' END AS data_type,
    count(DISTINCT [text]) AS distinct_values, bool_or(text IS NULL) AS has_null, distinct_values <= 2 AS is_binary
FROM {build_unpivot_sql("reduced_train", "row_id", str(list(CATEGORICAL_COLUMNS)))}
GROUP BY column_name
"""

UNSEEN_CATEGORY_REPORT = f"""
WITH cells AS (
    SELECT *, text IS NOT NULL AND bool_and(dataset = 'test') OVER (PARTITION BY column_name, text) AS unseen
    FROM {build_unpivot_sql(both("reduced"), "dataset", str(list(CODED_TEXTS)))})
SELECT column_name, count(DISTINCT text) FILTER (dataset = 'train') AS train_values,
    count(DISTINCT text) FILTER (dataset = 'test') AS test_values,
    count(DISTINCT text) FILTER (unseen) AS unseen_values, count(*) FILTER (unseen) AS unseen_sessions,
    count(*) FILTER (dataset = 'test' AND text IS NULL) AS null_sessions,
    (unseen_sessions + null_sessions) / nullif(count(*) FILTER (dataset = 'test'), 0) AS uncoded_share
FROM cells
GROUP BY column_name
"""
