"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.ingest`."""

from visitcast.columns import (
    AMOUNT_COLUMNS,
    COUNT_COLUMNS,
    IS_TRUE_DIRECT,
    IS_VIDEO_AD,
    STRING_FIELDS,
)
from visitcast.queries.shared_sql import (
    START_TIME,
    both,
    build_flat_values_sql,
    known,
    extract_json_leaf,
    build_leaf_values_sql,
    leaves,
    number,
    build_valid_rows_sql,
)

FLATTEN_SESSIONS = f"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, date, sessionId, channelGrouping, {leaves(STRING_FIELDS)},
    {leaves(["trafficSource_campaignCode", "totals_bounces", "totals_hits", "totals_newVisits", "totals_pageviews"])},
    {leaves(["totals_transactionRevenue"])},
    {extract_json_leaf(IS_TRUE_DIRECT)} = 'true' AS {IS_TRUE_DIRECT}, {extract_json_leaf(IS_VIDEO_AD)} = 'true' AS {IS_VIDEO_AD}
FROM {build_valid_rows_sql("legacy_train")}
"""

CLEANED_COLUMNS = f"""
    fullVisitorId, visitId, visitNumber, visitStartTime, date, {known("channelGrouping")} AS channelGrouping,
    {", ".join(f"{known(extract_json_leaf(name))} AS {name}" for name in STRING_FIELDS)},
    {", ".join(f"coalesce(try_cast({extract_json_leaf(name)} AS BIGINT), 0) AS {name}" for name in COUNT_COLUMNS)},
    {", ".join(f"coalesce({number(extract_json_leaf(name))}, 0) AS {name}" for name in AMOUNT_COLUMNS)},
    {extract_json_leaf(IS_TRUE_DIRECT)} IS NOT DISTINCT FROM 'true' AS {IS_TRUE_DIRECT},
    {extract_json_leaf(IS_VIDEO_AD)} IS DISTINCT FROM 'false' AS {IS_VIDEO_AD}
"""

CLEAN_SESSIONS = f"SELECT {CLEANED_COLUMNS} FROM {build_valid_rows_sql('export_train')}"


def build_prepared_profile_sql(valid_rows: str, flat_values: str) -> str:
    """Build SQL that profiles the prepared tables from their valid rows and those rows' flattened values."""
    return f"""
WITH sizes AS (SELECT dataset, count(*) AS row_count FROM {valid_rows} GROUP BY ALL),
present AS (
    SELECT dataset, column_name, text, kind, count(*) AS uses FROM {flat_values}
    WHERE column_name NOT IN ('hits', 'trafficSource_campaignCode') GROUP BY ALL),
with_absent AS (
    FROM present
    UNION ALL
    SELECT dataset, column_name, NULL, 'null', row_count - sum(uses) FROM present JOIN sizes USING (dataset)
    GROUP BY dataset, column_name, row_count HAVING sum(uses) < row_count),
cleaned AS (
    SELECT dataset, column_name, uses, kind, CASE
        WHEN column_name IN {COUNT_COLUMNS} THEN CAST(coalesce(try_cast(text AS BIGINT), 0) AS VARCHAR)
        WHEN column_name IN {AMOUNT_COLUMNS} THEN CAST(coalesce({number("text")}, 0) AS VARCHAR)
        WHEN column_name = '{IS_TRUE_DIRECT}' THEN coalesce(text, 'false')
        WHEN column_name = '{IS_VIDEO_AD}' THEN coalesce(text, 'true')
        ELSE {known("text")} END AS text
    FROM with_absent),
constants AS (
    SELECT column_name FROM (SELECT DISTINCT column_name, text FROM cleaned WHERE dataset = 'train')
    GROUP BY ALL HAVING count(*) = 1)
SELECT dataset, column_name,
    CASE WHEN column_name IN {COUNT_COLUMNS} THEN 'bigint' WHEN column_name IN {AMOUNT_COLUMNS} THEN 'double'
        WHEN min(kind) IN ('int', 'bigint') THEN min(kind)
        WHEN bool_and(nullif(kind, 'null') = 'boolean') THEN 'boolean' ELSE 'string' END AS data_type,
    CAST(sum(uses) AS BIGINT) AS row_count,
    CAST(coalesce(sum(uses) FILTER (text IS NULL), 0) AS BIGINT) AS null_count,
    count(DISTINCT text) AS distinct_count,
    sum(try_cast(text AS DOUBLE) * uses) FILTER (column_name IN {COUNT_COLUMNS + AMOUNT_COLUMNS}) AS total
FROM cleaned ANTI JOIN constants USING (column_name)
GROUP BY dataset, column_name
"""


PREPARE_SESSIONS = build_prepared_profile_sql(
    build_valid_rows_sql(both("export")), build_flat_values_sql("export")
)

JSON_KEY_DISCOVERY = f"""
SELECT dataset, json_column, key_path, count(*) AS row_count, string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types
FROM {build_leaf_values_sql(both("export"))}
GROUP BY ALL
"""

APPEND_EXPORT_EDITIONS = f"""
SELECT edition, fullVisitorId, visitId, visitStartTime, sessionId, customDimensions,
    {leaves(["device_browser", "geoNetwork_country", "totals_hits", "totals_timeOnSite", "totals_transactions"])},
    {leaves(["totals_transactionRevenue", "trafficSource_source"])}
FROM (SELECT 'legacy' AS edition, * FROM {build_valid_rows_sql("legacy_train")}
    UNION ALL BY NAME SELECT 'export' AS edition, * FROM {build_valid_rows_sql("export_train")})
"""

ALIGN_TRAIN_TEST_COLUMNS = f"""
SELECT column_name, bool_or(dataset = 'train') AS in_train, bool_or(dataset = 'test') AS in_test,
    in_train AND in_test AS kept,
    CASE WHEN in_train THEN count(text) FILTER (dataset = 'train') END AS train_values,
    CASE WHEN in_test THEN count(text) FILTER (dataset = 'test') END AS test_values
FROM {build_flat_values_sql("legacy")}
GROUP BY column_name
"""

MONTHLY_SESSION_STORE = f"""
SELECT strftime({START_TIME}, '%Y-%m') AS visit_month, count(*) AS sessions, sum(totals_transactionRevenue) AS revenue
FROM reduced_train
GROUP BY ALL
"""

SESSION_PREVIEW = "SELECT * FROM reduced_train ORDER BY visitStartTime, row_id LIMIT 5"
