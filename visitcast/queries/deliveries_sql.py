"""DuckDB reference SQL for :mod:`visitcast.queries.deliveries`."""

from visitcast.columns import JSON_COLUMNS
from visitcast.queries.ingest_sql import CLEANED_COLUMNS, build_prepared_profile_sql
from visitcast.queries.scoring_sql import build_tree_contributions_sql
from visitcast.queries.shared_sql import (
    START_TIME,
    is_object,
    extract_json_leaf,
    build_leaf_values_sql,
    leaves,
    log1p,
    number,
)

_TOKENIZED_LINES = """(
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM csv_lines)"""

_HEADERS = f"(SELECT file_name, fields AS header FROM {_TOKENIZED_LINES} WHERE line_no = 1 AND line_text != '')"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _integer_field_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({_field_sql(name)}, '[+-]?[0-9]+') THEN try_cast({_field_sql(name)} AS BIGINT) END"


_VALIDATED_LINES = f"""(
    SELECT file_name, line_no, {_integer_field_sql("visitId")} AS visitId, {_integer_field_sql("visitStartTime")} AS visitStartTime,
        {", ".join(f"{_field_sql(name)} AS {name}" for name in ("fullVisitorId", "sessionId", "channelGrouping"))},
        {", ".join(f"{_field_sql(name)} AS {name}" for name in JSON_COLUMNS)}, header, fields,
        CASE WHEN line_text = '' THEN ['blank', NULL]
            WHEN len(fields) IS DISTINCT FROM len(header) OR len(string_split(line_text, '"')) % 2 = 0
                THEN ['fields', NULL]
            WHEN fullVisitorId IS NULL THEN ['key', 'fullVisitorId']
            WHEN visitId IS NULL THEN ['key', 'visitId']
            WHEN visitStartTime IS NULL THEN ['key', 'visitStartTime']
            {" ".join(f"WHEN NOT {is_object(name)} THEN ['json', '{name}']" for name in JSON_COLUMNS)}
        END AS failure
    FROM {_TOKENIZED_LINES} LEFT JOIN {_HEADERS} USING (file_name)
    WHERE line_no > 1)"""

_VALID_RECORDS = f"(FROM {_VALIDATED_LINES} WHERE failure IS NULL)"

CSV_HEADER_INVENTORY = f"""
SELECT file_name, CAST(field_no AS INT) AS field_no, column_name,
    count(DISTINCT file_name) OVER (PARTITION BY column_name) AS files_with_column,
    files_with_column = count(DISTINCT file_name) OVER () AS in_all_files
FROM (SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS field_no FROM {_HEADERS})
"""

CSV_FIRST_RECORDS = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS record_no, file_name, line_no,
    fullVisitorId, visitId, visitStartTime, {leaves(["totals_hits"])}
FROM {_VALID_RECORDS}
QUALIFY record_no <= 5000
"""

CSV_DELIVERY_VALIDATION = f"""
SELECT file_name, line_no, failure[1] AS reason, failure[2] AS column_name
FROM {_VALIDATED_LINES}
WHERE failure IS NOT NULL
"""

CSV_SESSION_INGEST = f"""
SELECT file_name, fullVisitorId, visitId, visitStartTime, sessionId, channelGrouping,
    {leaves(["device_browser", "geoNetwork_city", "geoNetwork_country", "totals_hits", "totals_transactionRevenue"])},
    {leaves(["trafficSource_keyword", "trafficSource_referralPath", "trafficSource_adwordsClickInfo_slot"])}
FROM {_VALID_RECORDS}
"""

SESSION_STORE_UPSERT = f"""
SELECT fullVisitorId, visitId, visitStartTime, strftime({START_TIME}, '%Y-%m') AS visit_month, file_name, line_no,
    coalesce(try_cast({extract_json_leaf("totals_hits")} AS BIGINT), 0) AS totals_hits,
    coalesce({number(extract_json_leaf("totals_transactionRevenue"))}, 0) AS totals_transactionRevenue
FROM {_VALID_RECORDS}
QUALIFY row_number() OVER (
    PARTITION BY fullVisitorId, visitId, visitStartTime ORDER BY file_name DESC, line_no DESC) = 1
"""

_TRAIN_TEST_RECORDS = f"(SELECT if(file_name < 'sessions_2019', 'train', 'test') AS dataset, * FROM {_VALID_RECORDS})"

_DELIVERED_VALUES = f"""(
    SELECT dataset, column_name, text, kind FROM {build_leaf_values_sql(_TRAIN_TEST_RECORDS)}
    UNION ALL BY NAME
    SELECT dataset, column_name,
        CASE WHEN column_name = 'date' THEN 'int'
            WHEN column_name IN ('visitId', 'visitNumber', 'visitStartTime') THEN 'bigint' ELSE 'string' END AS kind,
        CASE WHEN kind = 'string' THEN nullif(field, '') ELSE CAST(try_cast(field AS BIGINT) AS VARCHAR) END AS text
    FROM (SELECT dataset, unnest(header) AS column_name, unnest(fields) AS field FROM {_TRAIN_TEST_RECORDS})
    WHERE column_name NOT IN {JSON_COLUMNS})"""

PREPARE_DELIVERIES = build_prepared_profile_sql(_TRAIN_TEST_RECORDS, _DELIVERED_VALUES)

SCORE_DELIVERIES = f"""
WITH delivered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, {CLEANED_COLUMNS}
    FROM (SELECT *, {_integer_field_sql("visitNumber")} AS visitNumber, {_integer_field_sql("date")} AS date FROM {_VALID_RECORDS})),
scores AS MATERIALIZED (
    SELECT row_id, model_no, greatest(coalesce(sum(term) FILTER (within_best), 0), 0) AS prediction
    FROM {build_tree_contributions_sql("delivered")} GROUP BY ALL),
errors AS (
    SELECT sqrt(avg(pow(prediction - {log1p("totals_transactionRevenue")}, 2))) AS rmse
    FROM scores JOIN delivered USING (row_id) GROUP BY model_no)
SELECT fullVisitorId, count(*) AS sessions, ln(1 + sum(p)) AS predictedLogRevenue,
    ln(1 + sum(exp(p) - 1)) AS log_total_revenue,
    (SELECT avg(rmse) FROM errors) AS rmse_mean, (SELECT stddev_pop(rmse) FROM errors) AS rmse_std
FROM (
    SELECT row_id, fullVisitorId, coalesce(avg(prediction), 0) AS p
    FROM delivered LEFT JOIN scores USING (row_id) GROUP BY ALL)
GROUP BY fullVisitorId
"""
