"""DuckDB reference SQL for :mod:`visitcast.queries.encoding`."""

from visitcast.columns import CATEGORICAL_COLUMNS, FLAG_DEFAULTS
from visitcast.queries.encoding import CODED_CATEGORIES, CODED_TEXTS, ONE_HOT_COLUMNS
from visitcast.queries.shared_sql import both, build_unpivot_sql

_LABELLED_SESSIONS = f"""(
    SELECT dataset, row_id, {", ".join(f"coalesce({name}, 'nan') AS {name}" for name in CODED_TEXTS)},
        {", ".join(f"CASE WHEN {name} THEN 'True' ELSE 'False' END AS {name}" for name in FLAG_DEFAULTS)}
    FROM {both("reduced")})"""

LABEL_DICTIONARY = f"""
SELECT column_name, text AS label, row_number() OVER (PARTITION BY column_name ORDER BY text) - 1 AS code,
    count(*) FILTER (dataset = 'train') AS train_sessions, count(*) FILTER (dataset = 'test') AS test_sessions
FROM {build_unpivot_sql(_LABELLED_SESSIONS, "dataset", "* EXCLUDE (dataset, row_id)")}
GROUP BY column_name, text
"""

LABEL_ENCODE_SESSIONS = f"""
SELECT dataset, row_id, {", ".join(f"dense_rank() OVER (ORDER BY {name}) - 1 AS {name}" for name in CODED_CATEGORIES)}
FROM {_LABELLED_SESSIONS}
"""

FIRST_SEEN_DICTIONARY = f"""
SELECT column_name, text AS category, row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) - 1 AS code,
    min(row_id) AS first_row_id
FROM {build_unpivot_sql("reduced_train", "row_id", str(list(CODED_TEXTS)))}
WHERE text IS NOT NULL
GROUP BY column_name, text
"""

FIRST_SEEN_ENCODE_TEST = f"""
SELECT row_id,
    {", ".join(f"coalesce(max(code) FILTER (cells.column_name = '{name}'), -1) AS {name}" for name in CODED_TEXTS)}
FROM {build_unpivot_sql("reduced_test", "row_id", str(list(CODED_TEXTS)))} AS cells
LEFT JOIN ({FIRST_SEEN_DICTIONARY}) AS entries ON cells.column_name = entries.column_name AND text = category
GROUP BY row_id
"""

ONE_HOT_ENCODE_SESSIONS = f"""
WITH cells AS (
    SELECT *, count(DISTINCT [text]) OVER (PARTITION BY column_name) <= 2 AS is_binary
    FROM {build_unpivot_sql("reduced_train", "row_id", str(list(ONE_HOT_COLUMNS)))}),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY text) - 1 AS level_no,
        dense_rank() OVER (ORDER BY list_position({list(ONE_HOT_COLUMNS)}, column_name), text) - 1 AS indicator_no
    FROM cells WHERE text IS NOT NULL)
SELECT row_id, column_name,
    column_name || '_' || CASE WHEN is_binary THEN CAST(level_no AS VARCHAR) ELSE text END AS indicator_name,
    indicator_no, max(indicator_no) OVER () + 1 AS width
FROM numbered
"""

BINARY_ENCODE_SESSIONS = f"""
SELECT row_id, column_name, dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(text, 'nan')) - 1 AS code
FROM {build_unpivot_sql("reduced_train", "row_id", str(list(CATEGORICAL_COLUMNS)))}
QUALIFY count(DISTINCT [text]) OVER (PARTITION BY column_name) <= 2
"""

GEO_CATEGORY_CODES = f"""
WITH cells AS (
    SELECT column_name, coalesce(text, 'N/A') AS label, row_id
    FROM {build_unpivot_sql("reduced_train", "row_id", "'^geoNetwork_(?:city|continent|country|metro|region|subContinent)$'")})
SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label = 'N/A', label) - 1 AS code,
    count(row_id) AS sessions
FROM (FROM cells UNION ALL SELECT DISTINCT column_name, 'N/A', NULL FROM cells)
GROUP BY column_name, label
"""
