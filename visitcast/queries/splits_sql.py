"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.splits`."""

from visitcast.queries.shared_sql import REVENUE, VISIT_DATE, SLICED_SESSIONS, log1p

TIME_SLICE_SESSIONS = f"SELECT row_id, period, phase, fullVisitorId, visitStartTime FROM {SLICED_SESSIONS}"

TIME_HOLDOUT_SPLIT = f"""
WITH dated AS (
    SELECT fullVisitorId, {VISIT_DATE} AS shop_day, {log1p(f"coalesce({REVENUE}, 0)")} AS label,
        CASE WHEN shop_day <= DATE '2017-05-31' THEN 'development' ELSE 'validation' END AS split_name,
        count(DISTINCT split_name) OVER (PARTITION BY fullVisitorId) = 2 AS is_shared
    FROM legacy_train WHERE shop_day IS NOT NULL)
SELECT split_name, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors,
    count(DISTINCT fullVisitorId) FILTER (is_shared) AS shared_visitors,
    min(shop_day) AS first_date, max(shop_day) AS last_date, avg(label) AS mean_label
FROM dated
GROUP BY split_name
"""

DISTINCT_VISITORS = """
SELECT fullVisitorId, row_number() OVER (ORDER BY fullVisitorId) - 1 AS visitor_no
FROM reduced_train
GROUP BY fullVisitorId
"""

VISITOR_FOLDS = f"""
SELECT row_id, fullVisitorId, visitor_no, fold
FROM reduced_train
JOIN (SELECT *, CAST(ntile(10) OVER (ORDER BY visitor_no) AS INT) AS fold FROM ({DISTINCT_VISITORS}))
    USING (fullVisitorId)
"""

TIME_BLOCK_FOLDS = """
SELECT row_id, visitStartTime, row_number() OVER in_time - 1 AS order_no, CAST(ntile(10) OVER in_time AS INT) AS fold
FROM reduced_train
WINDOW in_time AS (ORDER BY visitStartTime, row_id)
"""

FOLD_LEAKAGE_REPORT = f"""
WITH folded AS (SELECT fold, fullVisitorId FROM reduced_train JOIN ({TIME_BLOCK_FOLDS}) USING (row_id)),
stays AS (SELECT fold, fullVisitorId, count(*) AS inside FROM folded GROUP BY ALL),
totals AS (SELECT fullVisitorId, count(*) AS everywhere FROM folded GROUP BY ALL)
SELECT fold, CAST(sum(inside) AS BIGINT) AS sessions, count(*) AS visitors,
    count(*) FILTER (everywhere > inside) AS shared_visitors,
    CAST(coalesce(sum(inside) FILTER (everywhere > inside), 0) AS BIGINT) AS shared_sessions,
    CAST(sum(everywhere - inside) AS BIGINT) AS leaking_training_sessions,
    CAST((SELECT count(*) FROM folded) - sum(everywhere) AS BIGINT) AS clean_training_sessions
FROM stays JOIN totals USING (fullVisitorId)
GROUP BY fold
"""
