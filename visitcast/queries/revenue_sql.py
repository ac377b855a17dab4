"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.revenue`."""

from visitcast.operators.revenue import BREAKDOWN_DIMENSIONS
from visitcast.queries.shared_sql import REVENUE, VISIT_DATE, both, leaves, log1p

VISITOR_LOG_REVENUE = f"""
SELECT fullVisitorId, count(*) AS sessions, coalesce(sum({REVENUE}), 0) AS revenue, {log1p("revenue")} AS log_revenue
FROM export_train
GROUP BY fullVisitorId
"""

REVENUE_RANK_CURVE = f"""
SELECT row_number() OVER (ORDER BY revenue) - 1 AS rank_no, {log1p("revenue")} AS log_revenue
FROM (SELECT coalesce(sum({REVENUE}), 0) AS revenue FROM legacy_train GROUP BY fullVisitorId)
"""

REVENUE_CONCENTRATION = f"""
WITH totals AS ({VISITOR_LOG_REVENUE}),
paying AS (SELECT revenue AS spent, row_number() OVER (ORDER BY revenue DESC) AS place FROM totals WHERE revenue > 0),
percents AS (
    SELECT CAST(range AS INT) AS top_percent, (range * (SELECT count(*) FROM paying) + 99) // 100 AS visitors
    FROM range(1, 101))
SELECT top_percent, visitors, coalesce(sum(spent), 0) AS revenue,
    revenue / (SELECT sum(spent) FROM paying) AS revenue_share,
    visitors / (SELECT nullif(count(*), 0) FROM totals) AS visitor_share
FROM percents LEFT JOIN paying ON place <= visitors
GROUP BY top_percent, visitors
"""

REVENUE_RATES = f"""
WITH visitors AS (
    SELECT dataset, count(*) AS visits, count({REVENUE}) AS purchases, sum({REVENUE}) AS revenue
    FROM {both("export")} GROUP BY dataset, fullVisitorId)
SELECT dataset, CAST(sum(visits) AS BIGINT) AS sessions, CAST(sum(purchases) AS BIGINT) AS revenue_sessions,
    revenue_sessions / sessions AS session_rate, count(*) AS visitors,
    count(*) FILTER (revenue > 0) AS paying_visitors, paying_visitors / count(*) AS visitor_rate
FROM visitors
GROUP BY dataset
"""

VISITOR_OVERLAP = """
SELECT (SELECT count(*) FROM export_train) AS train_sessions, (SELECT count(*) FROM export_test) AS test_sessions,
    (SELECT count(DISTINCT fullVisitorId) FROM export_train) AS train_visitors,
    (SELECT count(DISTINCT fullVisitorId) FROM export_test) AS test_visitors,
    count(DISTINCT fullVisitorId) AS common_visitors, count(*) AS returning_test_sessions
FROM export_test SEMI JOIN export_train USING (fullVisitorId)
"""

RETURNING_VISITOR_SESSIONS = """
SELECT row_id, fullVisitorId, fullVisitorId IN (SELECT fullVisitorId FROM reduced_train) AS seen_in_train
FROM reduced_test
"""

DIMENSION_BREAKDOWN = f"""
SELECT dimension, category,
    CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, category) AS INT) AS rank_no,
    count(*) AS sessions, count(revenue) AS revenue_sessions, avg(revenue) AS mean_revenue
FROM (UNPIVOT (SELECT {REVENUE} AS revenue, {leaves(BREAKDOWN_DIMENSIONS)} FROM legacy_train)
    ON COLUMNS(* EXCLUDE (revenue)) INTO NAME dimension VALUE category)
GROUP BY dimension, category
QUALIFY rank_no <= 10 OR (rank_no <= 60 AND dimension LIKE 'totals%')
    OR dimension IN ('geoNetwork_subContinent', 'trafficSource_medium')
"""

DAILY_ACTIVITY = f"""
SELECT dataset, {VISIT_DATE} AS visit_date, count(*) AS sessions,
    CASE WHEN dataset = 'train' THEN count({REVENUE}) END AS revenue_sessions
FROM {both("legacy")}
WHERE visit_date IS NOT NULL
GROUP BY dataset, visit_date
"""
