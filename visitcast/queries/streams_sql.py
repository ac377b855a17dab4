"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.streams`, run as a single batch over all rows."""

from visitcast.queries.ingest_sql import CLEAN_SESSIONS
from visitcast.queries.scoring_sql import SAVED_MODEL_SCORING
from visitcast.queries.shared_sql import REVENUE, VISIT_DATE, START_TIME, log1p

STREAM_SESSION_INGEST = f"""
SELECT fullVisitorId, visitId, visitStartTime, strftime({START_TIME}, '%Y-%m') AS visit_month, device_browser,
    geoNetwork_city, geoNetwork_country, trafficSource_keyword, totals_hits, totals_pageviews,
    totals_transactionRevenue, trafficSource_isTrueDirect
FROM ({CLEAN_SESSIONS})
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT {VISIT_DATE} AS visit_date, count(*) AS sessions, count({REVENUE}) AS revenue_sessions
FROM export_train
WHERE visit_date IS NOT NULL
GROUP BY visit_date
"""

STREAM_VISITOR_REVENUE = f"""
SELECT fullVisitorId, count(*) AS sessions, max(visitStartTime) AS last_start, coalesce(sum({REVENUE}), 0) AS revenue,
    {log1p("revenue")} AS log_revenue
FROM export_train
GROUP BY fullVisitorId
"""

STREAM_VISITOR_SCORING = f"""
SELECT fullVisitorId, count(*) AS sessions, ln(1 + sum(exp(coalesce(score, 0)) - 1)) AS PredictedLogRevenue
FROM reduced_test
LEFT JOIN (SELECT row_id, avg(greatest(prediction, 0)) AS score FROM ({SAVED_MODEL_SCORING}) GROUP BY ALL)
    USING (row_id)
GROUP BY fullVisitorId
"""
