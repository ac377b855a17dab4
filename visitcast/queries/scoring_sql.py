"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.scoring`."""

from visitcast.columns import SESSION_TYPES
from visitcast.queries.shared_sql import log1p, build_unpivot_sql

_STRING_COLUMNS = tuple(
    name for name, data_type in SESSION_TYPES.items() if data_type == "string"
)

_TREE_NODES = "(SELECT *, tree_no <= max(best_iteration) OVER (PARTITION BY model_no) AS within_best FROM tree_nodes)"


def build_tree_contributions_sql(sessions: str) -> str:
    """Build SQL that traverses each tree for each session and returns the leaf value, or 0 if no leaf is reached."""
    return f"""(
    WITH RECURSIVE cells AS MATERIALIZED {build_unpivot_sql(sessions, "row_id", "* EXCLUDE (row_id)")},
    walk AS (
        SELECT row_id, model_no, tree_no, within_best, CAST(1 AS BIGINT) AS node_no
        FROM {sessions}, (SELECT DISTINCT model_no, tree_no, within_best FROM {_TREE_NODES})
        UNION ALL
        SELECT walk.row_id, model_no, tree_no, within_best, 2 * node_no + CASE
            WHEN column_name IN {_STRING_COLUMNS} AND text = category THEN 0
            WHEN column_name NOT IN {_STRING_COLUMNS} AND try_cast(text AS DOUBLE) <= threshold THEN 0 ELSE 1 END
        FROM walk JOIN tree_nodes USING (model_no, tree_no, node_no)
        LEFT JOIN cells ON cells.row_id = walk.row_id AND column_name = feature
        WHERE feature IS NOT NULL)
    SELECT row_id, model_no, tree_no, within_best, coalesce(sum(leaf_value) FILTER (feature IS NULL), 0) AS term
    FROM walk LEFT JOIN tree_nodes USING (model_no, tree_no, node_no)
    GROUP BY ALL)"""


_TREE_CONTRIBUTIONS = build_tree_contributions_sql("reduced_test")

SAVED_MODEL_SCORING = f"""
SELECT row_id, model_no, coalesce(sum(term) FILTER (within_best), 0) AS prediction
FROM {_TREE_CONTRIBUTIONS}
GROUP BY ALL
"""

SAVED_MODEL_ERROR_CURVE = f"""
SELECT model_no, tree_no, sqrt(avg(pow(prediction - {log1p("totals_transactionRevenue")}, 2))) AS rmse, within_best
FROM (SELECT *, sum(term) OVER (PARTITION BY row_id, model_no ORDER BY tree_no) AS prediction FROM {_TREE_CONTRIBUTIONS})
JOIN reduced_test USING (row_id)
GROUP BY ALL
"""

GAIN_IMPORTANCE_SUMMARY = f"""
WITH splits AS (FROM {_TREE_NODES} WHERE feature IS NOT NULL AND within_best),
gains AS (
    SELECT feature, model_no, coalesce(sum(gain), 0) AS gain
    FROM (FROM (SELECT DISTINCT feature FROM splits), (SELECT DISTINCT model_no FROM tree_nodes))
    LEFT JOIN splits USING (feature, model_no) GROUP BY ALL),
means AS (
    SELECT *, {log1p("gain")} AS gain_log, avg(gain) OVER (PARTITION BY feature) AS mean_gain,
        avg(gain_log) OVER (PARTITION BY feature) AS mean_gain_log
    FROM gains)
SELECT *, CAST(dense_rank() OVER (ORDER BY mean_gain DESC, feature) AS INT) AS rank_no FROM means
"""

SPLIT_IMPORTANCE = f"""
SELECT model_no, feature, count(*) AS splits,
    CAST(row_number() OVER (PARTITION BY model_no ORDER BY count(*) DESC, feature) AS INT) AS rank_no
FROM {_TREE_NODES}
WHERE feature IS NOT NULL AND within_best
GROUP BY model_no, feature
QUALIFY rank_no <= 50
"""

_VALID_SCORES = """(
    SELECT DISTINCT row_id, model_no, greatest(prediction, 0) AS prediction
    FROM session_scores WHERE isfinite(prediction))"""

ENSEMBLE_SESSION_SCORES = f"""
SELECT row_id, fullVisitorId, count(prediction) AS models, coalesce(avg(prediction), 0) AS log_prediction,
    exp(log_prediction) - 1 AS predicted_revenue
FROM scored_sessions LEFT JOIN {_VALID_SCORES} USING (row_id)
GROUP BY row_id, fullVisitorId
"""

MODEL_RMSE_SCORES = f"""
SELECT model_no, count(*) AS sessions, sqrt(avg(pow(prediction - ln(1 + coalesce(revenue, 0)), 2))) AS rmse,
    avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std
FROM scored_sessions JOIN {_VALID_SCORES} USING (row_id)
WHERE coalesce(revenue, 0) > -1
GROUP BY model_no
"""

VISITOR_SUBMISSION = f"""
SELECT fullVisitorId, ln(1 + sum(predicted_revenue)) AS PredictedLogRevenue
FROM ({ENSEMBLE_SESSION_SCORES})
GROUP BY ALL
"""

VISITOR_SUBMISSION_SCORE_SUM = f"""
SELECT fullVisitorId, ln(1 + sum(log_prediction)) AS predictedLogRevenue
FROM ({ENSEMBLE_SESSION_SCORES})
GROUP BY ALL
"""

VISITOR_RMSE = f"""
SELECT count(actual) AS visitors, sqrt(avg(pow(actual - PredictedLogRevenue, 2))) AS rmse,
    sqrt(avg(pow(actual, 2))) AS zero_rmse
FROM (SELECT fullVisitorId, {log1p("coalesce(sum(revenue), 0)")} AS actual FROM scored_sessions GROUP BY fullVisitorId)
JOIN ({VISITOR_SUBMISSION}) USING (fullVisitorId)
"""
