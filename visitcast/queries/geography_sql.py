"""DuckDB SQL equivalents of the queries in :mod:`visitcast.queries.geography`."""

_SESSIONS_WITH_MAJORITY_COUNTRY = """(
    SELECT *, first_value(vote) OVER (PARTITION BY city, region ORDER BY sessions DESC, vote) AS majority,
        max(sessions) OVER (PARTITION BY city, region) AS majority_sessions
    FROM (SELECT row_id, geoNetwork_city AS city, geoNetwork_region AS region, geoNetwork_country AS country,
            coalesce(country, 'N/A') AS vote, count(*) OVER (PARTITION BY city, region, vote) AS sessions,
            count(*) OVER (PARTITION BY city, region) AS place_sessions
        FROM reduced_train))"""

GEO_REPAIR_MAJORITY = f"""
SELECT row_id, city, region, country,
    CASE WHEN city IS NULL AND region IS NULL THEN country ELSE nullif(majority, 'N/A') END AS repaired_country,
    repaired_country IS DISTINCT FROM country AS changed
FROM {_SESSIONS_WITH_MAJORITY_COUNTRY}
"""

GEO_CONFLICTS = f"""
SELECT row_id, city, region, country, nullif(majority, 'N/A') AS expected_country, place_sessions,
    majority_sessions / place_sessions AS majority_share
FROM {_SESSIONS_WITH_MAJORITY_COUNTRY}
WHERE coalesce(city, region) IS NOT NULL AND vote != majority
"""

GEO_UNCERTAIN_PLACES = f"""
SELECT DISTINCT city, region, vote AS country, sessions, place_sessions,
    majority_sessions / place_sessions AS confidence
FROM {_SESSIONS_WITH_MAJORITY_COUNTRY}
WHERE city IS NOT NULL AND region IS NOT NULL AND 20 * majority_sessions < 19 * place_sessions
"""
