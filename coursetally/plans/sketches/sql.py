"""DuckDB SQL for the exact values that the sketches estimate."""

from coursetally.plans.traffic.sql import SIGNED_IN_VISITS

EXACT_MONTHLY_HOUR_AUDIENCE = """
SELECT date_trunc('month', visit_time)::DATE AS month_start, hour(visit_time)::INT AS connection_hour,
       count(connection_id) AS total_views, count(DISTINCT user_id) AS users
FROM user_connections WHERE visit_time IS NOT NULL GROUP BY 1, 2
"""

EXACT_COURSE_REACH = f"""
SELECT course_id, coalesce(month, 'all') AS period, count(*) AS n_views,
       count(DISTINCT user_id) AS viewers
FROM (SELECT *, strftime(visit_time, '%Y-%m') AS month
      FROM ({SIGNED_IN_VISITS}) JOIN course_catalog ON viewed_page = detail_page)
GROUP BY course_id, ROLLUP (month)
"""

HEAVY_HITTERS = """
SELECT dimension, dimension_value, count(*) AS approx_visits
FROM (SELECT 'user' AS dimension, user_id AS dimension_value FROM user_connections
      UNION ALL SELECT 'page', viewed_page FROM user_connections)
WHERE dimension_value IS NOT NULL
GROUP BY 1, 2 HAVING 200 * count(*) >= (SELECT count(*) FROM user_connections)
"""
