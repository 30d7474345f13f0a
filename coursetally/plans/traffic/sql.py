"""DuckDB SQL equivalents of the traffic queries."""

from coursetally.report_dates import REPORT_DATE, REPORT_START

SIGNED_IN_VISITS = "SELECT * FROM user_connections WHERE user_id IS NOT NULL AND visit_time IS NOT NULL"

CLOCK_HOUR_TRAFFIC = """
SELECT date_trunc('hour', visit_time) AS hour_start, count(*) AS total_visits
FROM user_connections WHERE visit_time IS NOT NULL GROUP BY 1
"""

HOURLY_TRAFFIC = """
SELECT hour(visit_time)::INT AS visit_hour, count(*) AS total_visits FROM user_connections GROUP BY 1
"""

BUSIEST_HOURS = f"""
SELECT *, row_number() OVER (ORDER BY total_visits DESC, visit_hour) AS position FROM ({HOURLY_TRAFFIC})
"""

HOURLY_AUDIENCE = """
SELECT hour(visit_time)::INT AS connection_hour, count(connection_id) AS total_views,
       count(DISTINCT user_id) AS unique_users
FROM user_connections GROUP BY connection_hour
"""

PEAK_HOURS = f"""
SELECT *, row_number() OVER (ORDER BY total_views DESC, connection_hour) AS position
FROM ({HOURLY_AUDIENCE})
"""

DEVICE_SPLIT = """
SELECT *, total_views / nullif(sum(total_views) OVER (PARTITION BY connection_hour), 0) AS device_share
FROM (SELECT hour(visit_time)::INT AS connection_hour, device, count(connection_id) AS total_views
      FROM user_connections GROUP BY 1, 2)
"""

PEAK_AND_TROUGH_HOURS = f"""
WITH all_hours AS (
    SELECT h::INT AS visit_hour, coalesce(total_visits, 0) AS total_visits
    FROM range(24) day(h) LEFT JOIN ({HOURLY_TRAFFIC}) ON visit_hour = h
)
SELECT 'peak' AS kind, * FROM all_hours WHERE total_visits = (SELECT max(total_visits) FROM all_hours)
UNION ALL
SELECT 'trough', * FROM all_hours WHERE total_visits = (SELECT min(total_visits) FROM all_hours)
"""

WEEKLY_HEATMAP = """
WITH days AS (
    SELECT unnest(generate_series(min(visit_time)::DATE, max(visit_time)::DATE, INTERVAL 1 DAY)) AS day
    FROM user_connections
), cells AS (
    SELECT w::INT AS weekday, h::INT AS visit_hour, count(visit_time) AS total_visits,
           count(DISTINCT user_id) AS unique_users
    FROM (SELECT * FROM range(1, 8) a(w), range(24) b(h))
    LEFT JOIN user_connections ON isodow(visit_time) = w AND hour(visit_time) = h
    GROUP BY w, h
)
SELECT cells.*, total_visits / n AS avg_visits
FROM cells LEFT JOIN (SELECT isodow(day) AS w, count(*) AS n FROM days GROUP BY 1) ON w = weekday
"""

COURSE_PEAK_HOURS = """
WITH viewed AS (
    SELECT course_id, hour(visit_time) AS h, count(*) AS n
    FROM user_connections JOIN course_catalog ON viewed_page = detail_page
    WHERE visit_time IS NOT NULL GROUP BY 1, 2
), filled AS (
    SELECT course_id, h::INT AS h, coalesce(n, 0) AS n
    FROM (SELECT * FROM (SELECT DISTINCT course_id FROM viewed), range(24) day(h))
    LEFT JOIN viewed USING (course_id, h)
)
SELECT course_id, sum(n)::BIGINT AS total_views,
       first(h ORDER BY n DESC, h) AS peak_hour, max(n) AS peak_views,
       first(h ORDER BY n, h) AS quiet_hour, min(n) AS quiet_views
FROM filled GROUP BY course_id
"""

TRAFFIC_ANOMALIES = f"""
SELECT *, CASE WHEN total_visits >= 2 * usual_visits + 10 THEN 'spike'
               WHEN usual_visits >= 2 * total_visits + 10 THEN 'drop' ELSE 'normal' END AS flag
FROM (
    SELECT t AS hour_start, max(coalesce(c.total_visits, 0)) FILTER (back = 0) AS total_visits,
           median(coalesce(c.total_visits, 0)) FILTER (back > 0) AS usual_visits
    FROM (SELECT * FROM range(DATE '{REPORT_START}', DATE '{REPORT_DATE}' + 1, INTERVAL 1 HOUR) a(t),
                        range(5) b(back))
    LEFT JOIN ({CLOCK_HOUR_TRAFFIC}) c ON c.hour_start = t - back * INTERVAL 7 DAY
    GROUP BY t
)
"""

ACTIVE_USERS = f"""
WITH seen AS (
    SELECT DISTINCT user_id, visit_time::DATE AS day,
           min(visit_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM ({SIGNED_IN_VISITS})
)
SELECT visit_date, count(DISTINCT user_id) FILTER (first_day = visit_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = visit_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > visit_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT day AS visit_date FROM seen) JOIN seen ON day BETWEEN visit_date - 29 AND visit_date
GROUP BY visit_date
"""

WEEKLY_RETENTION = f"""
WITH seen AS (
    SELECT user_id, date_trunc('week', visit_time)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM ({SIGNED_IN_VISITS})
), sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM seen GROUP BY 1)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM seen JOIN sizes USING (cohort_week) GROUP BY cohort_week, monday, cohort_size
"""

PEAK_CONCURRENCY = f"""
WITH seen AS ({SIGNED_IN_VISITS}), instants AS (
    SELECT visit_time AS instant FROM seen UNION SELECT (visit_time::DATE + 1)::TIMESTAMP FROM seen
)
SELECT instant::DATE AS visit_date, count(DISTINCT user_id) AS peak_users, instant AS peak_time
FROM instants JOIN seen ON visit_time <= instant AND instant < visit_time + INTERVAL 5 MINUTE
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY count(DISTINCT user_id) DESC, instant) = 1
"""
