"""DuckDB batch queries equivalent to each streaming job's output once all input is processed."""

from coursetally.plans.journeys.sql import VISIT_SESSIONS
from coursetally.plans.sales.sql import sales_mart_sql
from coursetally.plans.staging.sql import (
    COMPLETED_PAYMENTS,
    LATEST_CHANGES,
    DECODED_EVENTS,
    WELL_FORMED_EVENTS,
)
from coursetally.plans.traffic.sql import CLOCK_HOUR_TRAFFIC

ALL_MESSAGES = "SELECT * FROM sale_messages"

ORDER_FEED = f"""
SELECT msg_offset, order_id, course_id, order_id || ' - ' || course_id AS label
FROM ({DECODED_EVENTS}) WHERE verdict IN ('ok', 'bad_price', 'bad_date')
"""

APPENDED_EVENTS = f"""
SELECT *, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month
FROM ({WELL_FORMED_EVENTS})
"""

STAGED_EVENTS = f"SELECT * EXCLUDE (msg_offset) FROM ({APPENDED_EVENTS})"

DISTINCT_EVENTS = f"""
SELECT order_id, course_id, price, payment_status, sale_date, min(msg_offset) AS msg_offset
FROM ({WELL_FORMED_EVENTS}) WHERE order_id IS NOT NULL GROUP BY ALL
"""

EVENT_MART = sales_mart_sql(WELL_FORMED_EVENTS)

ORDER_STATE = f"""
SELECT order_id, user_id, course_id, price, payment_status, sale_date, change_id, changed_at
FROM ({LATEST_CHANGES}) WHERE change_kind <> 'DELETE'
"""

LEADERBOARD = f"""
WITH standing AS (
    SELECT * FROM ({WELL_FORMED_EVENTS}) WHERE order_id IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY order_id)
)
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, course_id) AS position
FROM (SELECT course_id, coalesce(sum(price), 0) AS total_revenue, count(*) AS total_sales_count
      FROM standing WHERE payment_status = 'COMPLETED' GROUP BY course_id)
"""

LIVE_HOURLY_TRAFFIC = CLOCK_HOUR_TRAFFIC

CLOSED_HOUR_TRAFFIC = """
SELECT date_trunc('hour', visit_time) AS hour_start, device, count(*) AS total_visits
FROM user_connections WHERE received_at < date_trunc('hour', visit_time) + INTERVAL 2 HOUR
GROUP BY 1, 2
"""

TRENDING_PAGES = """
SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY n_views DESC, viewed_page))::INT
           AS position,
       viewed_page, n_views
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, visit_time) - back * INTERVAL 15 MINUTE AS period_start,
             viewed_page, count(*) AS n_views
      FROM user_connections, range(4) steps(back)
      WHERE visit_time IS NOT NULL AND viewed_page IS NOT NULL GROUP BY 1, 2)
QUALIFY position <= 3
"""

LIVE_SESSIONS = (
    f"SELECT user_id, session_start, session_end, n_visits FROM ({VISIT_SESSIONS})"
)

PROMPT_PURCHASES = f"""
SELECT order_id, o.user_id, o.course_id, created_at, count(DISTINCT visit_time) AS n_views,
       min(visit_time) AS first_view, max(visit_time) AS last_view
FROM ({COMPLETED_PAYMENTS}) o
JOIN course_catalog c ON c.course_id = o.course_id
JOIN user_connections v
  ON v.user_id = o.user_id AND viewed_page = detail_page
 AND visit_time BETWEEN created_at - INTERVAL 1 HOUR AND created_at
WHERE order_id IS NOT NULL GROUP BY ALL
"""

HOURLY_DEVICE_AUDIENCE = """
SELECT date_trunc('hour', visit_time) AS hour_start, device, count(*) AS total_visits,
       count(connection_id) AS total_views, count(DISTINCT user_id) AS unique_users
FROM user_connections GROUP BY 1, 2
"""
