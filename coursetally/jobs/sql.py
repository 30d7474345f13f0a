"""DuckDB reference queries for the expected contents of the jobs' output tables."""

from coursetally.plans.sales.sql import (
    DENSE_DAILY_SALES,
    MART_IN_DATE_RANGE,
    MONTH_TO_DATE_MART,
)
from coursetally.report_dates import RECENT_START, REPORT_DATE

STORED_MART = MONTH_TO_DATE_MART

STAGED_PAYMENTS = """
SELECT * EXCLUDE (created_at), year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month
FROM course_orders
"""

SALES_TREND = f"""
SELECT sale_date, course_id, daily_revenue, mtd_cumulative_revenue,
       row_number() OVER (ORDER BY course_id, sale_date) AS position
FROM ({MART_IN_DATE_RANGE})
"""

MODEL_BUILD_REPORT = f"""
WITH tests AS (
    SELECT 'unique_order_id' AS node, count(order_id) AS n_rows
    FROM (SELECT order_id FROM course_orders GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'not_null_order_id', count(*) - count(order_id) FROM course_orders
    UNION ALL SELECT 'not_null_course_id', count(*) - count(course_id) FROM course_orders
    UNION ALL SELECT 'not_null_price', count(*) - count(price) FROM course_orders
)
SELECT node, 'test' AS kind, CASE WHEN n_rows = 0 THEN 'pass' ELSE 'fail' END AS status, n_rows
FROM tests
UNION ALL SELECT 'stg_course_sales', 'model', 'built', count(*) FROM course_orders
UNION ALL SELECT 'mart_daily_course_sales_mtd', 'model', 'built', count(*) FROM ({STORED_MART})
"""

RECENT_MART_ROWS = f"""
SELECT * FROM ({STORED_MART}) WHERE sale_date BETWEEN DATE '{RECENT_START}' AND DATE '{REPORT_DATE}'
"""

SOLD_YESTERDAY = (
    f"SELECT * FROM course_orders WHERE sale_date = DATE '{REPORT_DATE}' - 1"
)

RECORDED_YESTERDAY = f"""
SELECT * FROM course_orders WHERE coalesce(created_at::DATE, sale_date) = DATE '{REPORT_DATE}' - 1
"""

DASHBOARD_SALES = f"SELECT * FROM ({DENSE_DAILY_SALES}) WHERE length(course_id) <= 50"

DASHBOARD_VISITS = """
SELECT connection_id, user_id, visit_time, hour(visit_time)::INT AS connection_hour, device, viewed_page
FROM user_connections
WHERE length(connection_id) <= 50 AND coalesce(length(user_id), 0) <= 50
  AND coalesce(length(device), 0) <= 20 AND coalesce(length(viewed_page), 0) <= 100
QUALIFY row_number() OVER (
    PARTITION BY connection_id ORDER BY received_at, visit_time, user_id, device, viewed_page) = 1
"""

USER_SUMMARY = """
WITH users AS (
    SELECT user_id FROM user_connections UNION SELECT user_id FROM activity_log
    UNION SELECT user_id FROM course_orders
), seen AS (
    SELECT user_id, count(*) AS n, count(DISTINCT visit_time::DATE) AS days,
           min(visit_time) AS first_visit, max(visit_time) AS last_visit
    FROM user_connections GROUP BY 1
), devices AS (
    SELECT user_id, device AS main_device FROM user_connections WHERE device IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) = 1
), logged AS (
    SELECT user_id, count(*) FILTER (event_type = 'login') AS n_logins,
           count(*) FILTER (event_type = 'click_banner') AS n_clicks
    FROM activity_log GROUP BY 1
), bought AS (
    SELECT user_id, count(order_id) AS sales, count(DISTINCT course_id) AS courses, sum(price) AS paid,
           max(sale_date) AS last_sale_date
    FROM course_orders WHERE payment_status = 'COMPLETED' GROUP BY 1
)
SELECT user_id, coalesce(n, 0) AS n_visits, coalesce(days, 0) AS visit_days, first_visit, last_visit,
       main_device, coalesce(n_logins, 0) AS logins, coalesce(n_clicks, 0) AS banner_clicks,
       coalesce(sales, 0) AS sales_count, coalesce(courses, 0) AS courses_bought,
       coalesce(paid, 0) AS revenue, last_sale_date
FROM users LEFT JOIN seen USING (user_id) LEFT JOIN devices USING (user_id)
     LEFT JOIN logged USING (user_id) LEFT JOIN bought USING (user_id)
WHERE user_id IS NOT NULL
"""
