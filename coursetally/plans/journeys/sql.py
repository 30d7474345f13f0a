"""DuckDB reference SQL for the journey queries."""

from coursetally.plans.staging.sql import COMPLETED_PAYMENTS
from coursetally.plans.traffic.sql import SIGNED_IN_VISITS

VISIT_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        visit_time > lag(visit_time) OVER (PARTITION BY user_id ORDER BY visit_time) + INTERVAL 30 MINUTE,
        true) AS opens
    FROM ({SIGNED_IN_VISITS})
)
SELECT user_id, session_no, min(visit_time) AS session_start, max(visit_time) AS session_end,
       count(*) AS n_visits, count(DISTINCT viewed_page) AS n_pages,
       list(viewed_page ORDER BY visit_time, viewed_page)[1] AS entry_page,
       list(viewed_page ORDER BY visit_time, viewed_page)[-1] AS exit_page
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY visit_time))::BIGINT AS session_no
      FROM marked)
GROUP BY user_id, session_no
"""

PAGE_MOVES = f"""
SELECT source, viewed_page AS target, count(*) AS weight
FROM (SELECT *, lag(viewed_page) OVER w AS source, lag(visit_time) OVER w AS left_at
      FROM ({SIGNED_IN_VISITS}) WHERE viewed_page IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY visit_time, viewed_page))
WHERE source <> viewed_page AND visit_time <= left_at + INTERVAL 30 MINUTE
GROUP BY 1, 2
"""

VIEW_CONVERSION = f"""
WITH viewed AS (
    SELECT course_id, visit_time::DATE AS activity_date, count(*) AS n, count(DISTINCT user_id) AS users
    FROM user_connections JOIN course_catalog ON viewed_page = detail_page GROUP BY 1, 2
), sold AS (
    SELECT course_id, sale_date AS activity_date, count(order_id) AS sales, sum(price) AS paid
    FROM ({COMPLETED_PAYMENTS}) JOIN course_catalog USING (course_id) GROUP BY 1, 2
)
SELECT course_id, activity_date, coalesce(n, 0) AS n_views, coalesce(users, 0) AS viewers,
       coalesce(sales, 0) AS sales_count, coalesce(paid, 0) AS revenue, sales_count / n AS sales_per_view
FROM viewed FULL JOIN sold USING (course_id, activity_date) WHERE activity_date IS NOT NULL
"""

HOURLY_CONVERSION = f"""
WITH seen AS (
    SELECT hour(visit_time)::INT AS seen_at, count(*) AS n FROM user_connections GROUP BY 1
), sold AS (
    SELECT CASE WHEN created_at::DATE = sale_date THEN hour(created_at)::INT END AS sold_at,
           count(order_id) AS sales, sum(price) AS paid
    FROM ({COMPLETED_PAYMENTS}) GROUP BY 1
)
SELECT coalesce(seen_at, sold_at) AS hour_of_day, coalesce(n, 0) AS total_visits,
       coalesce(sales, 0) AS sales_count, coalesce(paid, 0) AS revenue, sales_count / n AS sales_per_visit
FROM seen FULL JOIN sold ON seen_at IS NOT DISTINCT FROM sold_at
"""

FIRST_PURCHASE_DELAYS = f"""
WITH newcomers AS (
    SELECT date_trunc('month', seen)::DATE AS cohort_month, (bought - seen)::INT AS days_to_purchase,
           count(*) OVER (PARTITION BY date_trunc('month', seen)) AS cohort_size
    FROM (SELECT user_id, min(visit_time)::DATE AS seen FROM ({SIGNED_IN_VISITS}) GROUP BY 1)
    LEFT JOIN (SELECT user_id, min(sale_date) AS bought FROM ({COMPLETED_PAYMENTS}) GROUP BY 1)
    USING (user_id)
    WHERE bought IS NULL OR bought >= seen
)
SELECT cohort_month, days_to_purchase, count(*) AS first_buyers, cohort_size,
       sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY days_to_purchase) / cohort_size
           AS converted_share
FROM newcomers WHERE days_to_purchase IS NOT NULL GROUP BY cohort_month, days_to_purchase, cohort_size
"""

LAST_VIEW_ATTRIBUTION = f"""
SELECT o.order_id, o.user_id, o.course_id, o.price, o.created_at, v.visit_time, v.device
FROM (SELECT *, row_number() OVER () AS row_no FROM ({COMPLETED_PAYMENTS})) o
LEFT JOIN course_catalog c ON c.course_id = o.course_id
LEFT JOIN user_connections v
  ON v.user_id = o.user_id AND v.viewed_page = c.detail_page
 AND v.visit_time BETWEEN o.created_at - INTERVAL 168 HOUR AND o.created_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY v.visit_time DESC, v.device) = 1
"""

BANNER_FUNNEL = """
WITH acts AS (
    SELECT user_id, logged_at::DATE AS day, event_type,
           row_number() OVER (ORDER BY logged_at, log_id) AS seq
    FROM activity_log WHERE user_id IS NOT NULL AND logged_at IS NOT NULL
)
SELECT l.day AS activity_date, count(DISTINCT l.user_id) AS login_users,
       count(DISTINCT b.user_id) AS banner_users, count(DISTINCT p.user_id) AS purchase_users
FROM acts l
LEFT JOIN (FROM acts WHERE event_type = 'click_banner') b
  ON b.user_id = l.user_id AND b.day = l.day AND b.seq > l.seq
LEFT JOIN (FROM acts WHERE event_type = 'purchase') p
  ON p.user_id = b.user_id AND p.day = b.day AND p.seq > b.seq
WHERE l.event_type = 'login' GROUP BY l.day
"""

NEXT_STEPS = """
WITH steps AS (
    SELECT event_type AS from_event, lead(event_type) OVER w AS to_event,
           (epoch_us(lead(logged_at) OVER w) - epoch_us(logged_at)) / 1e6 AS pause
    FROM activity_log WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND logged_at IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY logged_at, log_id)
)
SELECT from_event, to_event, count(*) AS n_steps,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS step_share,
       median(pause) AS median_seconds
FROM steps WHERE pause <= 1800 GROUP BY from_event, to_event
"""
