"""DuckDB SQL equivalents of the data-quality queries."""

from coursetally.plans.staging.sql import (
    MESSAGE_OBJECTS,
    TYPED_ORDER_LINES,
    WELL_FORMED_EVENTS,
)
from coursetally.report_dates import REPORT_MONTH

REPEATED_ORDER_IDS = """
SELECT order_id, count(*) AS n,
       count(DISTINCT (user_id, course_id, price, payment_status, sale_date, created_at)) AS n_versions
FROM course_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

NULL_COUNTS = """
SELECT column_name, count(*) AS n
FROM (SELECT 'order_id' AS column_name FROM course_orders WHERE order_id IS NULL
      UNION ALL SELECT 'course_id' FROM course_orders WHERE course_id IS NULL
      UNION ALL SELECT 'price' FROM course_orders WHERE price IS NULL)
GROUP BY column_name
"""

LAYOUT_MISFITS = f"""
SELECT file_name, count(*) AS data_lines,
       count(*) FILTER (NOT complete) AS incomplete_lines,
       count(*) FILTER (bad_price) AS bad_price,
       count(*) FILTER (bad_sale_date) AS bad_sale_date,
       count(*) FILTER (bad_created_at) AS bad_created_at,
       count(*) FILTER (complete AND NOT (bad_price OR bad_sale_date OR bad_created_at)) AS good_lines
FROM ({TYPED_ORDER_LINES}) GROUP BY file_name
"""

LOAD_VIOLATIONS = f"""
WITH incoming AS (SELECT * FROM user_connections WHERE received_at >= DATE '{REPORT_MONTH}')
SELECT *, 'null_key' AS reason FROM incoming WHERE connection_id IS NULL
UNION ALL
SELECT *, 'repeated_key' FROM incoming
WHERE connection_id IN (SELECT connection_id FROM incoming GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT *, 'stored_key' FROM incoming
WHERE connection_id IN (
    SELECT connection_id FROM user_connections WHERE received_at < DATE '{REPORT_MONTH}')
UNION ALL
SELECT *, 'too_long' FROM incoming
WHERE length(connection_id) > 50 OR length(user_id) > 50
   OR length(device) > 20 OR length(viewed_page) > 100
"""

FEED_DISAGREEMENTS = f"""
WITH batch AS (SELECT order_id, course_id, price, payment_status, sale_date FROM course_orders),
stream AS (SELECT order_id, course_id, price, payment_status, sale_date FROM ({WELL_FORMED_EVENTS})),
differing AS (
    SELECT order_id FROM (FROM batch EXCEPT FROM stream)
    UNION SELECT order_id FROM (FROM stream EXCEPT FROM batch)
)
SELECT order_id,
       CASE WHEN s.n IS NULL THEN 'batch_only' WHEN b.n IS NULL THEN 'stream_only'
            ELSE 'different' END AS finding,
       coalesce(b.n, 0) AS batch_rows, coalesce(s.n, 0) AS stream_rows
FROM differing
LEFT JOIN (SELECT order_id, count(*) AS n FROM batch GROUP BY 1) b USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM stream GROUP BY 1) s USING (order_id)
WHERE order_id IS NOT NULL
"""

LATE_ARRIVALS = """
WITH delays AS (
    SELECT 'orders' AS feed, (created_at::DATE - sale_date)::INT AS delay_days FROM course_orders
    UNION ALL
    SELECT 'connections', (received_at::DATE - visit_time::DATE)::INT FROM user_connections
)
SELECT feed, delay_days, count(*) AS n_rows, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY delay_days) AS share
      FROM delays WHERE delay_days IS NOT NULL)
GROUP BY feed, delay_days
"""

MESSAGE_KEY_PROFILE = f"""
SELECT json_key,
       CASE json_type(json_extract(doc, '/' || json_key))
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, doc, unnest(json_keys(doc)) AS json_key FROM ({MESSAGE_OBJECTS}))
GROUP BY 1, 2
"""
