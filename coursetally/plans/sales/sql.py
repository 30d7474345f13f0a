"""DuckDB SQL equivalents of the sales queries."""

from coursetally.plans.staging.sql import COMPLETED_PAYMENTS
from coursetally.report_dates import REPORT_DATE, REPORT_MONTH, REPORT_START


def daily_sales_sql(payments: str) -> str:
    return f"""
    SELECT sale_date, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
           course_id, count(order_id) AS daily_sales_count, sum(price) AS daily_revenue
    FROM ({payments}) WHERE payment_status = 'COMPLETED' GROUP BY sale_date, course_id"""


def sales_mart_sql(payments: str) -> str:
    return f"""
    SELECT *, sum(daily_revenue) OVER w AS mtd_cumulative_revenue,
           (sum(daily_sales_count) OVER w)::BIGINT AS mtd_cumulative_sales_count
    FROM ({daily_sales_sql(payments)})
    WINDOW w AS (PARTITION BY course_id, date_trunc('month', sale_date) ORDER BY sale_date)"""


def popularity_sql(payments: str) -> str:
    return f"""
    SELECT course_id, sum(daily_revenue) AS total_revenue,
           sum(daily_sales_count)::BIGINT AS total_sales_count, avg(daily_revenue) AS avg_daily_revenue,
           row_number() OVER (ORDER BY sum(daily_revenue) DESC, course_id) AS position
    FROM ({daily_sales_sql(payments)}) GROUP BY course_id"""


_REPORT_DATE_FILTER = (
    f"sale_date BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_DATE}'"
)

_REPORT_DAYS = f"""
SELECT day::DATE AS sale_date
FROM generate_series(DATE '{REPORT_START}', DATE '{REPORT_DATE}', INTERVAL 1 DAY) days(day)
"""

DAILY_SALES = daily_sales_sql("FROM course_orders")

_VALID_DAILY_SALES = f"""
SELECT course_id, sale_date, date_trunc('month', sale_date)::DATE AS month_start,
       daily_sales_count AS sales, coalesce(daily_revenue, 0) AS revenue
FROM ({DAILY_SALES}) WHERE course_id IS NOT NULL AND sale_date IS NOT NULL
"""

MONTH_TO_DATE_MART = sales_mart_sql("FROM course_orders")

MONTH_TO_DATE_REVENUE = (
    f"SELECT * EXCLUDE (mtd_cumulative_sales_count) FROM ({MONTH_TO_DATE_MART})"
)

MONTH_TO_DATE_SALES_COUNT = (
    f"SELECT * EXCLUDE (mtd_cumulative_revenue) FROM ({MONTH_TO_DATE_MART})"
)

REVENUE_CURVES = f"""
SELECT sale_date, course_id, daily_revenue, mtd_cumulative_revenue FROM ({MONTH_TO_DATE_MART})
"""

MART_IN_DATE_RANGE = f"SELECT * FROM ({MONTH_TO_DATE_MART}) WHERE {_REPORT_DATE_FILTER}"

ORDERED_COURSE_SERIES = f"""
SELECT * EXCLUDE (sale_year, sale_month), row_number() OVER (ORDER BY course_id, sale_date) AS position
FROM ({DAILY_SALES})
"""

YTD_AND_LIFETIME_TOTALS = f"""
SELECT sale_date, course_id, daily_revenue, daily_sales_count,
       sum(daily_revenue) OVER in_year AS ytd_cumulative_revenue,
       (sum(daily_sales_count) OVER in_year)::BIGINT AS ytd_cumulative_sales_count,
       sum(daily_revenue) OVER ever AS cumulative_revenue,
       (sum(daily_sales_count) OVER ever)::BIGINT AS cumulative_sales_count
FROM ({DAILY_SALES}) WHERE sale_date IS NOT NULL
WINDOW in_year AS (PARTITION BY course_id, sale_year ORDER BY sale_date),
       ever AS (PARTITION BY course_id ORDER BY sale_date)
"""

YEAR_TO_DATE_TOTALS = f"""
SELECT sale_date, course_id, daily_sales_count, daily_revenue,
       ytd_cumulative_revenue, ytd_cumulative_sales_count
FROM ({YTD_AND_LIFETIME_TOTALS})
"""

LIFETIME_TOTALS = f"""
SELECT sale_date, course_id, daily_sales_count, daily_revenue,
       cumulative_revenue, cumulative_sales_count
FROM ({YTD_AND_LIFETIME_TOTALS})
"""

POPULARITY_RANK = popularity_sql("FROM course_orders")

COURSE_SUMMARY = f"SELECT * EXCLUDE (position) FROM ({POPULARITY_RANK})"

MONTH_POPULARITY = popularity_sql(
    f"FROM course_orders WHERE sale_date BETWEEN DATE '{REPORT_MONTH}' AND DATE '{REPORT_DATE}'"
)

TOP_AND_BOTTOM_COURSES = f"""
SELECT kind,
       (row_number() OVER (PARTITION BY kind ORDER BY total_revenue * direction, course_id))::INT
           AS position,
       course_id, total_revenue, total_sales_count
FROM ({COURSE_SUMMARY}), (VALUES ('top', -1), ('bottom', 1)) kinds(kind, direction)
WHERE total_revenue IS NOT NULL QUALIFY position <= 10
"""

REVENUE_SHARES = f"""
SELECT course_id, total_revenue, total_revenue / overall AS revenue_share,
       CASE WHEN total_revenue IS NOT NULL
            THEN sum(total_revenue) OVER (ORDER BY total_revenue DESC) / overall END AS cumulative_share
FROM (SELECT *, nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS overall FROM ({COURSE_SUMMARY}))
"""

MONTHLY_RANKING = f"""
WITH ranked AS (
    SELECT month_start, course_id, sum(revenue) AS revenue,
           rank() OVER (PARTITION BY month_start ORDER BY sum(revenue) DESC) AS revenue_rank
    FROM ({_VALID_DAILY_SALES}) GROUP BY month_start, course_id
)
SELECT r.*, p.revenue_rank AS previous_rank, p.revenue_rank - r.revenue_rank AS rank_gain
FROM ranked r LEFT JOIN ranked p
  ON p.course_id = r.course_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
"""

DENSE_DAILY_SALES = f"""
WITH sold AS (SELECT * FROM ({_VALID_DAILY_SALES}) WHERE {_REPORT_DATE_FILTER}),
courses AS (SELECT course_id FROM course_catalog UNION SELECT course_id FROM sold)
SELECT sale_date, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month, course_id,
       coalesce(sales, 0) AS daily_sales_count, coalesce(revenue, 0) AS daily_revenue,
       coalesce(sum(revenue) OVER w, 0) AS cumulative_revenue,
       coalesce(sum(sales) OVER w, 0)::BIGINT AS cumulative_sales_count
FROM (SELECT * FROM courses, ({_REPORT_DAYS})) LEFT JOIN sold USING (course_id, sale_date)
WINDOW w AS (PARTITION BY course_id ORDER BY sale_date)
"""

SALES_GAPS = f"""
WITH idle AS (
    SELECT course_id, sale_date FROM course_catalog, ({_REPORT_DAYS})
    EXCEPT SELECT course_id, sale_date FROM ({COMPLETED_PAYMENTS})
)
SELECT course_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INT AS gap_days,
       max(sale_date) = DATE '{REPORT_DATE}' AS ongoing
FROM (SELECT *, sale_date - (row_number() OVER (PARTITION BY course_id ORDER BY sale_date))::INT AS island
      FROM idle)
GROUP BY course_id, island HAVING count(*) >= 7
"""

SALES_VELOCITY = f"""
WITH days AS ({_VALID_DAILY_SALES})
SELECT d.course_id, d.sale_date,
       (sum(e.sales) FILTER (d.sale_date - e.sale_date < 7))::BIGINT AS sales_7d,
       sum(e.revenue) FILTER (d.sale_date - e.sale_date < 7) AS revenue_7d,
       sum(e.sales)::BIGINT AS sales_28d, sum(e.revenue) AS revenue_28d,
       4 * sales_7d / nullif(sales_28d, 0) AS momentum
FROM days d JOIN days e ON e.course_id = d.course_id AND d.sale_date - e.sale_date BETWEEN 0 AND 27
GROUP BY d.course_id, d.sale_date
"""

MONTH_ON_MONTH = f"""
WITH days AS ({_VALID_DAILY_SALES}), pairs AS (
    SELECT d.course_id, d.sale_date, e.revenue, date_diff('month', e.month_start, d.month_start) AS back
    FROM days d JOIN days e ON e.course_id = d.course_id AND day(e.sale_date) <= day(d.sale_date)
)
SELECT course_id, sale_date, sum(revenue) FILTER (back = 0) AS mtd_revenue,
       coalesce(sum(revenue) FILTER (back = 1), 0) AS previous_month_mtd,
       coalesce(sum(revenue) FILTER (back = 12), 0) AS previous_year_mtd,
       CASE WHEN previous_month_mtd > 0
            THEN (mtd_revenue - previous_month_mtd)::DOUBLE / previous_month_mtd END AS month_growth
FROM pairs GROUP BY course_id, sale_date
"""

LIST_PRICE_REVENUE = f"""
SELECT sale_date, course_id, daily_sales_count, coalesce(list_price, 90000) AS unit_price,
       unit_price::DECIMAL(38, 2) * daily_sales_count AS list_revenue, daily_revenue,
       list_revenue - daily_revenue AS discount
FROM ({DAILY_SALES}) LEFT JOIN course_catalog USING (course_id)
"""

TARGET_ATTAINMENT = f"""
SELECT t.course_id, target_year, target_month, target_revenue,
       coalesce(sum(daily_revenue), 0) AS month_revenue,
       CASE WHEN target_revenue > 0 THEN month_revenue::DOUBLE / target_revenue END AS attainment,
       min(sale_date) FILTER (target_revenue > 0 AND mtd_cumulative_revenue >= target_revenue)
           AS reached_on
FROM revenue_targets t LEFT JOIN ({MONTH_TO_DATE_MART}) m
  ON m.course_id = t.course_id AND sale_year = target_year AND sale_month = target_month
GROUP BY t.course_id, target_year, target_month, target_revenue
"""

CANCELLATION_RATES = """
SELECT course_id, date_trunc('month', sale_date)::DATE AS month_start,
       count(*) FILTER (payment_status = 'COMPLETED') AS completed_rows,
       count(*) FILTER (payment_status = 'CANCELLED') AS cancelled_rows,
       count(*) FILTER (coalesce(payment_status, '') NOT IN ('COMPLETED', 'CANCELLED')) AS other_rows,
       coalesce(sum(price) FILTER (payment_status = 'CANCELLED'), 0) AS cancelled_amount,
       cancelled_rows / nullif(completed_rows + cancelled_rows, 0) AS cancel_rate
FROM course_orders GROUP BY 1, 2
"""

NET_REVENUE = """
WITH judged AS (
    SELECT *, order_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY order_id, user_id, course_id ORDER BY created_at DESC, sale_date, price
    ) AND NOT EXISTS (
        FROM course_orders back
        WHERE back.payment_status IN ('CANCELLED', 'REFUNDED') AND back.order_id = sale.order_id
          AND back.user_id IS NOT DISTINCT FROM sale.user_id
          AND back.course_id IS NOT DISTINCT FROM sale.course_id
          AND (back.created_at >= sale.created_at OR sale.created_at IS NULL)
    ) AS stands
    FROM course_orders sale WHERE payment_status = 'COMPLETED'
)
SELECT course_id, date_trunc('month', sale_date)::DATE AS month_start,
       count(order_id) AS gross_sales_count, coalesce(sum(price), 0) AS gross_revenue,
       count(order_id) FILTER (stands) AS net_sales_count,
       coalesce(sum(price) FILTER (stands), 0) AS net_revenue
FROM judged GROUP BY 1, 2
"""

_GRAINS = {
    "total": "NULL::INT, NULL::INT, NULL::DATE, NULL::VARCHAR",
    "year": "year(sale_date)::INT, NULL, NULL, NULL",
    "month": "year(sale_date)::INT, month(sale_date)::INT, NULL, NULL",
    "day": "year(sale_date)::INT, month(sale_date)::INT, sale_date, NULL",
    "course": "NULL, NULL, NULL, course_id",
    "course_year": "year(sale_date)::INT, NULL, NULL, course_id",
    "course_month": "year(sale_date)::INT, month(sale_date)::INT, NULL, course_id",
}

_SALES_AT_EVERY_GRAIN = " UNION ALL ".join(
    f"SELECT '{grain}', {columns}, order_id, price, user_id FROM sales"
    for grain, columns in _GRAINS.items()
)

REVENUE_ROLLUP = f"""
WITH sales AS ({COMPLETED_PAYMENTS} AND sale_date IS NOT NULL)
SELECT grain, sale_year, sale_month, sale_date, course_id,
       count(order_id) AS sales_count, sum(price) AS revenue, count(DISTINCT user_id) AS buyers
FROM ({_SALES_AT_EVERY_GRAIN}) grains(grain, sale_year, sale_month, sale_date, course_id)
GROUP BY ALL
"""

BUYER_COHORTS = f"""
WITH sales AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ({COMPLETED_PAYMENTS}) WHERE user_id IS NOT NULL AND sale_date IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM sales GROUP BY 1)
SELECT *, (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
              AS revenue_per_member
FROM (SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
             count(DISTINCT user_id) AS buyers, cohort_size, coalesce(sum(price), 0) AS revenue
      FROM sales JOIN sizes USING (cohort_month) GROUP BY ALL)
"""
