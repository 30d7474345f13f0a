"""Brute-force DuckDB reference SQL for the affinity queries."""

from coursetally.plans.staging.sql import COMPLETED_PAYMENTS


def _course_pairs_cte(source_sql: str) -> str:
    return f"""
    WITH RECURSIVE members AS (
        SELECT *, count(*) OVER (PARTITION BY course_id) AS n
        FROM (SELECT DISTINCT course_id, user_id FROM ({source_sql})
              WHERE course_id IS NOT NULL AND user_id IS NOT NULL)
    ), pairs AS (
        SELECT a.course_id AS course_a, b.course_id AS course_b, a.n AS n_a, b.n AS n_b,
               count(*) AS n_both, a.n + b.n - count(*) AS n_either
        FROM members a JOIN members b USING (user_id) GROUP BY 1, 2, 3, 4
    )"""


BOUGHT_TOGETHER = f"""
{_course_pairs_cte(COMPLETED_PAYMENTS)}
SELECT course_a, course_b, n_both AS common_buyers, n_a AS buyers_a, n_b AS buyers_b,
       n_both * (SELECT count(DISTINCT user_id) FROM members) / (n_a * n_b) AS lift
FROM pairs WHERE course_a < course_b AND n_both >= 3
"""

BUNDLES = f"""
{_course_pairs_cte(COMPLETED_PAYMENTS)}, reachable(course_id, other) AS (
    SELECT DISTINCT course_id, course_id FROM members
    UNION
    SELECT course_id, course_b FROM reachable JOIN pairs ON course_a = other
    WHERE n_both >= 2 AND 5 * n_both >= n_either
)
SELECT course_id, min(other) AS bundle_id, count(*) AS bundle_size FROM reachable GROUP BY course_id
"""

SIMILAR_AUDIENCES = f"""
{_course_pairs_cte("FROM user_connections JOIN course_catalog ON viewed_page = detail_page")}
SELECT course_a, course_b, n_both / n_either AS approx_similarity
FROM pairs WHERE course_a < course_b AND 10 * n_both >= 3 * n_either
"""
