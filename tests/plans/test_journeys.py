from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursetally.operators.sizing import TASK_ROWS_SETTING
from coursetally.plans.journeys import queries, sessions, sql
from coursetally.plans.traffic.sql import SIGNED_IN_VISITS
from tests.operators.test_graph import solve_page_rank
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    parametrize_sql_cases,
)


@parametrize_sql_cases(
    (queries.visit_sessions, sql.VISIT_SESSIONS),
    (queries.course_view_conversion, sql.VIEW_CONVERSION),
    (queries.hourly_sales_conversion, sql.HOURLY_CONVERSION),
    (queries.time_to_first_purchase, sql.FIRST_PURCHASE_DELAYS),
    (queries.order_visit_attribution, sql.LAST_VIEW_ATTRIBUTION),
    (queries.activity_funnel, sql.BANNER_FUNNEL),
    (queries.activity_next_steps, sql.NEXT_STEPS),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


@pytest.mark.parametrize(
    ("n_visits", "n_shared"), [(10_000, 0), (40_000, 0), (40_000, 3_000)]
)
def test_sessionization_partition_size_stays_bounded_as_input_grows(
    spark, configure, n_visits, n_shared
):
    configure({TASK_ROWS_SETTING: "1000"})
    visits_df = spark.range(-n_shared, n_visits).selectExpr(
        "if(id < 0, 'shared', string(id div 5)) AS user_id",
        "TIMESTAMP_NTZ '2026-01-01 12:00:00' AS visit_time",
        "'/' AS viewed_page",
    )
    visits_per_task = Counter()
    for row in (
        sessions.sessionize_visits(visits_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    ):
        visits_per_task[
            "shared" if row.user_id == "shared" else row.task
        ] += row.n_visits
    assert visits_per_task.pop("shared", 0) == n_shared
    assert visits_per_task.total() == n_visits and max(visits_per_task.values()) < 1500


def test_page_importance_matches_exact_page_rank(spark, folder):
    _, transitions = run_sql(sql.PAGE_MOVES, folder)
    _, page_rows = run_sql(
        f"SELECT DISTINCT viewed_page FROM ({SIGNED_IN_VISITS})", folder
    )
    pages = [page for (page,) in page_rows if page is not None]
    inbound_counts = Counter()
    outbound_counts = Counter()
    for source, target, weight in transitions:
        outbound_counts[source] += weight
        inbound_counts[target] += weight
    scores = solve_page_rank(pages, transitions) if pages else {}
    expected = [
        (page, inbound_counts[page], outbound_counts[page], float(score))
        for page, score in scores.items()
    ]
    assert_rows(queries.page_importance(spark, folder), expected)


def test_hourly_conversion_reconciles_with_total_visits_and_sales(spark, folder):
    rows = queries.hourly_sales_conversion(spark, folder).collect()
    totals_sql = """SELECT (SELECT count(*) FROM user_connections), count(order_id)
                FROM course_orders WHERE payment_status = 'COMPLETED'"""
    actual_totals = sum(row.total_visits for row in rows), sum(
        row.sales_count for row in rows
    )
    assert [actual_totals] == run_sql(totals_sql, folder)[1]
