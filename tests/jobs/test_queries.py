from coursetally.jobs import queries, sql
from tests.support import assert_matches_sql, parametrize_sql_cases


@parametrize_sql_cases(
    (queries.staged_source_table, sql.STAGED_PAYMENTS),
    (queries.mart_daily_course_sales_mtd, sql.STORED_MART),
    (queries.sales_trend_report, sql.SALES_TREND),
    (queries.sales_models_build, sql.MODEL_BUILD_REPORT),
    (queries.date_partitioned_mart, sql.RECENT_MART_ROWS),
    (queries.mart_as_csv, sql.STORED_MART),
    (queries.extract_sold_yesterday, sql.SOLD_YESTERDAY),
    (queries.extract_recorded_yesterday, sql.RECORDED_YESTERDAY),
    (queries.dense_sales_table_load, sql.DASHBOARD_SALES),
    (queries.connection_table_load, sql.DASHBOARD_VISITS),
    (queries.user_summary_mart, sql.USER_SUMMARY),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)
