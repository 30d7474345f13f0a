from coursetally.plans.staging.events import PUBLISHED_FIELDS
from coursetally.sources.datasets import load
from coursetally.streaming import queries, sql
from tests.support import assert_matches_sql, assert_rows, parametrize_sql_cases


@parametrize_sql_cases(
    (queries.stream_subscribe_sales, sql.ALL_MESSAGES),
    (queries.stream_stage_sales, sql.STAGED_EVENTS),
    (queries.stream_order_feed, sql.ORDER_FEED),
    (queries.stream_append_table, sql.APPENDED_EVENTS),
    (queries.stream_dedup_sales, sql.DISTINCT_EVENTS),
    (queries.stream_mtd_mart, sql.EVENT_MART),
    (queries.stream_order_state, sql.ORDER_STATE),
    (queries.stream_course_leaderboard, sql.LEADERBOARD),
    (queries.stream_hourly_traffic, sql.LIVE_HOURLY_TRAFFIC),
    (queries.stream_closed_hour_traffic, sql.CLOSED_HOUR_TRAFFIC),
    (queries.stream_trending_pages, sql.TRENDING_PAGES),
    (queries.stream_visit_sessions, sql.LIVE_SESSIONS),
    (queries.stream_view_to_purchase, sql.PROMPT_PURCHASES),
    (queries.stream_visit_topic_load, sql.HOURLY_DEVICE_AUDIENCE),
)
def test_final_stream_output_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_published_sales_decode_to_their_source(spark, folder):
    published_df = queries.stream_publish_sales(spark, folder)
    assert_rows(
        published_df.drop("message"),
        load(spark, folder, "course_orders").select(PUBLISHED_FIELDS),
    )
