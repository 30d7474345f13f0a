from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursetally.plans.sales import mart, popularity, queries, revenue, series, sql
from coursetally.schemas import ORDERS_SCHEMA, SALES_MART_SCHEMA
from tests.examples import clean_orders, dirty_orders
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_folder,
    get_executed_plan,
    make_df_from_csv,
    collect_rows,
    parametrize_sql_cases,
)


@parametrize_sql_cases(
    (queries.daily_course_sales, sql.DAILY_SALES),
    (queries.month_to_date_mart, sql.MONTH_TO_DATE_MART),
    (queries.month_to_date_revenue, sql.MONTH_TO_DATE_REVENUE),
    (queries.month_to_date_sales_count, sql.MONTH_TO_DATE_SALES_COUNT),
    (queries.revenue_curves, sql.REVENUE_CURVES),
    (queries.mart_in_date_range, sql.MART_IN_DATE_RANGE),
    (queries.ordered_course_series, sql.ORDERED_COURSE_SERIES),
    (queries.year_to_date_totals, sql.YEAR_TO_DATE_TOTALS),
    (queries.lifetime_totals, sql.LIFETIME_TOTALS),
    (queries.ytd_and_lifetime_totals, sql.YTD_AND_LIFETIME_TOTALS),
    (queries.course_summary, sql.COURSE_SUMMARY),
    (queries.course_popularity_rank, sql.POPULARITY_RANK),
    (queries.current_month_popularity, sql.MONTH_POPULARITY),
    (queries.top_bottom_courses, sql.TOP_AND_BOTTOM_COURSES),
    (queries.course_revenue_share, sql.REVENUE_SHARES),
    (queries.monthly_course_ranking, sql.MONTHLY_RANKING),
    (queries.dense_daily_sales, sql.DENSE_DAILY_SALES),
    (queries.course_sales_gaps, sql.SALES_GAPS),
    (queries.course_sales_velocity, sql.SALES_VELOCITY),
    (queries.mtd_vs_previous_month, sql.MONTH_ON_MONTH),
    (queries.list_price_revenue, sql.LIST_PRICE_REVENUE),
    (queries.mtd_target_attainment, sql.TARGET_ATTAINMENT),
    (queries.cancellation_rates, sql.CANCELLATION_RATES),
    (queries.net_course_revenue, sql.NET_REVENUE),
    (queries.revenue_rollup, sql.REVENUE_ROLLUP),
    (queries.buyer_cohort_revenue, sql.BUYER_COHORTS),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_running_totals_reset_each_month(spark):
    expected = """
        2025-12-31,2025,12,A,1,100,100,1
        2026-01-01,2026,1,A,2,250.50,250.50,2
        2026-01-31,2026,1,A,1,199.50,450,3
        2026-02-01,2026,2,A,1,50,50,1
        2026-01-15,2026,1,B,1,600,600,1
        2025-01-10,2025,1,D,1,30,30,1
        2026-01-10,2026,1,D,1,20,20,1
    """
    assert_rows(
        mart.build_sales_mart(clean_orders(spark)),
        make_df_from_csv(spark, SALES_MART_SCHEMA, expected),
    )


def test_mart_counts_duplicates_and_groups_null_keys(spark):
    expected = """
        2026-03-02,2026,3,,1,70,70,1
        2026-03-01,2026,3,A,2,200,200,2
        2026-03-02,2026,3,A,0,40,240,2
        2026-03-01,2026,3,B,1,,,1
        2026-03-02,2026,3,B,1,10,10,2
    """
    assert_rows(
        mart.build_sales_mart(dirty_orders(spark)),
        make_df_from_csv(spark, SALES_MART_SCHEMA, expected),
    )


def test_trend_from_mid_month_includes_earlier_sales_in_totals(spark):
    trend = mart.get_sales_trend(
        mart.build_sales_mart(clean_orders(spark)), date(2026, 1, 15), date(2026, 1, 31)
    )
    assert collect_rows(trend) == [
        (date(2026, 1, 31), "A", Decimal("199.5"), 450, 1),
        (date(2026, 1, 15), "B", 600, 600, 2),
    ]


def test_popularity_breaks_ties_by_course(spark):
    ranking = popularity.build_popularity_mart(
        mart.aggregate_daily_sales(clean_orders(spark))
    )
    assert collect_rows(ranking) == [
        ("A", 600, 5, 150, 1),
        ("B", 600, 1, 600, 2),
        ("D", 50, 2, 25, 3),
    ]


def test_shares_are_null_when_total_revenue_is_zero(spark):
    totals = spark.createDataFrame(
        [("A", 5), ("B", -5)], "course_id string, total_revenue int"
    )
    assert_rows(
        popularity.compute_revenue_shares(totals),
        [("A", 5, None, None), ("B", -5, None, None)],
    )


def test_report_end_date_defaults_to_today(spark):
    days_ahead = F.when(F.col("course_id") == "A", 0).otherwise(2)
    orders = clean_orders(spark).withColumn(
        "sale_date", F.date_add(F.current_date(), days_ahead)
    )
    assert [
        row.course_id
        for row in popularity.build_month_popularity_mart(orders).collect()
    ] == ["A"]
    trend = mart.get_sales_trend(mart.build_sales_mart(orders), date(2000, 1, 1))
    assert [row.course_id for row in trend.collect()] == ["A"]


def test_max_prices_sum_without_precision_loss(spark):
    price = Decimal("9999999999999999.99")
    orders = (
        clean_orders(spark).filter("course_id = 'A'").withColumn("price", F.lit(price))
    )
    totals = mart.with_lifetime_totals(mart.aggregate_daily_sales(orders))
    assert totals.agg(F.max("cumulative_revenue")).first()[0] == 5 * price


def test_rejects_reversed_date_range(spark):
    orders = clean_orders(spark)
    with pytest.raises(ValueError, match="before it starts"):
        series.densify_daily_sales(
            series.aggregate_valid_daily_sales(orders),
            orders,
            date(2026, 2, 1),
            date(2026, 1, 1),
        )


def test_mart_pushes_down_filter_and_aggregates_before_single_window(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        queries.month_to_date_mart(spark, get_data_folder("sf0.001"))
    )
    assert "EqualTo(payment_status,COMPLETED)" in plan
    assert "user_id" not in plan and "created_at" not in plan
    assert plan.count("Window [") == 1 and plan.count("Exchange ") == 2
    assert plan.index("Window [") < plan.index("partial_count")


def test_net_revenue_excludes_duplicates_and_later_cancellations(spark):
    orders = make_df_from_csv(
        spark,
        ORDERS_SCHEMA,
        """
        O1,U1,A,100,COMPLETED,2026-03-01,2026-03-01 10:00:00
        O1,U1,A,100,COMPLETED,2026-03-01,2026-03-01 10:00:00
        O2,U2,A,20,COMPLETED,2026-03-02,2026-03-02 10:00:00
        O2,U2,A,20,REFUNDED,2026-03-02,2026-04-09 10:00:00
        ,U3,A,3,COMPLETED,2026-03-03
        ,U3,A,3,COMPLETED,2026-03-03
        """,
    )
    assert_rows(
        revenue.compute_net_revenue(orders),
        [("A", date(2026, 3, 1), 3, Decimal(226), 1, Decimal(106))],
    )


def test_sorted_mart_adds_no_extra_shuffle(spark, awkward_folder, spread_out):
    daily = queries.daily_course_sales(spark, awkward_folder)
    sorted_mart = mart.compute_sorted_month_to_date(daily)
    assert collect_rows(sorted_mart) == collect_rows(
        mart.compute_month_to_date(daily).orderBy(mart.series_order())
    )
    assert get_executed_plan(sorted_mart).count("Exchange") == 2


def test_sale_is_reversed_only_by_later_cancellation_or_refund_of_same_order(spark):
    payments = make_df_from_csv(
        spark,
        ORDERS_SCHEMA,
        """
        shared,U1,A,1,COMPLETED,2026-01-01,2026-01-01 08:00:00
        shared,U2,A,2,COMPLETED,2026-01-01,2026-01-01 09:00:00
        shared,U3,A,2,CANCELLED,2026-01-01,2026-01-01 10:00:00
        pending,U1,A,4,COMPLETED,2026-01-01,2026-01-01 08:00:00
        pending,U1,A,4,COMPLETED,2026-01-01,2026-01-01 08:00:00
        pending,U1,A,4,PENDING,2026-01-01,2026-01-01 09:00:00
        refunded,U1,A,8,COMPLETED,2026-01-01,2026-01-01 08:00:00
        refunded,U1,A,8,REFUNDED,2026-02-01,2026-02-01 08:00:00
        retried,U1,A,16,CANCELLED,2026-01-01,2026-01-01 08:00:00
        retried,U1,A,16,COMPLETED,2026-01-01,2026-01-01 09:00:00
        """,
    )
    assert collect_rows(revenue.compute_net_revenue(payments)) == [
        ("A", date(2026, 1, 1), 6, 35, 4, 1 + 2 + 4 + 16)
    ]
