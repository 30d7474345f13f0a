"""Evaluate the models on holdout data after their cutoff date, against simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coursetally.functions.times import shift_timestamp, timestamp_ntz_literal
from coursetally.plans.learning import (
    accounts,
    forecasts,
    propensity,
    queries,
    recommendations,
)
from coursetally.plans.staging.sql import COMPLETED_PAYMENTS
from coursetally.plans.traffic.sql import CLOCK_HOUR_TRAFFIC, SIGNED_IN_VISITS
from coursetally.report_dates import PREVIOUS_MONTH, REPORT_DATE, REPORT_MONTH
from coursetally.sources.datasets import load
from tests.examples import clean_orders
from tests.support import assert_rows, get_data_folder, run_sql

SALES_FILTER = (
    f"{COMPLETED_PAYMENTS} AND course_id IS NOT NULL AND sale_date IS NOT NULL"
)
JUNE_FILTER = "date_trunc('month', sale_date) = DATE '2026-06-01'"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history(request):
    return get_data_folder(request.param)


def fetch_sql_rows(statement, folder):
    return run_sql(statement, folder)[1]


def fetch_baskets(condition, folder):
    baskets = defaultdict(set)
    statement = f"SELECT user_id, course_id FROM ({SALES_FILTER}) WHERE user_id IS NOT NULL AND {condition}"
    for user, course in fetch_sql_rows(statement, folder):
        baskets[user].add(course)
    return dict(baskets)


def fetch_hourly_counts(folder):
    counts = defaultdict(lambda: np.zeros(24))
    for user, hour in fetch_sql_rows(
        f"SELECT user_id, hour(visit_time) FROM ({SIGNED_IN_VISITS})", folder
    ):
        counts[user][hour] += 1
    return counts


def test_month_end_forecast_covers_every_course(spark, folder):
    rows = queries.month_end_revenue_forecast(spark, folder).collect()
    mtd_sql = f"""SELECT course_id, coalesce(sum(price) FILTER ({JUNE_FILTER}), 0)
                 FROM ({SALES_FILTER}) WHERE sale_date <= DATE '{REPORT_DATE}' GROUP BY 1"""
    assert_rows([row[:2] for row in rows], fetch_sql_rows(mtd_sql, folder))
    assert all(math.isfinite(row.forecast_revenue) for row in rows)


def test_month_end_forecast_beats_run_rate_baseline(spark, history):
    statement = f"SELECT course_id, coalesce(sum(price), 0)::DOUBLE FROM ({SALES_FILTER}) WHERE {JUNE_FILTER} GROUP BY 1"
    actual = defaultdict(float, fetch_sql_rows(statement, history))
    rows = queries.month_end_revenue_forecast(spark, history).collect()
    error = sum(abs(forecast - actual[course]) for course, _, forecast in rows)
    assert error <= 0.85 * sum(
        abs(float(mtd) * 30 / 9 - actual[course]) for course, mtd, _ in rows
    )


@pytest.mark.parametrize(
    "as_of", [date(2026, 1, 10), date(2026, 3, 10), date(2026, 3, 31)]
)
def test_month_end_forecast_is_exact_for_constant_sales(spark, as_of):
    days = F.explode(F.sequence(F.lit(date(2026, 1, 1)), F.lit(date(2026, 3, 31))))
    orders = clean_orders(spark).where("order_id = 'O01'").withColumn("sale_date", days)
    forecast = forecasts.forecast_month_end_revenue(orders, as_of).first()
    assert forecast.forecast_revenue == pytest.approx(3100, rel=1e-3)


def test_every_hour_has_forecast_and_previous_week_count(spark, folder):
    actual = Counter(dict(fetch_sql_rows(CLOCK_HOUR_TRAFFIC, folder)))
    start = datetime(2026, 6, 1)
    rows = queries.hourly_traffic_forecast(spark, folder).collect()
    hours = [start + timedelta(hours=n) for n in range(672)]
    expected = [
        (hour, actual[hours[n % 168] - timedelta(weeks=1)])
        for n, hour in enumerate(hours)
    ]
    assert_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.forecast_visits < math.inf for row in rows)


def test_traffic_forecast_beats_previous_week_baseline(spark, history):
    actual = Counter(dict(fetch_sql_rows(CLOCK_HOUR_TRAFFIC, history)))
    rows = queries.hourly_traffic_forecast(spark, history).collect()
    error = sum((forecast - actual[hour]) ** 2 for hour, _, forecast in rows)
    assert error <= 0.7 * sum(
        (baseline - actual[hour]) ** 2 for hour, baseline, _ in rows
    )


def test_traffic_forecast_follows_trend_and_ignores_outlier(spark):
    day = F.col("id").cast("int")
    daily_visits = (
        F.when(day == 120, 600).otherwise(100 + 5 * F.floor(day / 7)).cast("int")
    )
    noon = shift_timestamp(
        F.lit(REPORT_MONTH - timedelta(weeks=20)), days=day, hours=12
    )
    visits = spark.range(140).select(
        noon.alias("visit_time"), F.explode(F.array_repeat(F.lit(0), daily_visits))
    )
    forecast = forecasts.forecast_hourly_traffic(visits, REPORT_MONTH, weeks=2).where(
        "forecast_visits > 0"
    )
    predicted = [
        row.forecast_visits for row in forecast.orderBy("hour_start").collect()
    ]
    assert predicted == pytest.approx([200] * 7 + [205] * 7, rel=0.01)


def test_traffic_forecast_trains_on_full_history(spark):
    noon = shift_timestamp(
        F.lit(REPORT_MONTH), days=(-7 * F.col("id")).cast("int"), hours=12
    )
    visit_ts = F.when(F.col("id") > 100, shift_timestamp(noon, hours=1)).otherwise(noon)
    df = forecasts.forecast_hourly_traffic(
        spark.range(1, 201).select(visit_ts.alias("visit_time")), REPORT_MONTH, 1
    )
    predicted = {
        row.hour_start.hour: row.forecast_visits
        for row in df.where("forecast_visits > 0").collect()
    }
    assert predicted == pytest.approx({12: 0.5, 13: 0.5})


def test_every_viewer_is_assigned_a_segment(spark, folder):
    counts = fetch_hourly_counts(folder)
    rows = queries.viewer_time_segments(spark, folder).collect()
    expected = [
        (user, int(hourly.sum()), int(hourly.argmax()))
        for user, hourly in counts.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    segment_by_profile = {}
    for user, n_visits, _, segment in rows:
        assert segment in range(4)
        assert (
            segment_by_profile.setdefault(tuple(counts[user] / n_visits), segment)
            == segment
        )


def test_segments_converge_with_low_within_cluster_variance(spark, history):
    counts = fetch_hourly_counts(history)
    rows = queries.viewer_time_segments(spark, history).collect()
    profiles = np.array([counts[row.user_id] / row.n_visits for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert distances[np.arange(len(rows)), labels].sum() <= 0.87 * total_sum_of_squares
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


def test_recommends_five_unpurchased_courses_per_buyer(spark, folder):
    purchased = fetch_baskets(f"sale_date < DATE '{PREVIOUS_MONTH}'", folder)
    known_courses = set().union(*purchased.values())
    recommended = defaultdict(list)
    for user, position, course in sorted(
        queries.course_recommendations(spark, folder).collect()
    ):
        recommended[user].append(course)
        assert (
            position == len(recommended[user])
            and course in known_courses - purchased[user]
        )
    for user, courses in purchased.items():
        assert (
            len(set(recommended[user]))
            == len(recommended[user])
            == min(5, len(known_courses - courses))
        )


def test_recommendations_beat_popularity_baseline(spark, history):
    train = fetch_baskets(f"sale_date < DATE '{PREVIOUS_MONTH}'", history)
    holdout = fetch_baskets(f"sale_date >= DATE '{PREVIOUS_MONTH}'", history)
    buyer_counts = Counter(course for courses in train.values() for course in courses)
    best_sellers = sorted(
        buyer_counts, key=lambda course: (-buyer_counts[course], course)
    )
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            [course for course in best_sellers if course not in train[user]][:5]
        )
        for user in train.keys() & holdout.keys()
    )
    rows = queries.course_recommendations(spark, history).collect()
    assert (
        len({user for user, _, course in rows if course in holdout.get(user, ())})
        >= 1.25 * baseline_hits
    )


def test_recommendations_train_on_bulk_buyers_without_pairwise_explosion(spark):
    """Generating all pairs of each buyer's 100,000 courses would produce 15 billion rows."""
    bulk_purchases = spark.range(300_000).select(F.col("id") % 3, F.expr("id div 3"))
    orders = (
        bulk_purchases.union(spark.range(1).select(F.lit(9), F.lit(50_000)))
        .toDF("user", "course")
        .select(
            F.col("user").cast("string").alias("user_id"),
            F.format_string("%06d", "course").alias("course_id"),
            F.lit("COMPLETED").alias("payment_status"),
            F.lit(date(2026, 1, 1)).alias("sale_date"),
        )
    )
    actual = recommendations.recommend_courses(orders, REPORT_MONTH)
    assert_rows(actual, [("9", rank, f"{49_994 + rank:06}") for rank in range(1, 6)])


def test_every_visitor_has_propensity_score(spark, folder):
    rows = queries.purchase_propensity(spark, folder).collect()
    recent_visits_sql = f"""SELECT user_id, count(*) FILTER (visit_time >= DATE '{PREVIOUS_MONTH}')
                 FROM ({SIGNED_IN_VISITS}) WHERE visit_time < DATE '{REPORT_MONTH}' GROUP BY 1"""
    assert_rows([row[:2] for row in rows], fetch_sql_rows(recent_visits_sql, folder))
    assert all(0 <= row.score <= 1 for row in rows)


def test_propensity_ranks_buyers_better_than_recent_visits(spark, history):
    scored = pd.DataFrame(
        row.asDict() for row in queries.purchase_propensity(spark, history).collect()
    )
    is_buyer = scored.user_id.isin(fetch_baskets(JUNE_FILTER, history))

    def compute_auc(scores):
        return (scores.rank()[is_buyer].mean() - (is_buyer.sum() + 1) / 2) / (
            ~is_buyer
        ).sum()

    assert compute_auc(scored.score) >= compute_auc(scored.recent_visits) + 0.04
    assert scored.score.mean() == pytest.approx(is_buyer.mean(), rel=0.25)


def test_models_do_not_leak_data_after_cutoff(spark):
    folder = get_data_folder("sf0.001")
    visits = load(spark, folder, "user_connections")
    orders = load(spark, folder, "course_orders")
    past_visits = visits.where(
        F.col("visit_time") < timestamp_ntz_literal(PREVIOUS_MONTH)
    )
    past_orders = orders.where(F.col("sale_date") < PREVIOUS_MONTH)
    as_of = date(2026, 4, 9)
    assert_rows(
        forecasts.forecast_month_end_revenue(orders, as_of),
        forecasts.forecast_month_end_revenue(
            orders.where(F.col("sale_date") <= as_of), as_of
        ),
    )
    for model in (
        lambda visits_df, _: forecasts.forecast_hourly_traffic(
            visits_df, PREVIOUS_MONTH
        ),
        lambda _, orders_df: recommendations.recommend_courses(
            orders_df, PREVIOUS_MONTH
        ),
        lambda visits_df, orders_df: propensity.score_purchase_propensity(
            visits_df, orders_df, PREVIOUS_MONTH
        ),
    ):
        assert_rows(model(visits, orders), model(past_visits, past_orders))


def test_every_account_has_anomaly_score(spark, folder):
    event_counts_sql = f"""SELECT user_id, count(*) FROM (
                     SELECT user_id FROM ({SIGNED_IN_VISITS})
                     UNION ALL SELECT user_id FROM activity_log WHERE logged_at IS NOT NULL)
                 WHERE user_id IS NOT NULL GROUP BY 1"""
    rows = queries.unusual_account_scores(spark, folder).collect()
    assert_rows([row[:2] for row in rows], fetch_sql_rows(event_counts_sql, folder))
    assert all(0 <= row.score < math.inf for row in rows)


def test_flags_crawler_and_shared_account(spark):
    folder = get_data_folder("sf0.1")
    # Synthetic crawler: one page view per minute for two days.
    every_minute = shift_timestamp(
        F.lit(REPORT_DATE), minutes=F.col("id").cast("int")
    ).alias("visit_time")
    crawler = spark.range(2880).select(F.lit("crawler").alias("user_id"), every_minute)
    visits = load(spark, folder, "user_connections").unionByName(
        crawler, allowMissingColumns=True
    )
    scores = accounts.score_accounts(visits, load(spark, folder, "activity_log"))
    flagged = {row.user_id for row in scores.where("is_unusual").collect()}
    assert {"crawler", "USER_00000000"} <= flagged and len(
        flagged
    ) <= 0.002 * scores.count()
    filtered_visits = accounts.exclude_unusual_accounts(visits, scores)
    assert (
        filtered_visits.count()
        == visits.count() - visits.where(F.col("user_id").isin(flagged)).count()
    )


def test_regular_peak_hours_exclude_only_flagged_accounts(spark, folder):
    scores = queries.unusual_account_scores(spark, folder).collect()
    flagged = {row.user_id for row in scores if row.is_unusual}
    views = Counter()
    users = defaultdict(set)
    statement = "SELECT hour(visit_time), connection_id, user_id FROM user_connections"
    for hour, connection, user in fetch_sql_rows(statement, folder):
        if user not in flagged:
            views[hour] += connection is not None
            users[hour].add(user)
    ranked = sorted(views, key=lambda hour: (-views[hour], hour is None, hour))
    expected = [
        (hour, views[hour], len(users[hour] - {None}), rank)
        for rank, hour in enumerate(ranked, 1)
    ]
    assert_rows(queries.regular_peak_hours(spark, folder), expected)
