from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from coursetally.plans.traffic import audience, hours, queries, sql
from coursetally.schemas import VISITS_SCHEMA
from tests.examples import few_visits
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df_from_csv,
    collect_rows,
    parametrize_sql_cases,
)


@parametrize_sql_cases(
    (queries.hourly_traffic, sql.HOURLY_TRAFFIC),
    (queries.busiest_hours, sql.BUSIEST_HOURS),
    (queries.hourly_audience, sql.HOURLY_AUDIENCE),
    (queries.peak_hour_report, sql.PEAK_HOURS),
    (queries.hourly_by_device, sql.DEVICE_SPLIT),
    (queries.peak_and_trough_hours, sql.PEAK_AND_TROUGH_HOURS),
    (queries.weekday_hour_heatmap, sql.WEEKLY_HEATMAP),
    (queries.course_peak_hours, sql.COURSE_PEAK_HOURS),
    (queries.traffic_anomalies, sql.TRAFFIC_ANOMALIES),
    (queries.rolling_active_users, sql.ACTIVE_USERS),
    (queries.visitor_retention, sql.WEEKLY_RETENTION),
    (queries.peak_concurrent_users, sql.PEAK_CONCURRENCY),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_hourly_audience_counts_non_null_ids_and_distinct_users(spark):
    report = hours.rank_hours(
        hours.aggregate_hourly_audience(few_visits(spark)),
        "total_views",
        "connection_hour",
    )
    assert collect_rows(report) == [
        (8, 3, 2, 1),
        (0, 1, 1, 2),
        (9, 1, 1, 3),
        (19, 1, 1, 4),
    ]


def test_hours_without_visits_are_troughs(spark):
    troughs = [("trough", hour, 0) for hour in range(24) if hour not in (0, 8, 9, 19)]
    assert_rows(
        hours.find_peak_and_trough_hours(few_visits(spark)), [("peak", 8, 3), *troughs]
    )


def test_average_is_null_for_weekday_outside_date_range(spark):
    heatmap_8am = hours.build_weekly_heatmap(few_visits(spark)).filter("visit_hour = 8")
    averages = dict(heatmap_8am.select("weekday", "avg_visits").collect())
    assert averages == {1: None, 2: None, 3: None, 4: 2.0, 5: 1.0, 6: 0.0, 7: None}


def test_flags_traffic_drop_and_spike(spark):
    day = datetime(2026, 2, 2, 9)
    counts = [
        (day - timedelta(weeks=weeks_ago), n)
        for weeks_ago, n in enumerate([0, 8, 12, 500], 1)
    ]
    visits = spark.createDataFrame(
        [*counts, (day.replace(hour=20), 10)], "visit_time timestamp_ntz, n int"
    )
    visits = visits.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("n"))))
    flagged = hours.detect_traffic_anomalies(visits, day.date(), day.date()).filter(
        "flag <> 'normal'"
    )
    assert_rows(
        flagged, [(day, 0, 10.0, "drop"), (day.replace(hour=20), 10, 0.0, "spike")]
    )


@pytest.mark.parametrize(("clock", "days"), [("23:55:00", 1), ("23:55:00.000001", 2)])
def test_active_interval_spans_midnight_with_exclusive_end(spark, clock, days):
    visits = make_df_from_csv(spark, VISITS_SCHEMA, f"C1,U1,2026-01-01 {clock}")
    expected = [
        (date(2026, 1, 1), 1, datetime.fromisoformat(f"2026-01-01 {clock}")),
        (date(2026, 1, 2), 1, datetime(2026, 1, 2)),
    ]
    assert_rows(audience.compute_peak_concurrency(visits), expected[:days])
