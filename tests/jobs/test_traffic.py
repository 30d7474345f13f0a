from datetime import datetime

from coursetally.jobs import traffic
from coursetally.schemas import VISITS_SCHEMA
from coursetally.sources.periods import read_period_table
from tests.examples import few_visits
from tests.support import (
    assert_rows,
    list_partition_files,
    make_df_from_csv,
    get_rewritten_partitions,
    run_with_injected_failures,
)

LATE_VISITS = """
    C6,U2,2026-01-02 08:45:00,MOBILE,/a
    C7,U9,2026-01-02 08:50:00,MOBILE,/a
    C8,U9,2026-02-01 00:00:00,MOBILE,/a
    C9,U9,,MOBILE,/a
"""


def test_late_batch_recomputes_only_affected_days(spark, space):
    hourly_table = space.table("hourly")
    visitors_table = space.table("visitors")
    traffic.refresh_hourly_traffic(
        few_visits(spark), "first", hourly_table, visitors_table
    )
    files_before = list_partition_files(spark, hourly_table)
    late_visits = make_df_from_csv(spark, VISITS_SCHEMA, LATE_VISITS)
    run_with_injected_failures(
        lambda: traffic.refresh_hourly_traffic(
            late_visits, "second", hourly_table, visitors_table
        )
    )
    assert get_rewritten_partitions(
        files_before, list_partition_files(spark, hourly_table)
    ) == {"2026-01-02", "2026-02-01"}

    traffic.refresh_hourly_traffic(
        few_visits(spark), "first", hourly_table, visitors_table
    )
    expected = [
        (datetime(2026, 1, 1, 8), 2, 1),
        (datetime(2026, 1, 1, 9), 1, 1),
        (datetime(2026, 1, 1, 19), 1, 1),
        (datetime(2026, 1, 2, 8), 3, 2),
        (datetime(2026, 1, 3, 0), 1, 1),
        (datetime(2026, 2, 1, 0), 1, 1),
    ]
    assert_rows(read_period_table(spark, hourly_table), expected)


def test_hourly_refresh_handles_sentinel_timestamps(spark, space):
    visits = make_df_from_csv(
        spark, VISITS_SCHEMA, "C1,U1,0001-01-01 00:00:00 \n C2,U1,9999-12-31 23:59:59"
    )
    traffic.refresh_hourly_traffic(
        visits, "first", space.table("hourly"), space.table("visitors")
    )
    expected = [(datetime.min, 1, 1), (datetime(9999, 12, 31, 23), 1, 1)]
    assert_rows(read_period_table(spark, space.table("hourly")), expected)


def test_course_reach_deduplicates_viewers_across_batches(spark, space):
    catalog = spark.createDataFrame([("A", "/a")], ["course_id", "detail_page"])
    table = space.table("sketches")
    late_visits = make_df_from_csv(spark, VISITS_SCHEMA, LATE_VISITS)
    for batch_id, visits in [
        ("first", few_visits(spark)),
        ("second", late_visits),
        ("second", late_visits),
    ]:
        traffic.store_audience_sketches(visits, catalog, batch_id, table)
    expected = [("A", "2026-01", 5, 4), ("A", "2026-02", 1, 1), ("A", "all", 6, 4)]
    assert_rows(traffic.read_course_reach(spark, table), expected)
