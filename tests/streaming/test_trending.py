from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursetally.functions.times import HOUR
from coursetally.operators.sizing import TASK_ROWS_SETTING
from coursetally.streaming import queries, sql, traffic
from tests.support import assert_matches_sql

MIDNIGHT = "TIMESTAMP_NTZ '2026-01-31 00:00:00'"


@pytest.mark.parametrize(("n_steps", "n_pages"), [(200, 20), (200, 80), (1, 8000)])
def test_partition_size_stays_bounded_as_input_grows(
    spark, configure, n_steps, n_pages
):
    configure({TASK_ROWS_SETTING: "2000"})
    step_counts_df = spark.range(n_steps * n_pages).selectExpr(
        f"{MIDNIGHT} + id % {n_steps} * INTERVAL 15 MINUTES AS step_start",
        f"string(id div {n_steps}) AS viewed_page",
        "1L AS n_views",
    )
    window_counts_df = traffic._aggregate_window_views(
        step_counts_df, HOUR, traffic.QUARTER_HOUR
    )
    rows = window_counts_df.select(
        "n_views", F.spark_partition_id().alias("task")
    ).collect()
    assert len(rows) == (n_steps + 3) * n_pages
    assert sum(row.n_views for row in rows) == 4 * n_steps * n_pages
    assert max(Counter(row.task for row in rows).values()) < 5000


def test_ranks_windows_split_across_partitions_and_batches(
    spark, configure, spread_out, tmp_path
):
    configure({TASK_ROWS_SETTING: "500"})
    visits_df = spark.range(0, 6000, 1, 2).selectExpr(
        f"{MIDNIGHT} + id * INTERVAL 40 SECONDS AS visit_time",
        "string(pmod(hash(id), 12)) AS viewed_page",
    )
    visits_df.write.parquet(str(tmp_path / "user_connections.parquet"))
    trending_df = queries.stream_trending_pages(spark, str(tmp_path), batch_size=1)
    assert_matches_sql(trending_df, sql.TRENDING_PAGES, str(tmp_path))
