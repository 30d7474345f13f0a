from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursetally.jobs.queries import approx_course_reach_rollup
from coursetally.plans.sketches import distributions, queries, sql
from coursetally.plans.staging.sales import filter_completed
from coursetally.schemas import PRICE_TYPE
from coursetally.sources.datasets import load
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_folder,
    run_sql,
    parametrize_sql_cases,
)

DISTINCT_COUNT_CASES = parametrize_sql_cases(
    (queries.approx_hourly_unique_users, sql.EXACT_MONTHLY_HOUR_AUDIENCE),
    (approx_course_reach_rollup, sql.EXACT_COURSE_REACH),
)


def assert_close_counts(estimates, statement, folder):
    """Assert that the last column is within 5% or two users of the SQL result and the rest match exactly."""
    exact = {row[:-1]: row[-1] for row in run_sql(statement, folder)[1]}
    approx = {row[:-1]: row[-1] for row in estimates.collect()}
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - n_users) <= max(2, 0.05 * n_users)
        for key, n_users in exact.items()
    )


def assert_quantiles_within_rank_error(quantiles, orders):
    prices = defaultdict(list)
    for row in filter_completed(orders, "course_id", "price").collect():
        prices[row.course_id].append(row.price)
    rows = quantiles.collect()
    assert sorted(row[:2] for row in rows) == [
        (c, pct) for c in sorted(prices) for pct in (10, 50, 90, 99)
    ]
    for course, pct, n, price in rows:
        assert n == len(prices[course]) and price in prices[course]
        assert 100 * sum(other < price for other in prices[course]) <= (pct + 1) * n
        assert 100 * sum(other <= price for other in prices[course]) >= (pct - 1) * n


@DISTINCT_COUNT_CASES
def test_approx_distinct_users_within_tolerance(spark, folder, query, statement):
    assert_close_counts(query(spark, folder), statement, folder)


@DISTINCT_COUNT_CASES
def test_approx_distinct_users_within_tolerance_at_high_cardinality(
    spark, query, statement
):
    folder = get_data_folder("sf0.1")
    assert_close_counts(query(spark, folder), statement, folder)


def test_price_quantiles_within_one_percent_rank_error(spark, folder):
    quantiles = queries.approx_price_quantiles(spark, folder)
    assert_quantiles_within_rank_error(quantiles, load(spark, folder, "course_orders"))


@pytest.mark.parametrize("least", ["0", "9999999999000", "9999999999999000"])
def test_quantiles_of_many_distinct_prices_preserve_precision(spark, least):
    price = F.lit(Decimal(least)) + (F.col("id") * 7919 % 20_000) * F.lit(
        Decimal("0.01")
    )
    orders = spark.range(0, 20_000, 1, 16).withColumns(
        {
            "course_id": F.lit("A"),
            "price": price.cast(PRICE_TYPE),
            "payment_status": F.lit("COMPLETED"),
        }
    )
    assert_quantiles_within_rank_error(
        distributions.compute_price_quantiles(orders), orders
    )


def test_heavy_hitters_match_exact_counts(spark, folder):
    assert_matches_sql(
        queries.approx_heavy_hitters(spark, folder), sql.HEAVY_HITTERS, folder
    )


def test_finds_heavy_hitter_at_threshold_in_long_tail(spark):
    row_id = F.col("id")
    frequent_user = F.when(row_id % 200 == 0, "heavy").when(row_id % 201 == 1, "almost")
    user = frequent_user.otherwise(row_id.cast("string"))
    visits = spark.range(0, 100_000, 1, 16).select(user.alias("user_id"))
    assert_rows(
        distributions.find_heavy_hitters(visits, {"user": "user_id"}),
        [("user", "heavy", 500)],
    )
