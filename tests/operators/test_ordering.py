import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursetally.operators.dedup import first_per_key
from coursetally.operators.ordering import (
    with_global_row_number,
    with_rank,
    with_running_total,
)
from coursetally.operators.quantiles import exact_median, exact_percentiles
from tests.support import assert_rows, get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("spread_out")

RNG = random.Random(3)
ROWS = [
    (n, RNG.choice(["hot"] * 6 + [None] * 3 + ["a", "b"]), RNG.randrange(-20, 60))
    for n in range(400)
]
ROWS.append((400, "alone", 5))
SORTED_VALUES_BY_KEY = {
    key: sorted(value for _, row_key, value in ROWS if row_key == key)
    for _, key, _ in ROWS
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id int, key string, value int")


def test_global_row_numbers_are_sequential_across_partitions(rows):
    expected = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    numbered_df = with_global_row_number(rows, [F.desc("value"), "id"])
    assert collect_rows(numbered_df) == [(*row, n) for n, row in enumerate(expected, 1)]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_match_window_sum(rows, within):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy(within).orderBy("id"))
    )
    assert_rows(with_running_total(rows, "value", ["id"], "total", within), expected_df)


def test_ranks_match_window_rank(rows):
    expected_df = rows.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    assert_rows(with_rank(rows, "value", "rank", ["key"]), expected_df)


def test_medians_are_exact(rows):
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in SORTED_VALUES_BY_KEY.items()
    ]
    assert_rows(exact_median(rows, "value", ["key"]), expected)


def test_percentiles_are_exact(rows):
    percentiles = [0, 10, 50, 100]
    expected = [
        (
            key,
            pct,
            len(values),
            next(v for n, v in enumerate(values, 1) if 100 * n >= pct * len(values)),
        )
        for key, values in SORTED_VALUES_BY_KEY.items()
        for pct in percentiles
    ]
    assert_rows(exact_percentiles(rows, "value", ["key"], percentiles), expected)


def test_first_per_key_deduplicates_map_side_before_shuffle(rows):
    result_df = first_per_key(rows, ["key"], ["value", "id"])
    assert_rows(
        result_df.select("key", "value"),
        [(key, values[0]) for key, values in SORTED_VALUES_BY_KEY.items()],
    )
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)
