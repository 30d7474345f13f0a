"""Reconciliation of stored results against their source data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.columns import all_of, all_not_null
from coursetally.plans.sales.mart import DAILY_MEASURES, MART_KEY, MART_MEASURES


def find_mart_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the days and courses where the stored and rebuilt marts differ, with both daily revenues.

    The `finding` is `missing` or `surplus` if only one side has the row, `wrong_day` if the daily
    measures differ, and `wrong_total` if only the month-to-date totals do. For duplicate stored
    keys, the closest match to the rebuilt row is compared and the others are `surplus`.
    """
    actual = F.col("stored")
    expected = F.col("rebuilt")

    def fields_match(names: list[str]):
        return all_of(actual[name].eqNullSafe(expected[name]) for name in names)

    key_cols = [
        F.coalesce(actual[name], expected[name]).alias(name) for name in MART_KEY
    ]
    match_window = Window.partitionBy(*MART_KEY).orderBy(
        ~fields_match(MART_MEASURES), ~fields_match(DAILY_MEASURES), actual
    )
    finding = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull() | (F.row_number().over(match_window) > 1), "surplus")
        .when(~fields_match(DAILY_MEASURES), "wrong_day")
        .when(~fields_match(MART_MEASURES), "wrong_total")
    )
    row_struct = F.struct(*MART_KEY, *MART_MEASURES)
    return (
        stored.select(row_struct.alias("stored"))
        .join(
            rebuilt.select(row_struct.alias("rebuilt")), fields_match(MART_KEY), "full"
        )
        .select(*key_cols, actual, expected)
        .select(
            *MART_KEY,
            finding.alias("finding"),
            actual["daily_revenue"].alias("stored_revenue"),
            expected["daily_revenue"].alias("source_revenue"),
        )
        .filter(all_not_null("finding"))
    )
