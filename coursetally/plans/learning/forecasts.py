"""Forecasts of month-end revenue and of hourly traffic."""

import calendar
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.functions.money import or_zero, safe_divide, sum_or_zero
from coursetally.functions.times import (
    HOUR,
    month_index,
    month_start,
    time_bucket,
    timestamp_ntz_literal,
)
from coursetally.operators.evaluation import truncate_lineage
from coursetally.plans.staging.sales import filter_completed
from coursetally.plans.traffic.hours import HOURS_PER_DAY, HOURS_PER_WEEK

_RUN_RATE_COLUMNS = ["pace_so_far", "pace_recently", "pace_last_year"]


def _build_monthly_run_rates(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each course's run rates for every month since its first sale, as of day `as_of.day`.

    The `pace_*` columns hold revenue per day. The target, `pace_after`, covers the rest of the month.
    """
    mtd_price = F.when(F.day("sale_date") <= as_of.day, F.col("price"))
    monthly_sales = (
        filter_completed(orders, "course_id")
        .filter(F.col("sale_date") <= as_of)
        .groupBy("course_id", month_start("sale_date").alias("month"))
        .agg(
            sum_or_zero(mtd_price).alias("mtd_revenue"),
            sum_or_zero("price").alias("revenue"),
        )
    )
    course_window = Window.partitionBy("course_id").orderBy("month")
    next_sale_month = F.coalesce(
        F.lead("month").over(course_window), F.add_months(F.lit(as_of), 1)
    )
    is_gap = F.col("months_on") > 0
    filled_months = (
        monthly_sales.withColumn(
            "span", month_index(next_sale_month) - month_index("month")
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .withColumn("month", F.add_months("month", "months_on"))
        .withColumns(
            {
                name: F.when(is_gap, 0).otherwise(F.col(name))
                for name in ("mtd_revenue", "revenue")
            }
        )
        .withColumn("days", F.day(F.last_day("month")))
    )
    mtd_rate = safe_divide("mtd_revenue", F.lit(as_of.day))

    def trailing_run_rate(n_months: int) -> Column:
        window = course_window.rowsBetween(-n_months, -1)
        return F.coalesce(
            safe_divide(F.sum("revenue").over(window), F.sum("days").over(window)),
            mtd_rate,
        )

    days_left = F.greatest(F.col("days") - as_of.day, F.lit(0))
    return filled_months.select(
        "course_id",
        "month",
        "mtd_revenue",
        mtd_rate.alias("pace_so_far"),
        trailing_run_rate(2).alias("pace_recently"),
        trailing_run_rate(12).alias("pace_last_year"),
        safe_divide(F.col("revenue") - F.col("mtd_revenue"), days_left).alias(
            "pace_after"
        ),
    )


def _fit_run_rate_weights(history: DataFrame) -> list[float]:
    """Fit run-rate weights on past months, or use only the month-to-date rate if there are none.

    Uses weighted least squares: Spark aggregates the normal equations, so only 12 values are collected.
    """
    # Revenue variance grows with course size; without weighting, the best seller would dominate the fit.
    scale = sum(F.abs(rate) for rate in _RUN_RATE_COLUMNS)
    examples = history.filter(F.col("pace_after").isNotNull() & (scale > 0))
    weighted = examples.withColumn(
        "weight", 1 / (scale + examples.agg(F.avg(scale)).scalar())
    )
    normal_equations = (
        F.array(
            *(
                F.sum(F.col("weight") * F.col(rate) * F.col(term))
                for term in (*_RUN_RATE_COLUMNS, "pace_after")
            )
        )
        for rate in _RUN_RATE_COLUMNS
    )
    augmented_matrix = np.array(weighted.agg(*normal_equations).first(), dtype=float)
    if np.isnan(augmented_matrix).any():
        return [1.0, 0.0, 0.0]
    return np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-9
    )[0].tolist()


def forecast_month_end_revenue(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each course's month-to-date and forecast month-end revenue for the month of `as_of`.

    The remaining days are forecast from a weighted sum of the course's month-to-date, trailing
    2-month and trailing 12-month run rates. The weights are fitted on all courses' earlier months.
    """
    monthly_rates = truncate_lineage(_build_monthly_run_rates(orders, as_of))
    current_month = as_of.replace(day=1)
    weights = _fit_run_rate_weights(
        monthly_rates.filter(F.col("month") < current_month)
    )
    run_rate = sum(
        F.col(name) * weight
        for name, weight in zip(_RUN_RATE_COLUMNS, weights, strict=True)
    )
    days_left = calendar.monthrange(as_of.year, as_of.month)[1] - as_of.day
    forecast = F.col("mtd_revenue") + F.greatest(run_rate, F.lit(0.0)) * days_left
    return monthly_rates.filter(F.col("month") == current_month).select(
        "course_id", "mtd_revenue", forecast.alias("forecast_revenue")
    )


def _with_fitted_values(series: DataFrame, observed: Column) -> DataFrame:
    """Add `fitted`: a linear weekly trend multiplied by an hour-of-week seasonal factor.

    Hours where `observed` is null get a prediction but are excluded from the fit.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.pmod("day", 7))
    hour_window = Window.partitionBy(F.pmod("slot", HOURS_PER_WEEK))
    linear_trend = F.regr_intercept("relative", "week").over(global_window) + F.col(
        "week"
    ) * F.regr_slope("relative", "week").over(global_window)
    trend_when_observed = F.when(F.col("observed").isNotNull(), F.col("trend"))
    seasonal = safe_divide(
        F.sum("observed").over(hour_window),
        F.sum(trend_when_observed).over(hour_window),
    )
    return (
        series.withColumn("observed", observed)
        .withColumn(
            "relative", safe_divide("observed", F.avg("observed").over(weekday_window))
        )
        .withColumn(
            "trend", F.greatest(F.coalesce(linear_trend, F.lit(1.0)), F.lit(0.0))
        )
        .withColumn("fitted", F.col("trend") * or_zero(seasonal))
    )


def _build_active_week_series(visits: DataFrame, start: date, weeks: int) -> DataFrame:
    """Return zero-filled hourly `total_visits` for active weeks before `start` and the next `weeks`.

    `slot`, `day` and `week` are offsets from `start`. The week just before it is always included.
    """
    hour_offset = time_bucket("visit_time", HOUR) - time_bucket(
        timestamp_ntz_literal(start), HOUR
    )
    counts = (
        visits.filter(F.col("visit_time") < timestamp_ntz_literal(start))
        .groupBy(hour_offset.alias("slot"))
        .count()
    )
    week_spine = visits.sparkSession.range(-1, weeks, 1, 1).select(
        F.col("id") * HOURS_PER_WEEK, F.lit(None)
    )
    count_entries = F.collect_list(
        F.when(F.col("count") > 0, F.struct("slot", "count"))
    )
    first_slot = F.col("week") * HOURS_PER_WEEK
    return (
        counts.union(week_spine)
        .groupBy(F.floor(F.col("slot") / HOURS_PER_WEEK).alias("week"))
        .agg(F.map_from_entries(count_entries).alias("counts"))
        .withColumn(
            "slot", F.explode(F.sequence(first_slot, first_slot + HOURS_PER_WEEK - 1))
        )
        .select(
            "week",
            F.floor(F.col("slot") / HOURS_PER_DAY).alias("day"),
            "slot",
            (timestamp_ntz_literal(start) + F.lit(HOUR) * F.col("slot")).alias(
                "hour_start"
            ),
            or_zero(F.col("counts")[F.col("slot")]).alias("total_visits"),
        )
    )


def forecast_hourly_traffic(
    visits: DataFrame, start: date, weeks: int = 4
) -> DataFrame:
    """Forecast hourly visits for `weeks` weeks from `start`, with the prior week's counts as a baseline.

    The model is fitted twice, the second time without the outlier days from the first fit, so that
    a campaign or an outage does not distort the weekly seasonality. Visits are pre-aggregated by
    hour, so the date range bounds the number of training rows regardless of the size of the log.
    """
    visit_count = F.col("total_visits")
    day = F.col("day")
    series = _build_active_week_series(visits, start, weeks)
    series = series.withColumn("history", F.when(F.col("week") < 0, visit_count))

    actual, expected = (
        F.sum(name).over(Window.partitionBy(day)) for name in ("history", "fitted")
    )
    is_outlier = F.abs(actual - expected) > F.greatest(
        expected / 2, 4 * F.sqrt(expected + 1)
    )
    refitted = _with_fitted_values(
        _with_fitted_values(series, F.col("history")),
        F.when(~is_outlier, F.col("history")),
    )

    hour_window = Window.partitionBy(F.pmod("slot", HOURS_PER_WEEK))
    last_week_visits = F.max(F.when(F.col("week") == -1, visit_count)).over(hour_window)
    return (
        refitted.withColumn("baseline_visits", last_week_visits)
        .filter(F.col("week") >= 0)
        .select(
            "hour_start", "baseline_visits", F.col("fitted").alias("forecast_visits")
        )
    )
