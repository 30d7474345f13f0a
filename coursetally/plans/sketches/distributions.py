"""Price quantiles and traffic heavy hitters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.operators.quantiles import exact_percentiles
from coursetally.plans.staging.sales import filter_completed

TRAFFIC_DIMENSIONS = {"user": "user_id", "page": "viewed_page"}


def compute_price_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the price paid, with one row per course and `pct`.

    A course has few distinct prices, so counting them costs no more than a sketch and is exact.
    """
    quantiles = exact_percentiles(
        filter_completed(orders, "course_id", "price"),
        "price",
        ["course_id"],
        percentiles,
    )
    return quantiles.select(
        "course_id",
        "pct",
        F.col("n").alias("n_prices"),
        F.col("price").alias("approx_price"),
    )


def find_heavy_hitters(
    visits: DataFrame,
    dimensions: Mapping[str, str] = TRAFFIC_DIMENSIONS,
    inverse_support: int = 200,
) -> DataFrame:
    """Find the values of each dimension that occur in at least 1 / `inverse_support` of all rows.

    A Misra-Gries summary finds candidates in one pass with no false negatives. A second pass
    counts only the candidates, so the long tail of users and pages is never shuffled.
    """
    dimension_names = F.array(*(F.lit(name) for name in dimensions))
    dimension = F.get(dimension_names, F.col("pos")).alias("dimension")
    frequent_items = visits.freqItems(
        list(dimensions.values()), support=1 / (inverse_support + 1)
    )
    # At most `inverse_support` + 1 rows per dimension, regardless of input size.
    candidates = frequent_items.select(
        F.posexplode(F.array(*frequent_items.columns))
    ).select(dimension, F.explode("col").alias("dimension_value"))
    return (
        visits.select(F.posexplode(F.array(*dimensions.values())))
        .select(dimension, F.col("col").alias("dimension_value"))
        .join(F.broadcast(candidates), ["dimension", "dimension_value"], "left_semi")
        .groupBy("dimension", "dimension_value")
        .agg(F.count("*").alias("approx_visits"))
        .filter(
            F.col("approx_visits") * inverse_support
            >= visits.agg(F.count("*")).scalar()
        )
    )
