"""Scale the shuffle partition count with the row count to keep task size bounded.

Spark starts from a fixed number of partitions and coalesces them by compressed size. Narrow rows
compress so well that one task can receive millions, then buffer them in every sort and aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Target number of rows per task for `repartition_by_size`.
TASK_ROWS_SETTING = "spark.coursetally.taskRows"
_DEFAULT_TASK_ROWS = 250_000


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], n_rows: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by `keys`, sized for `n_rows` rows. `in_ranges` selects range partitioning."""
    spark = df.sparkSession
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    if n_partitions <= 1:
        return df.repartition(*keys)
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return repartition(max(n_partitions, spark.sparkContext.defaultParallelism), *keys)
