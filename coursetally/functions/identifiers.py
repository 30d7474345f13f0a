"""String identifiers and labels. The result is null if any input is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursetally.functions.columns import ColumnOrName, as_column


def prefixed_id(prefix: str, value: ColumnOrName) -> Column:
    return F.concat(F.lit(prefix), as_column(value).cast("string"))


def order_label(order_id: ColumnOrName, course_id: ColumnOrName) -> Column:
    return F.concat(order_id, F.lit(" - "), course_id)
