"""Map payments from internal and external sources to the staging schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.identifiers import prefixed_id
from coursetally.schemas import COMPLETED, ORDERS_SCHEMA, PRICE_TYPE

SALE_FIELDS = [name for name in ORDERS_SCHEMA.names if name != "created_at"]


def with_year_and_month(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"sale_year": F.year("sale_date"), "sale_month": F.month("sale_date")}
    )


def stage_sales(raw_sales: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast the six payment fields and add the sale year and month. No rows are filtered out.

    `passthrough_cols` are kept as the leading output columns.
    """
    typed_cols = (
        F.col(name).cast(ORDERS_SCHEMA[name].dataType) for name in SALE_FIELDS
    )
    return with_year_and_month(raw_sales.select(*passthrough_cols, *typed_cols))


def filter_completed(sales: DataFrame, *required_cols: str) -> DataFrame:
    """Return completed payments with no nulls in `required_cols`.

    The status must be exactly COMPLETED; cancellations and refunds are not subtracted.
    """
    return sales.filter(
        (F.col("payment_status") == COMPLETED) & all_not_null(*required_cols)
    )


@dataclass(frozen=True)
class ExternalOrderMapping:
    """Column, status code and ID prefix mappings from an external order table to the payment schema."""

    order_id: str
    user_id: str
    course_id: str
    price: str
    payment_status: str
    sale_date: str
    statuses: Mapping[str, str]
    default_status: str = "PENDING"
    order_prefix: str = "ORD_"
    user_prefix: str = "USER_"


def stage_external_orders(
    orders: DataFrame, mapping: ExternalOrderMapping
) -> DataFrame:
    """Map external orders to the staging schema. Prices that cannot be cast to `PRICE_TYPE` become null."""
    source_status = F.col(mapping.payment_status)
    status_cases = (
        F.when(source_status == code, status)
        for code, status in mapping.statuses.items()
    )
    mapped = orders.select(
        prefixed_id(mapping.order_prefix, mapping.order_id).alias("order_id"),
        prefixed_id(mapping.user_prefix, mapping.user_id).alias("user_id"),
        F.col(mapping.course_id).alias("course_id"),
        F.col(mapping.price).try_cast(PRICE_TYPE).alias("price"),
        F.coalesce(*status_cases, F.lit(mapping.default_status)).alias(
            "payment_status"
        ),
        F.col(mapping.sale_date).alias("sale_date"),
    )
    return stage_sales(mapped)
