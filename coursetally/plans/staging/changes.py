"""Change data capture (CDC) from the source database: inserts, updates and deletes by `change_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.operators.dedup import first_per_key
from coursetally.operators.joins import null_safe_join
from coursetally.operators.sequences import collapse_state_runs
from coursetally.plans.staging.sales import SALE_FIELDS
from coursetally.schemas import ORDERS_SCHEMA


def is_delete() -> Column:
    return F.col("change_kind") == "DELETE"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order. Each is a full row image that supersedes earlier changes."""
    return first_per_key(
        changes.filter(all_not_null("order_id")), ["order_id"], [F.desc("change_id")]
    )


def changes_to_orders(latest_changes: DataFrame) -> DataFrame:
    """Convert the latest inserts and updates to payment rows, using `changed_at` as `created_at`."""
    return latest_changes.filter(~is_delete()).select(
        *SALE_FIELDS, F.col("changed_at").alias("created_at")
    )


def get_affected_rows(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the payment rows removed or added by applying `latest_changes`."""
    existing_rows = null_safe_join(
        orders, latest_changes.select("order_id"), ["order_id"], "left_semi"
    )
    return existing_rows.select(ORDERS_SCHEMA.names).unionByName(
        changes_to_orders(latest_changes)
    )


def apply_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `orders`, replacing or removing all rows of each changed order."""
    unchanged = null_safe_join(
        orders, latest_changes.select("order_id"), ["order_id"], "left_anti"
    )
    return unchanged.select(ORDERS_SCHEMA.names).unionByName(
        changes_to_orders(latest_changes)
    )


def build_status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's payment status, recording deletes as DELETED."""
    state = (
        F.when(is_delete(), "DELETED").otherwise(F.col("payment_status")).alias("state")
    )
    states = changes.filter(all_not_null("order_id")).select(
        "order_id", "change_id", state, "changed_at"
    )
    return collapse_state_runs(
        states, "order_id", "change_id", "state", "changed_at"
    ).select(
        "order_id",
        F.col("run_no").cast("int").alias("version_no"),
        "state",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_length").alias("n_changes"),
    )
