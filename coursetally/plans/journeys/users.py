"""Per-user summary of visits, actions and purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.functions.money import or_zero, sum_or_zero
from coursetally.functions.times import day_of
from coursetally.schemas import COMPLETED


def summarise_users(
    visits: DataFrame, actions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return visit, action and purchase metrics per user; counts and revenue default to 0, others to null.

    Each source is pre-aggregated by user and, where needed, day, device or course. This bounds the
    row count for hot keys such as shared accounts. A single aggregation then merges the sources.
    """
    visits, actions, orders = (
        df.filter(all_not_null("user_id")) for df in (visits, actions, orders)
    )
    visits_by_day = visits.groupBy("user_id", day_of("visit_time").alias("day")).agg(
        F.count("*").alias("on_day"),
        F.min("visit_time").alias("first"),
        F.max("visit_time").alias("last"),
    )
    visits_with_device = visits.filter(all_not_null("device"))
    visits_by_device = visits_with_device.groupBy("user_id", "device").agg(
        F.count("*").alias("on_device")
    )
    action_counts = actions.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == "login").alias("logins"),
        F.count_if(F.col("event_type") == "click_banner").alias("banner_clicks"),
    )
    is_sale = F.col("payment_status") == COMPLETED
    sale_cols = ("order_id", "course_id", "price", "sale_date")
    sales_by_course = (
        orders.withColumns({name: F.when(is_sale, F.col(name)) for name in sale_cols})
        .groupBy("user_id", "course_id")
        .agg(
            F.count("order_id").alias("sales"),
            F.sum("price").alias("paid"),
            F.max("sale_date").alias("sold"),
        )
    )

    device_sort_key = F.when(
        all_not_null("device"), F.struct(-F.col("on_device"), "device")
    )
    return (
        visits_by_day.unionByName(visits_by_device, allowMissingColumns=True)
        .unionByName(action_counts, allowMissingColumns=True)
        .unionByName(sales_by_course, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            or_zero(F.sum("on_day")).alias("n_visits"),
            F.count("day").alias("visit_days"),
            F.min("first").alias("first_visit"),
            F.max("last").alias("last_visit"),
            F.min(device_sort_key)["device"].alias("main_device"),
            or_zero(F.sum("logins")).alias("logins"),
            or_zero(F.sum("banner_clicks")).alias("banner_clicks"),
            or_zero(F.sum("sales")).alias("sales_count"),
            F.count("course_id").alias("courses_bought"),
            sum_or_zero("paid").alias("revenue"),
            F.max("sold").alias("last_sale_date"),
        )
    )
