"""Stage and deduplicate page visits, and join them to courses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.functions.columns import all_not_null
from coursetally.operators.dedup import first_per_key
from coursetally.operators.joins import null_safe_join


def stage_visits(raw_visits: DataFrame, hour_col: str = "visit_hour") -> DataFrame:
    """Cast `visit_time` to a timestamp and add its wall-clock hour."""
    visit_time = F.col("visit_time").cast("timestamp_ntz")
    hour = F.hour(visit_time).alias(hour_col)
    return raw_visits.select(
        "connection_id", "user_id", visit_time, hour, "device", "viewed_page"
    )


def deduplicate_by_connection(visits: DataFrame) -> DataFrame:
    """Keep the earliest received row per connection ID, breaking ties on the remaining columns."""
    sort_cols = ["received_at", "visit_time", "user_id", "device", "viewed_page"]
    visits_with_id = visits.filter(all_not_null("connection_id"))
    return first_per_key(
        visits_with_id,
        ["connection_id"],
        [F.asc_nulls_last(name) for name in sort_cols],
    )


def with_viewed_course(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join to the course catalog to replace `viewed_page` with `course_id`, dropping unmatched rows."""
    course_pages = catalog.select(
        "course_id", F.col("detail_page").alias("viewed_page")
    )
    return null_safe_join(
        df.filter(all_not_null("viewed_page")), course_pages, ["viewed_page"]
    ).drop("viewed_page")
