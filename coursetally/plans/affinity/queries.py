"""Affinity queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetally.plans.affinity import courses
from coursetally.sources.datasets import load


def courses_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased course pairs and their lift."""
    return courses.find_co_purchased_courses(load(spark, data_dir, "course_orders"))


def course_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster courses with high buyer overlap into candidate bundles."""
    return courses.find_bundles(load(spark, data_dir, "course_orders"))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find course pairs with high viewer overlap across the whole catalog."""
    visits = load(spark, data_dir, "user_connections")
    pairs = courses.find_similar_audiences(
        visits, load(spark, data_dir, "course_catalog")
    )
    return pairs.withColumnRenamed("similarity", "approx_similarity")
