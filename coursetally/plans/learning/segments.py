"""User segmentation by time-of-day activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursetally.operators.evaluation import truncate_lineage
from coursetally.plans.traffic.audience import filter_signed_in
from coursetally.plans.traffic.hours import earliest_hour_with, hour_profile


def segment_by_time_of_day(
    visits: DataFrame, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return each user's peak hour and `segment`, using k-means on their share of visits per hour.

    Segments are numbered from 0 in ascending order of their centroid's peak hour.
    """
    users = truncate_lineage(
        filter_signed_in(visits)
        .groupBy("user_id", F.hour("visit_time").alias("hour"))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_visits"),
            hour_profile(F.col("hour"), F.col("count")).alias("profile"),
        )
    )
    hourly_shares = F.transform("profile", lambda count: count / F.col("n_visits"))
    profiles = users.select(
        "user_id",
        "n_visits",
        earliest_hour_with("profile", F.array_max("profile")).alias("top_hour"),
        array_to_vector(hourly_shares).alias("features"),
    )
    if users.isEmpty():
        return profiles.drop("features").withColumn("segment", F.lit(0))

    model = KMeans(k=n_segments, seed=seed, maxIter=40, tol=1e-3).fit(profiles)
    peaks = [
        (int(centroid.argmax()), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit([sorted(peaks).index(peak) for peak in peaks])
    labelled = model.transform(profiles).withColumn(
        "segment", F.get(segment_ids, "prediction")
    )
    return labelled.drop("features", "prediction")
