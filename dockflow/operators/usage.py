"""Group stations by how full they are over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import classify
from dockflow.session import saved

GROUPS = 4
STARTS = 8
SETTLED = 1e-9  # a station that changes its group moves a centre by more


def daily_profiles(dedup: DataFrame) -> DataFrame:
    """Each open station's mean percent full in the 24 hours of the day; hours without readings take its overall mean."""
    readings = dedup.where(classify.is_active(F.col("status")) & F.col("pct_full").isNotNull())
    hours = readings.groupBy("station_id", F.hour("ts").alias("hour")).agg(F.sum("pct_full").alias("total"), F.count("*").alias("n"))
    stations = hours.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", F.col("total") / F.col("n")))).alias("means"),  # 24 at most
        (F.sum("total") / F.sum("n")).alias("mean"))
    means = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.coalesce(F.try_element_at("means", hour), F.col("mean")))
    return stations.select("station_id", means.alias("profile"))


def usage_groups(dedup: DataFrame, k: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """Put stations into ``k`` groups of similar daily profiles, by k-means: station_id, group_no, profile.

    Of ``starts`` attempts from different first centres, the one with the least squared distances counts.
    With no more than ``k`` different profiles, each is a group of its own.
    """
    profiles = saved(daily_profiles(dedup), "daily-profiles")
    different = profiles.select("profile").distinct()
    if different.limit(k + 1).count() <= k:
        numbered = different.withColumn("group_no", F.row_number().over(Window.orderBy("profile")) - 1)
        return profiles.join(F.broadcast(numbered), "profile").select("station_id", "group_no", "profile")
    points = profiles.withColumn("point", array_to_vector("profile")).cache()
    best = None
    for seed in range(10 * starts):
        if seed >= starts and best:
            break
        model = KMeans(k=k, seed=seed, maxIter=1000, tol=SETTLED, featuresCol="point", predictionCol="group_no").fit(points)
        sizes, cost = model.summary.clusterSizes, model.summary.trainingCost
        if len(sizes) == k and min(sizes) > 0 and (best is None or cost < best[0]):
            best = cost, model
    if best is None:
        raise RuntimeError(f"no attempt filled all {k} groups")
    grouped = best[1].transform(points).select("station_id", "group_no", "profile")
    result = saved(grouped, "usage-groups")
    points.unpersist()
    return result
