"""User segments: users grouped by how their active time splits across apps.

Each user becomes a vector of shares of their active time. Every app counts: a hash of its name
picks the place in the vector to which its share is added, so no list of apps is needed and the
vector's length does not grow with their number. Spark ML's k-means groups the vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 128


def usage_shares(usage: DataFrame, places: int = PLACES) -> DataFrame:
    """Per user: total ``active_time``, the largest share of one app, and ``features``.

    A user without any active time has a vector of zeros.
    """
    per_app = (usage.where(F.col("user_id").isNotNull()).groupBy("user_id", "package")
               .agg(F.coalesce(F.sum("active_time"), F.lit(0)).alias("t")))
    place = F.pmod(F.xxhash64("package"), F.lit(places)).cast("int")
    per_place = per_app.groupBy("user_id", place.alias("place")).agg(
        F.sum("t").alias("t"), F.max("t").alias("most"))
    users = per_place.groupBy("user_id").agg(
        F.sum("t").alias("active_time"), F.max("most").alias("most"),
        F.map_from_entries(F.collect_list(F.struct("place", "t"))).alias("times"))
    total = F.greatest(F.col("active_time"), F.lit(1))
    shares = F.transform(F.sequence(F.lit(0), F.lit(places - 1)), lambda i: F.coalesce(
        F.try_element_at("times", i) / total, F.lit(0.0)))
    return users.select("user_id", "active_time", (F.col("most") / total).alias("top_share"),
                        array_to_vector(shares).alias("features"))


def user_app_profile_clusters(usage: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``user_id, segment, active_time, top_share`` for every user with a usage row.

    ``segment`` is the k-means cluster of the user's share vector; ``top_share`` is the largest
    share of one app, a quick read of how concentrated the user's use is.
    """
    vectors = usage_shares(usage)
    # k-means passes over the vectors once per iteration; keep them instead of rebuilding
    # them from the reports each time.
    vectors.persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features",
                       predictionCol="segment").fit(vectors)
    finally:
        vectors.unpersist()
    return model.transform(vectors).select(
        "user_id", F.col("segment").cast("int"), F.col("active_time").cast("bigint"), "top_share")
