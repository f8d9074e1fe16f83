"""k-means over station profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, sqrt, zip_with

from flowcast.session import checkpoint_dataframe


def cluster_profiles(profiles: DataFrame, k: int, n_init: int = 8) -> DataFrame:
    """Group stations into ``k`` clusters by ``profile``, or one per distinct profile if there are fewer.

    A single k-means run can converge to a poor local optimum, so ``n_init`` seeds are fitted in parallel. The model
    with the most non-empty clusters, then the lowest cost, is kept. Returns each station's ``cluster_code`` (the
    minimum station code in its cluster) and its ``distance`` from the centroid.
    """
    points = checkpoint_dataframe(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    if points.isEmpty():
        return points.select(
            "station_code",
            col("station_code").alias("cluster_code"),
            lit(0.0).alias("distance"),
        )

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(k=k, seed=seed, initSteps=5, maxIter=300, tol=1e-7).fit(points)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-n_nonempty, model.summary.trainingCost), model

    with ThreadPoolExecutor(n_init) as pool:
        _, best_model = min(pool.map(fit, range(n_init)), key=lambda result: result[0])
    return _summarize_clusters(best_model.transform(points))


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    clusters = assignments.groupBy("prediction").agg(
        F.min("station_code").alias("cluster_code"),
        vector_to_array(Summarizer.mean(col("features"))).alias("mean"),
    )
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k clusters.
    joined = assignments.join(broadcast(clusters), "prediction")
    return joined.select("station_code", "cluster_code", distance.alias("distance"))
