"""Cluster cities by climate, using k-means on each city's mean weather."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from skyledger.sources.scratch import materialize

FEATURES = {
    "avg_temp": "temperature_c",
    "avg_humidity": "humidity",
    "avg_precipitation": "precipitation_mm",
    "avg_wind": "wind_speed_kph",
}

_STARTS = 8
_MAX_ITERATIONS = 300
# In standard deviations. Smaller centroid shifts rarely change a city's cluster assignment.
_CONVERGENCE_TOLERANCE = 1e-3
# Accept a run if it has no empty clusters and its unexplained variance ratio is at most this.
_GOOD_SHARE = 0.55
# Treat smaller standard deviations as zero: means of equal values differ by floating-point noise.
_MIN_STDDEV = 1e-12


def build_climate_profiles(observations: DataFrame) -> DataFrame:
    """Average each feature per city, dropping cities with a missing feature."""
    means = (avg(measure).alias(name) for name, measure in FEATURES.items())
    return observations.groupBy("city_id").agg(*means).dropna()


def cluster_climates(observations: DataFrame, k: int = 5) -> DataFrame:
    """Return each city's profile and its k-means ``cluster``, fitted on standardized features."""
    profiles = materialize(build_climate_profiles(observations), "climates")
    moments = (array(avg(name), stddev_pop(name)) for name in FEATURES)
    city_count, *feature_stats = profiles.agg(count("*"), *moments).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if city_count and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))

    candidates = []
    for seed in range(_STARTS):
        # Add an init step on each restart to find distinct centroids when most cities are similar.
        kmeans = KMeans(
            k=k,
            seed=seed,
            initSteps=2 + seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        model = kmeans.setPredictionCol("cluster").fit(points)
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_ratio = model.summary.trainingCost / (
            city_count * len(scaled_features)
        )
        candidates.append((empty_clusters, unexplained_ratio, seed, model))
        if unexplained_ratio < _MIN_STDDEV or (
            not empty_clusters and unexplained_ratio <= _GOOD_SHARE
        ):
            break
    return min(candidates)[-1].transform(points).drop("features")
