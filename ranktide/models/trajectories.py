"""Clustering of rank histories into patterns such as consistently high, rising and declining."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from ranktide.analytics.histories import VIDEO_HISTORY_KEY, partition_video_histories
from ranktide.models.features import with_feature_vector
from ranktide.models.holdout import SEED
from ranktide.storage import checkpoint_to_parquet

TRAJECTORY_FEATURES = ("level", "spread", "trend")
MAX_STARTS = 10
# A standard deviation this small is floating-point noise, which standardising must not amplify.
EPSILON = 1e-12


def build_trajectory_features(videos: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute the mean, standard deviation and daily slope of log rank per video and search."""
    return (
        partition_video_histories(videos)
        .groupBy(*VIDEO_HISTORY_KEY)
        .agg(
            count("*").alias("n_days"),
            expr("avg(ln(rank)) AS level"),
            expr("stddev_pop(ln(rank)) AS spread"),
            expr("regr_slope(ln(rank), unix_date(date_extract)) AS trend"),
        )
        .filter(col("n_days") >= min_days)
        .drop("n_days")
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    moments = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in TRAJECTORY_FEATURES)
    ).first()
    z_scores = {
        f"z_{name}": (col(name) - mean) / stddev if stddev > EPSILON else lit(0.0)
        for name, (mean, stddev) in zip(TRAJECTORY_FEATURES, moments)
    }
    return with_feature_vector(features.withColumns(z_scores), tuple(z_scores))


def cluster_trajectories(videos: DataFrame, k: int = 5, min_days: int = 7) -> DataFrame:
    """Return trajectory features with their k-means ``cluster``, numbered best to worst by rank."""
    features = checkpoint_to_parquet(build_trajectory_features(videos, min_days))
    k = features.select(*TRAJECTORY_FEATURES).distinct().limit(k).count()
    if k < 2:
        return features.withColumn("cluster", lit(0))

    points = _standardise_features(features)
    k_means = KMeans(k=k, solver="row", maxIter=200, tol=2e-3)
    # Many duplicate points can leave a cluster empty; retry with a new seed and more init steps.
    for attempt in range(MAX_STARTS):
        k_means.setSeed(SEED + attempt).setInitSteps(2 + k * attempt)
        clustered = k_means.fit(points).transform(points)
        mean_levels = dict(clustered.groupBy("prediction").avg("level").collect())
        if len(mean_levels) == k:
            break
    else:
        raise ArithmeticError(f"k-means filled only {len(mean_levels)} of {k} clusters")
    cluster_id = (
        array_position(lit(sorted(mean_levels, key=mean_levels.get)), col("prediction"))
        - 1
    )
    return clustered.select(*features.columns, cluster_id.cast("int").alias("cluster"))
