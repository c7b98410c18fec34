"""Cluster images into shooting styles with k-means on the standardised logarithms of four exposure settings.

The settings have low cardinality, so clustering runs on their distinct combinations, weighted by image count.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, sqrt

from shutterlake.functions.text import parse_log2_ratio
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.sources.folders import materialize
from shutterlake.sources.table import publish

SETTING_COLUMNS = [
    "exif_focal_length",
    "exif_exposure_time",
    "exif_aperture_value",
    "exif_iso",
]
LOG_SETTING_COLUMNS = [name.replace("exif_", "log_") for name in SETTING_COLUMNS]
NUM_CLUSTERS = 6

# k-means can converge to a poor local optimum, so the best of these runs is kept. Random initialisation picks
# k distinct points, so it fills every cluster even when a few outliers would mislead k-means||.
INIT_MODES = ("k-means||", "k-means||", "random")
# A run has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 2**31 - 1


def shooting_style_clusters(
    images: DataFrame, folder: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the ``cluster`` of every image with four valid settings, and write each cluster's size and centroid."""
    combinations = (
        images.dropna(subset=SETTING_COLUMNS)
        .groupBy(SETTING_COLUMNS)
        .agg(count("*").alias("images"))
    )
    combinations = combinations.withColumns(
        {
            log_col: parse_log2_ratio(col(raw_col))
            for log_col, raw_col in zip(LOG_SETTING_COLUMNS, SETTING_COLUMNS)
        }
    )
    # Materialize before filtering, or predicate pushdown would move the parsing ahead of the aggregation.
    valid_combinations = materialize(combinations).filter(
        " AND ".join(
            f"abs({log_col}) < double('inf')" for log_col in LOG_SETTING_COLUMNS
        )
    )
    clustered = materialize(_assign_clusters(valid_combinations, k))

    geometric_means = [
        F.pow(2, _weighted_mean(col(log_col))).alias(log_col.removeprefix("log_"))
        for log_col in LOG_SETTING_COLUMNS
    ]
    publish(
        clustered.groupBy("cluster").agg(
            F.sum("images").alias("images"), *geometric_means
        ),
        f"{folder}/styles",
    )
    return images.join(clustered, SETTING_COLUMNS).select(
        col("id").alias("image_id"), "cluster"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("images")) / F.sum("images")


def _assign_clusters(combinations: DataFrame, k: int) -> DataFrame:
    # Different strings, such as 28/10 and 14/5, can parse to the same point.
    points = materialize(
        combinations.groupBy(LOG_SETTING_COLUMNS).agg(F.sum("images").alias("images"))
    )
    first_points = [
        list(point) for point in points.select(LOG_SETTING_COLUMNS).take(k + 1)
    ]
    if len(first_points) <= k:
        centroids = lit(first_points).cast("array<array<double>>")
        return combinations.withColumn(
            "cluster",
            array_position(centroids, array(*LOG_SETTING_COLUMNS)).cast("int") - 1,
        )

    features = _standardised_features(points)
    model = _fit_best_kmeans(points.withColumn("features", features), k)
    return model.transform(combinations.withColumn("features", features)).drop(
        "features"
    )


def _standardised_features(points: DataFrame) -> Column:
    """Return the log settings as a vector, each scaled to mean 0 and variance 1 over all images, or 0 if constant."""
    means = points.agg(
        *(_weighted_mean(col(log_col)) for log_col in LOG_SETTING_COLUMNS)
    ).first()
    centred = [col(log_col) - mean for log_col, mean in zip(LOG_SETTING_COLUMNS, means)]
    stddevs = points.agg(
        *(sqrt(_weighted_mean(deviation * deviation)) for deviation in centred)
    ).first()
    scaled = [
        deviation / stddev if stddev > 1e-9 else lit(0.0)
        for deviation, stddev in zip(centred, stddevs)
    ]
    return array_to_vector(array(*scaled))


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Return the model with the fewest empty clusters, breaking ties by lowest training cost."""

    def fit_kmeans(seed: int, init_mode: str) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            seed=seed,
            initMode=init_mode,
            weightCol="images",
            predictionCol="cluster",
        )
        return kmeans.setTol(TOLERANCE).setMaxIter(MAX_ITERATIONS).fit(points)

    models = run_concurrently(
        points.sparkSession,
        *(
            partial(fit_kmeans, seed, init_mode)
            for seed, init_mode in enumerate(INIT_MODES)
        ),
    )
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
