"""Model training jobs. Each writes its model and its holdout score, alongside a baseline, to ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shutterlake.models import camera, file_size, post_year, styles, tagging
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.folders import resolve_output_folder


def predict_camera_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the camera model for every image, including those with no camera in their metadata."""
    dataset = Dataset(spark, data_dir)
    return camera.predict_camera_model(
        dataset.posts, dataset.images, resolve_output_folder(spark, output)
    )


def predict_post_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the publication year of every post, so it can be imputed for undated posts."""
    dataset = Dataset(spark, data_dir)
    return post_year.predict_post_year(
        dataset.posts, dataset.images, resolve_output_folder(spark, output)
    )


def suggest_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest three tags for every post that has a title."""
    return tagging.suggest_tags(
        Dataset(spark, data_dir).posts, resolve_output_folder(spark, output)
    )


def expected_file_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each image's file size in bytes and flag candidates for recompression."""
    return file_size.expected_file_size(
        Dataset(spark, data_dir).images, resolve_output_folder(spark, output)
    )


def shooting_style_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster photos into six shooting styles, and write each cluster's size and typical settings."""
    return styles.shooting_style_clusters(
        Dataset(spark, data_dir).images, resolve_output_folder(spark, output)
    )
