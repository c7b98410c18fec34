"""Predict an image's file size with a ridge regression on log bytes per pixel.

Images with the same size class, file extension, ISO and camera have identical features. The model is therefore
fitted on these feature groups, weighted by image count, and applied once per group.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    lit,
    ln,
    log2,
    rint,
    sqrt,
    when,
)

from shutterlake.functions.text import parse_log2_ratio
from shutterlake.functions.urls import file_extension
from shutterlake.models.evaluation import held_out, report_holdout_metrics
from shutterlake.operators.joins import skew_safe_join
from shutterlake.reports.facts import CAMERA_MODEL_COLUMN
from shutterlake.sources.folders import materialize
from shutterlake.sources.table import publish

OVERSIZED_FACTOR = 4

FEATURE_COLUMNS = ["size_class", "ending", "exif_iso", CAMERA_MODEL_COLUMN]
SIZE_CLASSES_PER_DOUBLING = 2

# Feature hashing bounds the model size regardless of camera cardinality, so it can be solved exactly in one pass.
NUM_HASHED_FEATURES = 512

# Fallback when there is no training data; typical of a web-optimised JPEG.
DEFAULT_BYTES_PER_PIXEL = 0.25


def build_examples(images: DataFrame) -> DataFrame:
    """Return the feature columns and ``label`` of every image with a positive file size and dimensions."""
    pixels = col("width").cast("double") * col("height")
    return images.filter("file_size > 0 AND width > 0 AND height > 0").select(
        col("id").alias("image_id"),
        held_out("post_id"),
        "file_size",
        pixels.alias("pixels"),
        ln(col("file_size") / pixels).alias("label"),
        rint(log2(pixels) * SIZE_CLASSES_PER_DOUBLING).alias("size_class"),
        file_extension("url").alias("ending"),
        "exif_iso",
        CAMERA_MODEL_COLUMN,
    )


def aggregate_by_features(examples: DataFrame) -> DataFrame:
    """Return each feature group with its derived features, count of training ``images`` and their mean ``label``."""
    training_label = when(~col("held_out"), col("label"))
    feature_groups = examples.groupBy(FEATURE_COLUMNS).agg(
        count(training_label).alias("images"), avg(training_label).alias("label")
    )
    log_iso = parse_log2_ratio(col("exif_iso"))
    return feature_groups.withColumns(
        {
            "log_iso": when(log_iso.between(0, 32), log_iso),
            "sized_ending": concat_ws("@", "ending", col("size_class").cast("string")),
        }
    )


def fit(training: DataFrame) -> PipelineModel:
    features = [*FEATURE_COLUMNS, "log_iso", "sized_ending"]
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LinearRegression(weightCol="images", solver="normal", regParam=0.001)
    return Pipeline(stages=[hasher, regression]).fit(training)


def expected_file_size(
    images: DataFrame, folder: str, oversized_factor: float = OVERSIZED_FACTOR
) -> DataFrame:
    """Fit and save the model, and flag files larger than ``oversized_factor`` times their expected size."""
    examples = build_examples(images)
    feature_groups = materialize(aggregate_by_features(examples))
    training = feature_groups.filter("images > 0")
    mean_label = training.selectExpr("sum(label * images) / sum(images)").first()[0]
    if mean_label is None:
        group_predictions = feature_groups.withColumn(
            "prediction", ln(lit(DEFAULT_BYTES_PER_PIXEL))
        )
    else:
        model_path = f"{folder}/model/{uuid.uuid4().hex}"
        fit(training).save(model_path)
        group_predictions = PipelineModel.load(model_path).transform(feature_groups)

    expected_size = (exp("prediction") * col("pixels")).alias("expected_size")
    scored = skew_safe_join(
        examples,
        group_predictions.select(*FEATURE_COLUMNS, "prediction"),
        FEATURE_COLUMNS,
    )
    predictions = publish(
        scored.select("image_id", "held_out", "file_size", expected_size, "pixels"),
        f"{folder}/predictions",
    )
    actual_size = col("file_size")
    errors = ln(actual_size / col("expected_size")), ln(
        actual_size / col("pixels")
    ) - lit(mean_label)
    report_holdout_metrics(
        predictions, "rms_log_error", *map(_root_mean_square, errors), folder
    )
    return predictions.drop("pixels").withColumn(
        "oversized", actual_size > oversized_factor * col("expected_size")
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))
