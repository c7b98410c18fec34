"""Predict a post's publication year from its photos and tags.

Each feature (a tag, the most frequent camera or the most frequent capture year) predicts the mean year of its
training posts, and is weighted higher the lower the variance of those years. The default year of a reset camera
clock has high variance, so it gets little weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    median,
    rint,
    transform,
    var_pop,
    xxhash64,
)

from shutterlake.functions.dates import utc_year
from shutterlake.functions.labels import distinct_subject_tags
from shutterlake.models.evaluation import held_out, report_holdout_metrics
from shutterlake.operators.ranking import most_frequent
from shutterlake.reports.facts import CAMERA_MODEL_COLUMN
from shutterlake.sources.folders import materialize
from shutterlake.sources.table import publish

# Prior added to each feature's sum of squared deviations (in years squared), so one observation never has zero variance.
PRIOR_SPREAD = 25.0


def build_examples(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return each post with its hashed features in ``cues``. Gallery features are present even without images."""
    image_counts = images.groupBy(
        "post_id", CAMERA_MODEL_COLUMN, utc_year("exif_date_time").alias("capture_year")
    ).count()
    galleries = image_counts.groupBy(col("post_id").alias("id")).agg(
        *(
            most_frequent(name, "count", among=isnotnull(name)).alias(name)
            for name in ("capture_year", CAMERA_MODEL_COLUMN)
        )
    )
    gallery_features = array(
        *(xxhash64(lit(name), name) for name in ("capture_year", CAMERA_MODEL_COLUMN))
    )
    tag_features = transform(
        distinct_subject_tags("tags"), lambda tag: xxhash64(lit("tag"), tag)
    )
    return posts.join(galleries, "id", "left").select(
        col("id").alias("post_id"),
        held_out("id"),
        utc_year("date_published").alias("actual_year"),
        concat(gallery_features, tag_features).alias("cues"),
    )


def fit(training: DataFrame) -> DataFrame:
    """Learn the mean ``year`` and ``weight`` of each feature. The row with a null ``cue`` holds the median year."""
    precision = count("*") / (count("*") * var_pop("actual_year") + PRIOR_SPREAD)
    by_feature = training.withColumn("cue", explode("cues")).groupBy("cue")
    feature_stats = by_feature.agg(
        avg("actual_year").alias("year"), (precision * precision).alias("weight")
    )
    # An exact median is cheap here: it keeps only one counter per distinct year.
    baseline = training.agg(median("actual_year").alias("year"))
    return feature_stats.unionByName(baseline, allowMissingColumns=True)


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each post's ``predicted_year`` and the median-year ``baseline`` prediction."""
    matched = examples.withColumn("cue", explode("cues")).join(model, "cue", "left")
    estimates = matched.groupBy("post_id", "held_out", "actual_year").agg(
        (F.sum(col("year") * col("weight")) / F.sum("weight")).alias("predicted_year")
    )
    estimates = estimates.withColumn(
        "baseline", model.filter(isnull("cue")).select("year").scalar()
    )
    return estimates.withColumn(
        "predicted_year", rint(coalesce("predicted_year", "baseline")).cast("int")
    )


def predict_post_year(posts: DataFrame, images: DataFrame, folder: str) -> DataFrame:
    """Fit and save the model, score every post with the saved model, and report the holdout error."""
    examples = materialize(build_examples(posts, images))
    model = publish(
        fit(examples.filter("NOT held_out AND actual_year IS NOT NULL")),
        f"{folder}/model",
    )
    predictions = publish(predict(model, examples), f"{folder}/predictions")
    errors = (
        avg(F.abs(col(name) - col("actual_year")))
        for name in ("predicted_year", "baseline")
    )
    report_holdout_metrics(
        predictions.dropna(subset="actual_year"), "mean_absolute_error", *errors, folder
    )
    return predictions.drop("baseline")
