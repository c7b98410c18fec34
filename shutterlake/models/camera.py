"""Predict an image's camera model from its settings, aspect ratio and post metadata.

The model is a decision list (Yarowsky, 1994). Each value of a feature cross, such as (blog, year, aspect
ratio), has a rule that predicts its most frequent camera, and the matching rule with the highest confidence
is applied. The rule count grows with the number of blogs, so the model is a joined table, not a broadcast object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    rint,
    shiftleft,
    struct,
    try_divide,
    xxhash64,
)

from shutterlake.functions.dates import utc_date
from shutterlake.models.evaluation import held_out, report_holdout_metrics
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.ranking import most_frequent
from shutterlake.reports.facts import CAMERA_MODEL_COLUMN, blog_host, publication_year
from shutterlake.sources.folders import materialize
from shutterlake.sources.table import publish

FEATURE_CROSSES = {
    "optics": ("focal_length", "aspect"),
    "blog_lens": ("blog", "focal_length"),
    "blog_period": ("blog", "year", "aspect"),
    "outing": ("blog", "capture_day"),
}
# The low bits of a hashed feature identify its feature cross, so each join needs only that cross's rules.
FEATURE_KIND_BITS = (len(FEATURE_CROSSES) - 1).bit_length()


def build_examples(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per image, with a hashed column for each feature cross."""
    aspect_ratio = try_divide(greatest("width", "height"), least("width", "height"))
    image_features = images.select(
        col("id").alias("image_id"),
        "post_id",
        held_out("post_id"),
        col(CAMERA_MODEL_COLUMN).alias("actual_model"),
        col("exif_focal_length").alias("focal_length"),
        rint(aspect_ratio * 10).alias("aspect"),
        utc_date("exif_date_time").alias("capture_day"),
    )
    hashed_features = [
        (
            shiftleft(xxhash64(*FEATURE_CROSSES[feature]), FEATURE_KIND_BITS) + kind
        ).alias(feature)
        for kind, feature in enumerate(FEATURE_CROSSES)
    ]
    post_features = posts.select(
        col("id").alias("post_id"), blog_host(), publication_year()
    )
    return skew_safe_join(image_features, post_features, ["post_id"]).select(
        "image_id", "post_id", "held_out", "actual_model", *hashed_features
    )


def fit(training: DataFrame) -> DataFrame:
    """Learn rules with columns ``cue`` (the hashed feature), ``camera`` and ``confidence``.

    The rule with a null ``cue`` holds the most frequent camera overall. Each post counts once per feature and
    camera, so that a single large gallery does not inflate the confidence.
    """
    exploded = training.withColumn("cue", explode(array(*FEATURE_CROSSES)))
    votes = exploded.groupBy("cue", "actual_model").agg(
        count_distinct("post_id").alias("votes")
    )
    top_camera = most_frequent("actual_model", "votes").alias("camera")
    rules = votes.groupBy("cue").agg(
        top_camera, (F.max("votes") / (F.sum("votes") + 1)).alias("confidence")
    )
    default_rule = (
        training.groupBy("actual_model").agg(count("*").alias("votes")).agg(top_camera)
    )
    return rules.unionByName(default_rule, allowMissingColumns=True)


def predict(rules: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each image's ``predicted_model`` and the majority-class ``baseline`` prediction."""
    rule_lookup = rules.select("cue", struct("confidence", "camera"))
    examples = examples.withColumn("best", lit(None))
    for kind, feature in reversed(list(enumerate(FEATURE_CROSSES))):
        feature_rules = rule_lookup.filter(
            pmod("cue", 1 << FEATURE_KIND_BITS) == kind
        ).toDF(feature, "answer")
        # Blog-independent rules are few. Once Spark knows their size, it broadcasts them and avoids shuffling the images.
        feature_rules = (
            feature_rules.hint("merge")
            if "blog" in FEATURE_CROSSES[feature]
            else materialize(feature_rules)
        )
        examples = (
            examples.join(feature_rules, feature, "left")
            .withColumn("best", greatest("best", "answer"))
            .drop(feature, "answer")
        )
    examples = examples.withColumn(
        "baseline", rules.filter(isnull("cue")).select("camera").scalar()
    )
    prediction = coalesce("best.camera", "baseline")
    return examples.select(
        "image_id",
        "held_out",
        "actual_model",
        prediction.alias("predicted_model"),
        "baseline",
    )


def predict_camera_model(posts: DataFrame, images: DataFrame, folder: str) -> DataFrame:
    """Fit and save the rules, score every image with the saved rules, and report the holdout accuracy."""
    examples = build_examples(posts, images)
    rules = publish(
        fit(examples.filter("NOT held_out AND actual_model IS NOT NULL")),
        f"{folder}/model",
    )
    predictions = publish(predict(rules, examples), f"{folder}/predictions")
    accuracies = (
        avg((col(name) == col("actual_model")).cast("int"))
        for name in ("predicted_model", "baseline")
    )
    report_holdout_metrics(
        predictions.dropna(subset="actual_model"), "accuracy", *accuracies, folder
    )
    return predictions.drop("baseline")
