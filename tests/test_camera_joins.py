"""Test that camera prediction shuffles images only to join rules that scale with the number of blogs."""

from __future__ import annotations

from shutterlake.models import camera
from shutterlake.sources.folders import materialize
from tests.support.tasks import recording_tasks


def test_global_rules_are_joined_without_shuffling_images(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    num_blogs, num_images = 5_000, 100_000
    posts = spark.range(num_blogs).selectExpr(
        "id", "'http://b' || id || '/1' AS url", "timestamp(NULL) AS date_published"
    )
    images = spark.range(num_images).selectExpr(
        "id",
        f"id % {num_blogs} AS post_id",
        "'camera' || id % 8 AS exif_camera_model",
        "'50' AS exif_focal_length",
        "900 AS width",
        "600 AS height",
        "timestamp(NULL) AS exif_date_time",
    )
    examples = materialize(camera.build_examples(posts, images))
    rules = materialize(camera.fit(examples))

    with recording_tasks(spark, tmp_path) as tasks:
        predictions = materialize(camera.predict(rules, examples))

    assert predictions.filter("predicted_model = actual_model").count() == num_images
    assert sum(task.rows_sent for task in tasks) < 3.5 * num_images
