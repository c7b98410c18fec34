"""Tests that task input size stays bounded in the EXIF completeness report."""

from __future__ import annotations

from shutterlake import session
from shutterlake.reports.photos import exif_completeness
from shutterlake.sources.schemas import IMAGE_VALUES, IMAGES
from tests.support.compare import collect_sorted_tuples
from tests.support.tasks import recording_tasks


def test_rows_per_task_stay_bounded_for_large_input(
    spark, settings, monkeypatch, tmp_path
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(session, "BYTES_PER_TASK", 10_000, raising=False)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    posts = spark.range(2_000).selectExpr(
        "id", "timestamp_seconds(id) AS date_published"
    )
    file_sizes = spark.range(20_000).selectExpr(
        "id", "id % 2000 AS post_id", "id AS file_size"
    )
    images = session.empty_dataframe(spark, IMAGES).unionByName(
        file_sizes, allowMissingColumns=True
    )

    with recording_tasks(spark, tmp_path) as tasks:
        counts = collect_sorted_tuples(
            exif_completeness(posts, images), "field", "images", "distinct_values"
        )

    assert counts == sorted(
        (name, 20_000, 20_000 * (name == "file_size")) for name in IMAGE_VALUES.names
    )
    assert max(task.rows_received for task in tasks) < 4_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
