"""Test that the stored image audit keeps task sizes bounded."""

from __future__ import annotations

from shutterlake import session
from shutterlake.ingest.audit import audit_stored_images
from shutterlake.sources.schemas import IMAGES
from tests.support.compare import collect_sorted_tuples
from tests.support.tasks import recording_tasks


def test_task_size_stays_bounded_as_image_count_grows(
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
    image_keys = spark.range(20_000).selectExpr(
        "id", "id AS post_id", "string(id) AS url"
    )
    images = session.empty_dataframe(spark, IMAGES).unionByName(
        image_keys, allowMissingColumns=True
    )
    files = image_keys.filter("id < 5000").selectExpr(
        "url", "timestamp_seconds(id) AS fetched_at", "binary('') AS content"
    )

    with recording_tasks(spark, tmp_path) as tasks:
        status_counts = collect_sorted_tuples(
            audit_stored_images(images, files).groupBy("status").count()
        )

    assert status_counts == [("not_cached", 15_000), ("unreadable_image", 5_000)]
    assert max(task.rows_received for task in tasks) < 4_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
