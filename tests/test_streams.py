"""Tests that streaming jobs match the brute-force result regardless of batching, duplicates and failures."""

from __future__ import annotations

import inspect
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shutterlake.plans import streams
from shutterlake.sources.schemas import PAGES, POST_RECORDS, POSTS
from shutterlake.sources.store import Store
from shutterlake.sources.table import StagedWrite, read_published
from shutterlake.streaming.fetches import CrawlRuns
from shutterlake.streaming.job import read_parquet_stream
from shutterlake.streaming.posts import TopTagsJob
from tests.support import datasets
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    collect_sorted_tuples,
    utc,
    validate_result_schema,
)
from tests.support.naive import naive

STREAMED_TABLES = {
    "stream_ingest": ["crawl_pages"],
    "stream_upsert_posts": ["post_records"],
    "stream_top_tags": ["post_records"],
    "stream_append_images": ["image_records"],
    "stream_iso_report": ["image_records"],
    "stream_late_files": ["crawl_pages", "image_files"],
    "stream_fetch_health": ["crawl_pages"],
    "stream_crawl_runs": ["crawl_pages"],
}


class StreamFeeder:
    """Writes a job's input tables in overlapping batches, out of order where the job supports it."""

    def __init__(self, spark, name: str, data_dir: str, work_dir: Path, parts: int):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = work_dir
        self.parts = parts
        self.job = getattr(streams, name)
        self.output = str(work_dir / "output")
        self.rows = {
            table: datasets.read(data_dir, table) for table in STREAMED_TABLES[name]
        }
        for table, rows in self.rows.items():
            random.Random(0).shuffle(rows)
            if table == "image_records":
                rows.sort(key=lambda row: row["record_id"])
            (work_dir / table).mkdir()

    def deliver(self, part: int) -> None:
        for table, rows in self.rows.items():
            start, end = (len(rows) * bound // self.parts for bound in (part, part + 1))
            duplicates = [] if table == "image_files" else rows[:start:7]
            batch = datasets.create_arrow_table(
                rows[start:end] + duplicates, datasets.TABLE_SCHEMAS[table]
            )
            pq.write_table(batch, self.folder / table / f"{part}.parquet")

    def run(self):
        static_args = (
            [self.data_dir]
            if "data_dir" in inspect.signature(self.job).parameters
            else []
        )
        return self.job(
            self.spark,
            *static_args,
            *(str(self.folder / table) for table in self.rows),
            self.output,
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumed_after_every_batch_matches_brute_force(
    spark, odd_dir, tmp_path, name
):
    feeder = StreamFeeder(spark, name, odd_dir, tmp_path, parts=3)
    for part in range(3):
        feeder.deliver(part)
        result = feeder.run()

    assert_rows_equal(
        validate_result_schema(name, result).drop("id"), getattr(naive(odd_dir), name)()
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_failure_after_each_write(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    feeder = StreamFeeder(spark, name, odd_dir, tmp_path, parts=2)
    feeder.deliver(0)
    feeder.run()
    original_publish = StagedWrite.publish
    failed_table_uris = set()

    def publish_and_fail_once_per_table(staged_write):
        rows = original_publish(staged_write)
        if staged_write.folder.uri() not in failed_table_uris:
            failed_table_uris.add(staged_write.folder.uri())
            raise OSError("made-up failure")
        return rows

    monkeypatch.setattr(StagedWrite, "publish", publish_and_fail_once_per_table)
    feeder.deliver(1)
    while True:
        try:
            result = feeder.run()
            break
        except StreamingQueryException as error:
            assert "made-up failure" in str(error)

    assert failed_table_uris
    assert_rows_equal(result.drop("id"), getattr(naive(odd_dir), name)())


@pytest.mark.parametrize("name", ["stream_ingest", "stream_upsert_posts"])
def test_post_ids_are_stable_across_batches(spark, odd_dir, tmp_path, name):
    feeder = StreamFeeder(spark, name, odd_dir, tmp_path, parts=2)
    id_snapshots = [
        {(post["url"], post["id"]) for post in datasets.read(odd_dir, "blog_posts")}
    ]
    for part in range(2):
        feeder.deliver(part)
        feeder.run()
        id_snapshots.append(
            set(
                collect_sorted_tuples(
                    Store(spark, feeder.output).posts.read(), "url", "id"
                )
            )
        )

    assert id_snapshots[0] < id_snapshots[1] < id_snapshots[2]
    assert len({post_id for _, post_id in id_snapshots[2]} - {None}) == len(
        id_snapshots[2]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_top_tags", "top_tags"), ("stream_iso_report", "iso_report")],
)
def test_report_is_published_after_each_batch(spark, odd_dir, tmp_path, name, table):
    feeder = StreamFeeder(spark, name, odd_dir, tmp_path, parts=2)
    for part in range(2):
        feeder.deliver(part)
        expected = collect_dicts(feeder.run())

        assert_rows_equal(read_published(spark, f"{feeder.output}/{table}"), expected)


def test_batch_writes_only_changed_tag_counts(spark, tmp_path):
    def create_tag_update_df(record_id, *tags):
        record = {
            "record_id": record_id,
            "scraped_at": utc(2021, 1, record_id),
            "url": "http://h/0",
            "tags": tags,
        }
        return spark.createDataFrame([record], POST_RECORDS)

    posts = [
        {"id": n, "url": f"http://h/{n}", "tags": ["sea", f"tag{n}"]} for n in range(50)
    ]
    job = TopTagsJob(str(tmp_path), spark.createDataFrame(posts, POSTS))
    job.apply(create_tag_update_df(1, "sea", "kept", "dropped"), "first")
    job.apply(create_tag_update_df(2, "tag1", "kept"), "second")

    (batch_dir,) = (tmp_path / "tag_counts").glob("*-second")
    assert collect_sorted_tuples(spark.read.parquet(str(batch_dir)), "tag", "uses") == [
        ("dropped", None),
        ("sea", 49),
        ("tag1", 2),
    ]
    expected = {f"tag{n}": 1 for n in range(2, 50)} | {"sea": 49, "tag1": 2, "kept": 1}
    assert sorted(collect_sorted_tuples(job.result(), "tag", "uses")) == sorted(
        expected.items()
    )


def test_late_fetch_merges_two_crawl_runs_in_active_query(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_fetches(*minutes):
        rows = [
            {
                "fetch_id": m,
                "url": f"http://h/{m}",
                "fetched_at": utc(2021, 1, 1, *divmod(m, 60)),
            }
            for m in minutes
        ]
        # Spark ignores the file while its name starts with a dot.
        pq.write_table(
            datasets.create_arrow_table(rows, PAGES), input_dir / ".incoming"
        )
        (input_dir / ".incoming").rename(input_dir / f"{minutes[0]}.parquet")
        # Wait twice: the first call can return after a trigger that listed the directory just before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_tuples(job.result(), "fetches", "last_url")

    job = CrawlRuns(str(tmp_path / "output"), spark)
    query = job.start(
        read_parquet_stream(spark, str(input_dir), PAGES, files_per_batch=1),
        interval="1 second",
    )
    try:
        assert process_fetches(0, 60) == [(1, "http://h/0"), (1, "http://h/60")]
        assert process_fetches(30) == [(3, "http://h/60")]
    finally:
        query.stop()
