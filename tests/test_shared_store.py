"""Tests for batch and streaming jobs that run in turn against a shared store with changing input."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shutterlake.ingest import merge
from shutterlake.plans import maintenance, streams
from shutterlake.reports.facts import CAMERA_MODEL_COLUMN, count_images_per_year
from shutterlake.sources import table as tables
from shutterlake.sources.downloads import Downloads
from shutterlake.sources.store import Store
from shutterlake.sources.table import StagedWrite
from shutterlake.streaming import pages
from shutterlake.streaming.job import read_parquet_stream
from tests.support import datasets, pictures
from tests.support.compare import (
    assert_rows_equal,
    collect_sorted_tuples,
    utc,
    validate_result_schema,
)
from tests.support.naive import naive

A = "http://blog/a"
B = "http://blog/b"
PHOTO = "http://h/1.jpg"


def make_fetch(day: int, url: str, **content) -> dict:
    return {
        "fetch_id": day,
        "url": url,
        "fetched_at": utc(2021, 1, day),
        "html": datasets.make_post_html(**content),
    }


def make_record(day: int, **values) -> dict:
    return {"record_id": day, "scraped_at": utc(2021, 1, day), **values}


class StoreHarness:
    """Runs jobs against a single store, creating input directories and stream input files on demand."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.numbers = itertools.count()
        self.store = Store(spark, str(base_dir / "store"))

    def data(self, **table_rows) -> str:
        return datasets.write_tables(
            self.folder / f"data{next(self.numbers)}",
            **{"image_files": [], **table_rows},
        )

    def run(self, job, options: dict | None = None, **table_rows):
        return job(
            self.spark, self.data(**table_rows), self.store.folder, **options or {}
        )

    def stream(self, job, table: str, new_rows: list[dict], **table_rows):
        inbox = self.folder / table
        inbox.mkdir(exist_ok=True)
        if new_rows:
            pq.write_table(
                datasets.create_arrow_table(new_rows, datasets.TABLE_SCHEMAS[table]),
                inbox / f"{next(self.numbers)}",
            )
        return job(self.spark, self.data(**table_rows), str(inbox), self.store.folder)


@pytest.fixture
def site(spark, tmp_path):
    return StoreHarness(spark, tmp_path)


def test_image_record_id_is_preserved_across_batch_jobs_and_compaction(site):
    initial_tables = {"blog_posts": [{"id": 1, "url": A}]}
    site.stream(
        streams.stream_append_images,
        "image_records",
        [make_record(1, post_id=1, url="x")],
        **initial_tables,
    )
    site.run(
        maintenance.append_images, image_records=[make_record(2, post_id=1, url="y")]
    )
    site.store.images.compact()

    result = site.stream(
        streams.stream_append_images,
        "image_records",
        [make_record(3, post_id=1, url="x")],
    )

    assert collect_sorted_tuples(result, "record_id", "outcome") == [
        (1, "inserted"),
        (3, "duplicate"),
    ]
    assert collect_sorted_tuples(site.store.images.read(), "url", "record_id") == [
        ("x", 1),
        ("y", 2),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (maintenance.upsert_posts, None),
        (maintenance.append_images, None),
        (streams.stream_upsert_posts, "post_records"),
        (streams.stream_append_images, "image_records"),
    ],
)
def test_writers_reject_duplicate_ids(site, monkeypatch, job, table):
    monkeypatch.setattr(
        merge,
        "with_fresh_ids",
        lambda df, *_, **__: df.withColumn("id", lit(1).cast("long")),
    )
    table_rows = {
        "blog_posts": [{"id": 1, "url": A}],
        "blog_images": [{"id": 1, "post_id": 1, "url": "x"}],
        "post_records": [make_record(1, url=B)],
        "image_records": [make_record(1, post_id=1, url="y")],
    }

    with pytest.raises(Exception, match="repeated (post|image) id"):
        (
            site.stream(job, table, table_rows[table], **table_rows)
            if table
            else site.run(job, **table_rows)
        )

    assert site.store.posts.read().count() <= 1 and not site.store.images.exists()


def test_restarted_stream_ingests_late_file_without_new_pages(site):
    for day, url in enumerate([A, B], 1):
        site.stream(
            streams.stream_ingest, "crawl_pages", [make_fetch(day, url, images=[PHOTO])]
        )
    assert collect_sorted_tuples(site.store.rejects.read()) == [
        ("image", PHOTO, "missing_blob", 2)
    ]

    files = [
        {"url": PHOTO, "fetched_at": utc(2021, 2), "content": pictures.make_jpeg(9, 6)}
    ]
    result = site.stream(streams.stream_ingest, "crawl_pages", [], image_files=files)

    assert collect_sorted_tuples(result, "url", "images") == [(A, 1), (B, 1)]
    assert site.store.rejects.read().isEmpty() and site.store.awaited.read().isEmpty()


def test_restart_reads_only_unprocessed_downloads(site, spark, tmp_path, monkeypatch):
    inbox = tmp_path / "crawl_pages"
    downloads_dir = tmp_path / "crawl" / "image_files.parquet"
    downloads_dir.mkdir(parents=True)
    image_urls = [f"http://h/{i}.jpg" for i in range(3)]
    site.stream(
        streams.stream_ingest, "crawl_pages", [make_fetch(1, A, images=image_urls)]
    )

    def restart_and_count_images() -> int:
        return (
            streams.stream_ingest(
                spark, str(downloads_dir.parent), str(inbox), site.store.folder
            )
            .first()
            .images
        )

    # The last file arrives late, with an earlier modification time than the others.
    for i, mtime in enumerate([2_000, 3_000, 1_000]):
        path = downloads_dir / f"{i}.parquet"
        file_row = {
            "url": image_urls[i],
            "fetched_at": utc(2021),
            "content": pictures.make_jpeg(9, 6),
        }
        pq.write_table(
            datasets.create_arrow_table(
                [file_row], datasets.TABLE_SCHEMAS["image_files"]
            ),
            path,
        )
        os.utime(path, (mtime, mtime))

        assert restart_and_count_images() == i + 1

        # Corrupt the file while preserving its size and mtime, so that any re-read fails.
        path.write_bytes(bytes(path.stat().st_size))
        os.utime(path, (mtime, mtime))

    monkeypatch.setattr(pages, "_measured_files", None)
    monkeypatch.setattr(pages, "retry_images", None)
    assert restart_and_count_images() == 3


@pytest.mark.parametrize("times_per_step", [1, 2])
def test_reads_late_and_new_downloads_without_reprocessing_others(
    site, spark, tmp_path, monkeypatch, times_per_step
):
    monkeypatch.setattr(pages, "TIMES_PER_STEP", times_per_step)
    inbox = tmp_path / "inbox"
    downloads_dir = tmp_path / "downloads"
    batches = []
    monkeypatch.setattr(
        pages,
        "_take_in_files",
        lambda _, files: batches.append(collect_sorted_tuples(files, "url")),
    )
    for directory in (inbox, downloads_dir):
        directory.mkdir()

    for mtimes in ([2_000], [1_000, 3_000], []):
        for mtime in mtimes:
            path = downloads_dir / f"{mtime}.parquet"
            file_row = {"url": str(mtime), "fetched_at": utc(2021)}
            pq.write_table(
                datasets.create_arrow_table(
                    [file_row], datasets.TABLE_SCHEMAS["image_files"]
                ),
                path,
            )
            os.utime(path, (mtime, mtime))
        job = pages.PageIngestJob(site.store, Downloads(spark, str(downloads_dir)))
        job.start(
            read_parquet_stream(
                spark, str(inbox), datasets.TABLE_SCHEMAS["crawl_pages"]
            )
        ).awaitTermination()

    assert (
        sum(batches, []) == [("2000",), ("1000",), ("3000",)]
        and max(map(len, batches)) == times_per_step
    )


def test_ids_of_pruned_rows_are_not_reused(site):
    posts = [{"id": 1, "url": A}, {"id": 2, "url": B}]
    images = [{"id": i, "post_id": i, "url": PHOTO} for i in (1, 2)]
    not_found_fetch = {**make_fetch(1, B), "html": None, "http_status": 404}
    site.run(
        maintenance.prune_store,
        blog_posts=posts,
        blog_images=images,
        crawl_pages=[not_found_fetch],
    )

    site.run(
        maintenance.upsert_posts, post_records=[make_record(2, url="http://blog/new")]
    )
    late_records = [
        make_record(3, post_id=2, url="of the pruned post"),
        make_record(4, post_id=1, url="added"),
    ]
    inserted_images = site.run(maintenance.append_images, image_records=late_records)

    assert collect_sorted_tuples(inserted_images, "id", "post_id", "url") == [
        (3, 1, "added")
    ]
    assert collect_sorted_tuples(site.store.read_posts(), "id", "url") == [
        (1, A),
        (3, "http://blog/new"),
    ]


def test_image_retry_stream_recovers_from_failed_publish(site, odd_dir, monkeypatch):
    table_rows = naive(odd_dir).tables
    initial_tables = {name: table_rows[name] for name in ("blog_posts", "blog_images")}
    site.stream(
        streams.stream_ingest,
        "crawl_pages",
        table_rows["crawl_pages"],
        **initial_tables,
    )
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="made-up failure"
    ):
        patcher.setattr(StagedWrite, "publish", make_failing_publish("rejects"))
        site.stream(
            streams.stream_retry_images,
            "image_files",
            table_rows["image_files"][::2],
            **initial_tables,
        )

    result = site.stream(
        streams.stream_retry_images,
        "image_files",
        table_rows["image_files"][1::2] * 2,
        **initial_tables,
    )

    assert_rows_equal(
        validate_result_schema("stream_retry_images", result),
        naive(odd_dir).stream_retry_images(),
    )
    failure_counts = (
        result.filter("outcome != 'stored'").groupBy("image_url", "outcome").count()
    )
    assert collect_sorted_tuples(
        site.store.rejects.read().filter("stage = 'image'").drop("stage")
    ) == collect_sorted_tuples(failure_counts)


def test_incremental_camera_counts_match_full_recompute(site, odd_dir, monkeypatch):
    table_rows = naive(odd_dir).tables
    records_by_table = {
        name: sorted(table_rows[name], key=lambda row: row["record_id"])
        for name in ("post_records", "image_records")
    }

    def refresh_counts(start: float, end: float, **overrides):
        batch = {
            name: records[int(start * len(records)) : int(end * len(records))]
            for name, records in records_by_table.items()
        }
        return site.run(
            maintenance.refresh_camera_counts, **table_rows | batch | overrides
        )

    refresh_counts(0, 0.3)
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="made-up failure"
    ):
        patcher.setattr(StagedWrite, "publish", make_failing_publish("counted_years"))
        refresh_counts(0, 0.5)
    refresh_counts(0.4, 0.8)
    site.run(maintenance.append_images, **table_rows)
    site.run(maintenance.upsert_posts, **table_rows)
    posts = site.store.read_posts()
    images = site.store.read_images()
    counts = refresh_counts(
        0.8,
        1,
        blog_posts=posts.toArrow().to_pylist(),
        blog_images=images.toArrow().to_pylist(),
    )

    # The last batch is validated against the updated post table, since some records reference a new post's ID.
    last_batch = records_by_table["image_records"][
        int(0.8 * len(records_by_table["image_records"])) :
    ]
    site.run(
        maintenance.append_images,
        blog_posts=posts.toArrow().to_pylist(),
        image_records=last_batch,
    )
    nonzero_counts = counts.filter("images_after != 0").select(
        CAMERA_MODEL_COLUMN, "year", "images_after"
    )
    assert collect_sorted_tuples(nonzero_counts) == collect_sorted_tuples(
        count_images_per_year(posts, site.store.read_images(), CAMERA_MODEL_COLUMN)
    )


def make_failing_publish(table: str):
    original_publish = StagedWrite.publish

    def publish_or_fail(staged_write):
        if staged_write.folder.uri().endswith(table):
            raise OSError("made-up failure")
        return original_publish(staged_write)

    return publish_or_fail
