"""Tests that lookup and ingestion costs scale with batch size rather than store size."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from shutterlake.ingest.lookup import lookup_posts_by_url
from shutterlake.plans import maintenance
from shutterlake.sources import buckets
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import IMAGE_RECORDS, POSTS
from shutterlake.sources.store import Store
from shutterlake.streaming.images import ImageAppender, IsoReportJob
from shutterlake.streaming.pages import MATCHES_SCHEMA, LateFileMatchJob
from tests.support import datasets
from tests.support.compare import collect_sorted_tuples, utc, validate_result_schema

STORED = 3_000_000
BATCH = range(0, 3_000_000, 3_000)
NUM_STORED_KEYS = 600_000


def make_url(post_id: int) -> str:
    return f"http://blog{post_id % 97}/{post_id}"


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Return a newly created store of three million posts with one image each."""
    posts = spark.range(STORED).selectExpr(
        "id", "concat('http://blog', id % 97, '/', id) AS url"
    )
    images = spark.range(STORED).selectExpr(
        "id", "id AS post_id", "'http://h/old.jpg' AS url"
    )
    return Store(
        spark,
        Store(spark, str(tmp_path_factory.mktemp("large")), posts, images)
        .create()
        .folder,
    )


@contextmanager
def counting_rows(spark, folder: Path) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the total rows read from files in the block, per the Spark event log."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    rows_read = []
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield rows_read
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    rows_read.append(
        sum(
            map(
                int,
                re.findall(r'"Records Read":(\d+)', (folder / "events").read_text()),
            )
        )
    )


def test_batch_url_lookup_scans_small_fraction_of_large_store(
    spark, large_store, tmp_path
):
    lookup_keys = datasets.create_df(
        spark, [{"url": make_url(post_id)} for post_id in BATCH], POSTS
    )

    with counting_rows(spark, tmp_path) as rows_read:
        matches = collect_sorted_tuples(
            lookup_posts_by_url(large_store, lookup_keys), "post_id", "image_id"
        )

    assert matches == list(zip(BATCH, BATCH))
    assert (
        2 * len(BATCH)
        < rows_read[0]
        < 1.1 * 2 * len(BATCH) * buckets.ROWS_PER_PAGE
        < 0.1 * 2 * STORED
    )


def test_single_url_lookup_prunes_to_one_bucket(spark, settings, large_store):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    matches = large_store.posts.find(
        datasets.create_df(spark, [{"url": make_url(5)}], POSTS)
    )

    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)\]",
        matches._jdf.queryExecution().simpleString(),
    )
    assert collect_sorted_tuples(matches, "id") == [(5,)]


def image_records(spark, *records: tuple[int, int, str]):
    rows = [
        dict(
            zip(("record_id", "post_id", "url"), record),
            scraped_at=utc(2021),
            exif_iso="200",
        )
        for record in records
    ]
    return datasets.create_df(spark, rows, IMAGE_RECORDS)


def test_image_append_scans_small_fraction_of_existing_outcomes(spark, tmp_path):
    job = ImageAppender(
        Store(
            spark,
            f"{tmp_path}/store",
            datasets.create_df(spark, [{"id": 1, "url": "a"}], POSTS),
        )
    )
    job.outcomes.add(
        spark.range(NUM_STORED_KEYS).selectExpr(
            "id AS record_id", "'duplicate' AS outcome"
        )
    )

    with counting_rows(spark, tmp_path) as rows_read:
        job.apply(
            image_records(spark, (7, 1, "old"), (NUM_STORED_KEYS, 1, "new")), "batch1"
        )

    assert collect_sorted_tuples(job.result().groupBy("outcome").count()) == [
        ("duplicate", NUM_STORED_KEYS),
        ("inserted", 1),
    ]
    assert rows_read[0] < 0.01 * NUM_STORED_KEYS


def test_iso_report_scans_stored_images_only_in_first_batch(spark, tmp_path):
    posts = datasets.create_df(
        spark,
        [{"id": n, "url": str(n), "date_published": utc(2015)} for n in range(3)],
        POSTS,
    )
    images = materialize(
        spark.range(NUM_STORED_KEYS).selectExpr(
            "id AS post_id", "'old' AS url", "'200' AS exif_iso"
        )
    )
    job = IsoReportJob(f"{tmp_path}/report", posts, images, min_images=1)
    job.apply(image_records(spark, (1, 1, "new")), "batch0")

    with counting_rows(spark, tmp_path) as rows_read:
        job.apply(
            image_records(spark, (2, 1, "new"), (3, 2, "old"), (4, 2, "new")), "batch1"
        )

    assert collect_sorted_tuples(job.result(), "exif_iso", "total") == [("200", 5)]
    assert rows_read[0] < 0.01 * NUM_STORED_KEYS


def test_late_file_matching_scans_small_fraction_despite_hot_key(spark, tmp_path):
    def make_batch(*rows: dict):
        return datasets.create_df(spark, rows, MATCHES_SCHEMA)

    job = LateFileMatchJob(f"{tmp_path}/matches", spark)
    event_time = utc(2021)
    image_refs = spark.range(NUM_STORED_KEYS).selectExpr(
        "string(id) AS post_url",
        "if(id < 2, 'late', 'button') AS image_url",
        "timestamp_seconds(0) AS wanted_at",
    )
    hot_key_file = make_batch(
        {"image_url": "button", "status": "ok", "file_at": event_time}
    )
    job.apply(hot_key_file.unionByName(image_refs, allowMissingColumns=True), "batch0")

    with counting_rows(spark, tmp_path) as rows_read:
        new_ref = {"post_url": "new", "image_url": "button", "wanted_at": event_time}
        job.apply(
            make_batch(
                new_ref, {"image_url": "late", "status": "ok", "file_at": event_time}
            ),
            "batch1",
        )

    assert collect_sorted_tuples(job.result().groupBy("status").count()) == [
        ("ok", NUM_STORED_KEYS + 1)
    ]
    assert rows_read[0] < 0.01 * NUM_STORED_KEYS


def test_lookup_matches_exactly_reflects_upserts_and_is_read_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 2)
    urls = ["", "a", "A", "a ", "it's \\ ${x} 😀\0"]
    input_dir = datasets.write(
        tmp_path / "start",
        blog_posts=[
            {"id": post_id, "url": url, "title": "old"}
            for post_id, url in enumerate(urls)
        ],
        blog_images=[
            {"id": image_id, "post_id": 1, "url": str(image_id)} for image_id in (1, 2)
        ],
        post_records=[
            {"record_id": n, "scraped_at": utc(2021), "url": url}
            for n, url in enumerate(["a", "new"])
        ],
        crawl_requests=[
            {"post_url": url}
            for url in ["", "a", "a", urls[-1], "new", "unknown", None]
        ],
    )
    store = Dataset(spark, input_dir).open_store(f"{tmp_path}/store").create()
    maintenance.upsert_posts(spark, input_dir, store.folder)
    files_before = set(Path(store.folder).rglob("*"))

    result = validate_result_schema(
        "lookup_posts", maintenance.lookup_posts(spark, store.folder, input_dir)
    )

    assert collect_sorted_tuples(
        result, "post_url", "post_id", "title", "image_url"
    ) == [
        ("", 0, "old", None),
        ("a", 1, None, "1"),
        ("a", 1, None, "2"),
        (urls[-1], 4, "old", None),
        ("new", 5, None, None),
        ("unknown", None, None, None),
    ]
    assert collect_sorted_tuples(
        maintenance.lookup_posts(spark, store.folder, url="unknown"), "post_id"
    ) == [(None,)]
    assert set(Path(store.folder).rglob("*")) == files_before
