"""Streaming jobs that read from an ``inbox``: a landing folder for Parquet files of pages, files or records.

Each job processes the data that has arrived since its last run in ``output`` and returns its current result.
Given a trigger ``interval`` such as ``"1 minute"``, it keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shutterlake.sources.dataset import Dataset
from shutterlake.sources.schemas import FILES, IMAGE_RECORDS, PAGES, POST_RECORDS
from shutterlake.streaming.fetches import CrawlRuns, FetchHealth
from shutterlake.streaming.images import ImageAppender, IsoReportJob
from shutterlake.streaming.job import read_parquet_stream
from shutterlake.streaming.pages import (
    ImageBackfillJob,
    LateFileMatchJob,
    PageIngestJob,
    union_pages_and_files,
)
from shutterlake.streaming.posts import PostUpsertJob, TopTagsJob


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest fetched pages into the store as they arrive."""
    dataset = Dataset(spark, data_dir)
    return PageIngestJob(dataset.open_store(output), dataset.downloads).run(
        read_parquet_stream(spark, inbox, PAGES), interval
    )


def stream_retry_images(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Backfill images skipped by earlier ingests as their files arrive, and clear their rejects."""
    dataset = Dataset(spark, data_dir)
    return ImageBackfillJob(dataset.open_store(output), dataset.starting_images()).run(
        read_parquet_stream(spark, inbox, FILES), interval
    )


def stream_upsert_posts(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming post records into the post table, keeping the latest scrape of each post."""
    dataset = Dataset(spark, data_dir)
    job = PostUpsertJob(dataset.open_store(output), dataset.starting_posts())
    return job.run(read_parquet_stream(spark, inbox, POST_RECORDS), interval)


def stream_top_tags(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each year's top tags as incoming records add posts or change their tags or dates."""
    job = TopTagsJob(output, Dataset(spark, data_dir).starting_posts())
    return job.run(read_parquet_stream(spark, inbox, POST_RECORDS), interval)


def stream_append_images(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming image records to the image table, exactly once per post and URL."""
    store = Dataset(spark, data_dir).open_store(output)
    return ImageAppender(store).run(
        read_parquet_stream(spark, inbox, IMAGE_RECORDS), interval
    )


def stream_iso_report(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the ISO-by-year report as image records arrive."""
    dataset = Dataset(spark, data_dir)
    job = IsoReportJob(output, dataset.starting_posts(), dataset.starting_images())
    return job.run(read_parquet_stream(spark, inbox, IMAGE_RECORDS), interval)


def stream_late_files(
    spark: SparkSession,
    inbox: str,
    file_inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Match the images of incoming pages with downloads from a separate stream, which may arrive weeks later."""
    events = union_pages_and_files(
        read_parquet_stream(spark, inbox, PAGES),
        read_parquet_stream(spark, file_inbox, FILES),
    )
    return LateFileMatchJob(output, spark).run(events, interval)


def stream_fetch_health(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Aggregate fetch counts, failures and data volume per host and hour."""
    return FetchHealth(output, spark).run(
        read_parquet_stream(spark, inbox, PAGES), interval
    )


def stream_crawl_runs(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Sessionize incoming fetches into crawl runs per host and report where each run stopped."""
    return CrawlRuns(output, spark).run(
        read_parquet_stream(spark, inbox, PAGES), interval
    )
