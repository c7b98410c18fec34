"""Handling of crawl requests for a single post, a single image, or a blog's full archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from shutterlake.extract.images import OK, measure
from shutterlake.extract.profile import DEFAULT_PROFILE, SiteProfile
from shutterlake.functions.urls import repair_url
from shutterlake.ingest import archive
from shutterlake.ingest.crawl import (
    POST_STAGE,
    Crawl,
    Update,
    archive_verdicts,
    prepare_wanted,
)
from shutterlake.ingest.merge import INSERTED, UPDATED
from shutterlake.operators.joins import skew_safe_join, semi_join_batch
from shutterlake.reports.facts import total_bytes, with_image_totals
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import POST_VALUES, POSTS, REQUESTS
from shutterlake.sources.store import Store

POST_MODE = "post"
IMAGE_MODE = "image"
ARCHIVE_MODE = "archive"
COUNT_COLUMNS = ["targets", "succeeded", "images"]


def request_mode() -> Column:
    """Derive the request mode: ``post_url`` takes precedence over ``image_url``, and the default is archive mode."""
    return (
        when(isnotnull("post_url"), POST_MODE)
        .when(isnotnull("image_url"), IMAGE_MODE)
        .otherwise(ARCHIVE_MODE)
    )


def create_single_request(
    spark: SparkSession, post_url: str | None = None, image_url: str | None = None
) -> DataFrame:
    """Create a requests DataFrame with a single row."""
    return spark.createDataFrame([(1, None, post_url, image_url)], REQUESTS)


def get_requested_post_urls(requests: DataFrame) -> DataFrame:
    """Return the distinct ``url`` values of the post requests."""
    return requests.select(col("post_url").alias("url")).dropna().distinct()


def inspect_images(
    requests: DataFrame, files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the file status, size and camera metadata for each image request, without writing to the store."""
    url = repair_url(col("image_url"), profile.site)
    return measure(
        requests.filter(request_mode() == IMAGE_MODE).select(
            "request_id", url.alias("url")
        ),
        files,
    )


def ingest_posts(store: Store, crawl: Crawl, post_urls: DataFrame) -> DataFrame:
    """Upsert the posts at ``post_urls``, which must be distinct, and return the outcome for each URL."""
    post_urls = materialize(post_urls)
    update = prepare_wanted(store, crawl, post_urls)
    update.publish()

    existing = update.stored.select("url", lit(UPDATED).alias("known"))
    added_aggs = {"images_added": count("*"), "bytes_added": total_bytes()}
    posts = with_image_totals(
        _get_requested_posts(store, update), update.images.added, **added_aggs
    )
    results = (
        _with_reject_reasons(update, post_urls)
        .join(existing, "url", "left")
        .join(posts, "url", "left")
    )
    outcome = coalesce("reason", "known", lit(INSERTED)).alias("outcome")
    return results.select(
        col("url").alias("post_url"), outcome, *POST_VALUES.names, *added_aggs, "images"
    ).fillna(0)


def dispatch_requests(
    store: Store,
    crawl: Crawl,
    sites: DataFrame,
    requests: DataFrame,
    end_year: int = archive.END_YEAR,
) -> DataFrame:
    """Process post, image and archive requests in a single ingest, and return outcome counts per request.

    A post or blog that appears in multiple requests is processed and counted once.
    """
    requests = requests.withColumn("mode", request_mode())
    post_requests, archive_requests = (
        requests.filter(col("mode") == mode) for mode in (POST_MODE, ARCHIVE_MODE)
    )
    sites = semi_join_batch(sites, archive_requests, ["site_id"])

    archives = crawl.archives(sites, end_year)
    post_urls = materialize(
        archive.listed_posts(archives)
        .union(get_requested_post_urls(requests))
        .distinct()
    )
    update = prepare_wanted(
        store, crawl, post_urls, archive_verdicts(sites, archives, end_year)
    )
    update.publish()

    post_counts = materialize(_counts_per_post(store, update, post_urls))
    results = [
        post_requests.join(post_counts, col("post_url") == col("url")),
        skew_safe_join(
            archive_requests,
            _counts_per_site(sites, archives, post_counts),
            ["site_id"],
            "left",
        ).fillna(0, COUNT_COLUMNS),
        _process_image_requests(requests, crawl),
    ]
    return reduce(
        DataFrame.union,
        (result.select("request_id", "mode", *COUNT_COLUMNS) for result in results),
    )


def _with_reject_reasons(update: Update, post_urls: DataFrame) -> DataFrame:
    """Add the reject ``reason`` to each requested URL, or null if it was ingested."""
    rejected = update.rejects.added.filter(col("stage") == POST_STAGE)
    return post_urls.join(rejected.select("url", "reason"), "url", "left")


def _get_requested_posts(store: Store, update: Update) -> DataFrame:
    """Return the requested posts after the update has been published, with their image count in ``images``."""
    unmatched_posts = update.stored.join(update.matched, "url", "left_anti")
    posts = update.matched.select(POSTS.names).union(
        unmatched_posts.select(POSTS.names)
    )
    images = store.images.find(posts.selectExpr("id AS post_id"))
    return with_image_totals(posts, images, images=count("*"))


def _counts_per_post(store: Store, update: Update, post_urls: DataFrame) -> DataFrame:
    results = _with_reject_reasons(update, post_urls).join(
        _get_requested_posts(store, update), "url", "left"
    )
    return results.selectExpr(
        "url",
        "1L AS targets",
        "if(reason IS NULL, 1L, 0L) AS succeeded",
        "if(reason IS NULL, images, 0L) AS images",
    )


def _counts_per_site(
    sites: DataFrame, archives: DataFrame, post_counts: DataFrame
) -> DataFrame:
    listed_posts = archive.posts_per_walk(sites, archives).join(post_counts, "url")
    walk_counts = listed_posts.groupBy(archive.WALK).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return skew_safe_join(archive.walks(sites), walk_counts, archive.WALK)


def _process_image_requests(requests: DataFrame, crawl: Crawl) -> DataFrame:
    return inspect_images(requests, crawl.files, crawl.profile).select(
        "request_id",
        lit(IMAGE_MODE).alias("mode"),
        lit(1).alias("targets"),
        (col("status") == OK).cast("int").alias("succeeded"),
        lit(0).alias("images"),
    )
