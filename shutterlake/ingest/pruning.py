"""Propagation of deletions from the source blogs to the store. Ingestion itself never deletes posts or images."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from shutterlake.extract.pages import PagePart, parse_fetches
from shutterlake.extract.profile import DEFAULT_PROFILE, SiteProfile
from shutterlake.ingest.audit import stale_images
from shutterlake.ingest.crawl import IMAGE_STAGE, draft_rejects
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.operators.joins import (
    skew_safe_join,
    semi_join_batch,
    prefilter_by_keys,
)
from shutterlake.operators.ranking import latest_per_key
from shutterlake.reports.facts import total_bytes, with_image_totals
from shutterlake.session import materialize_in_small_batches
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import FETCH_ORDER, STRING, columns
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table

HTTP_NOT_FOUND = 404


def released_files_table(store: Store) -> Table:
    """Return the table of pruned file URLs that were unreferenced at the last prune, for the cache owner to delete."""
    return Table(store.spark, f"{store.folder}/released_files", columns(url=STRING))


def find_deleted_posts(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the ``post_id`` and ``gone_at`` of posts that returned a 404 and have no later successful fetch."""
    is_not_found = col("http_status").eqNullSafe(HTTP_NOT_FOUND)
    conclusive_fetches = pages.filter(isnotnull("html") | is_not_found).select(
        "url", *FETCH_ORDER, is_not_found.alias("gone")
    )
    deleted = latest_per_key(conclusive_fetches, ["url"], FETCH_ORDER).filter("gone")
    return deleted.join(posts.select("url", "id"), "url").selectExpr(
        "id AS post_id", "fetched_at AS gone_at"
    )


def prune(
    store: Store, pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Remove deleted posts and stale images, and return per-post totals of removed and remaining images.

    Rows that reference a post are removed before the post, so a run can be interrupted at any point and the next run
    completes it. Any table that loses rows is fully rewritten.
    """
    released_table = released_files_table(store)
    released_table.catch_up(store.images)
    posts = store.posts.read()
    images = store.images.read()
    deleted_posts, fetches = run_concurrently(
        store.spark,
        lambda: materialize(find_deleted_posts(pages, posts)),
        lambda: materialize_in_small_batches(
            parse_fetches(pages, PagePart.IMAGES, profile)
        ),
    )
    stale = stale_images(fetches, store.read_posts(), images, profile)
    stale = stale.selectExpr(
        "image_id AS id", "post_id", "image_url AS url", "file_size"
    )
    removed_images = materialize(
        images.join(deleted_posts, "post_id")
        .select(stale.columns)
        .union(stale)
        .distinct()
    )
    orphaned_files = materialize(
        _find_orphaned_files(removed_images, released_table.read(), images)
    )

    if not (removed_images.isEmpty() and deleted_posts.isEmpty()):
        store.retire_ids()
    if not (store.images.exists() and removed_images.isEmpty()):
        if not store.posts.exists():
            store.posts.replace(posts)
        label = uuid.uuid4().hex
        released_draft = released_table.draft_replacement(orphaned_files, label)
        store.images.replace(images.join(removed_images, "id", "left_anti"), label)
        released_draft.publish()
    if not deleted_posts.isEmpty():
        _cancel_pending_images(store, deleted_posts)
        store.posts.replace(
            posts.join(deleted_posts.selectExpr("post_id AS id"), "id", "left_anti")
        )

    removal_aggs = {
        "images_removed": count("*"),
        "bytes_removed": total_bytes(),
        "files_released": count("released"),
    }
    flagged_images = skew_safe_join(
        removed_images,
        orphaned_files.withColumn("released", lit(True)),
        ["url"],
        "left",
    )
    post_statuses = posts.select("id").join(
        deleted_posts.withColumnRenamed("post_id", "id"), "id", "left"
    )
    summary = with_image_totals(post_statuses, flagged_images, **removal_aggs)
    return with_image_totals(
        summary, store.images.read(), images_left=count("*")
    ).withColumnRenamed("id", "post_id")


def _find_orphaned_files(
    removed_images: DataFrame, previously_released: DataFrame, images: DataFrame
) -> DataFrame:
    urls = materialize(
        removed_images.select("url").union(previously_released).distinct()
    )
    referenced_urls = (
        prefilter_by_keys(images, urls, ["url"])
        .join(removed_images, "id", "left_anti")
        .select("url")
        .distinct()
    )
    return urls.join(referenced_urls, "url", "left_anti")


def _cancel_pending_images(store: Store, deleted_posts: DataFrame) -> None:
    """Cancel the pending images of deleted posts, and recompute their reject counts from the remaining posts."""
    if not store.awaited.exists():
        return
    pending = store.awaited.read().join(deleted_posts, "post_id", "left")
    pending = pending.withColumn("reason", when(isnull("gone_at"), col("reason")))
    cancelled = materialize(pending.filter(isnull("reason")))
    pending_by_url = semi_join_batch(pending, cancelled, ["url"]).groupBy(
        lit(IMAGE_STAGE).alias("stage"), "url"
    )
    draft_rejects(
        store,
        pending_by_url.agg(
            F.max("reason").alias("reason"), count("reason").alias("affected")
        ),
    ).publish()
    store.awaited.draft_addition(cancelled).publish()
