"""Crawl audit queries: fetch history, coverage, missing images and stale images.

``fetches`` is always the output of :func:`shutterlake.extract.pages.parse_fetches`. None of these queries modify
the store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    when,
)

from shutterlake.extract.images import (
    MISSING_BLOB,
    OK,
    UNREADABLE_IMAGE,
    extract_file_metadata,
    read_headers,
)
from shutterlake.extract.pages import (
    MISSING_PAGE,
    PagePart,
    get_page_outcomes,
    filter_post_versions,
    extract_post_images,
)
from shutterlake.extract.profile import DEFAULT_PROFILE, SiteProfile
from shutterlake.functions.urls import host
from shutterlake.ingest import archive
from shutterlake.ingest.crawl import (
    Crawl,
    archive_verdicts,
    image_verdicts,
    post_verdicts,
)
from shutterlake.operators.joins import (
    skew_safe_join,
    new_key_lower_bound_filter,
    semi_join_batch,
    prefilter_by_keys,
)
from shutterlake.operators.ranking import latest_per_key
from shutterlake.reports.facts import with_post_columns
from shutterlake.session import materialize_in_small_batches, materialize_in_small_tasks
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import FETCH_ORDER, IMAGE_KEY, IMAGE_VALUES


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each URL, ignoring any later failures."""
    return latest_per_key(pages.filter(isnotnull("html")), ["url"], FETCH_ORDER)


def summarize_fetch_history(pages: DataFrame, latest_pages: DataFrame) -> DataFrame:
    """Count fetches, failures and distinct page versions per URL, and attach its fetch from ``latest_pages``."""
    # Compare pages by SHA-256 digest to avoid shuffling the HTML.
    fetches = pages.select(
        "url", "fetch_id", sha2("html", 256).alias("digest")
    ).distinct()
    counts = fetches.groupBy("url").agg(
        count("*").alias("fetches"),
        count_if(isnull("digest")).alias("failures"),
        count_distinct("digest").alias("versions"),
    )
    latest = latest_pages.select(
        "url",
        "fetch_id",
        "fetched_at",
        octet_length("html").cast("long").alias("html_bytes"),
    )
    return counts.join(latest, "url", "left")


def compute_crawl_coverage(
    sites: DataFrame,
    fetches: DataFrame,
    posts: DataFrame,
    end_year: int = archive.END_YEAR,
) -> DataFrame:
    """Compute each site's crawl funnel: months requested and found, then posts listed, fetched, readable and new."""
    walk_key = archive.WALK
    archives = materialize(archive.archive_fetches(sites, fetches, end_year))
    month_counts = archive.fetches_per_walk(sites, archives).groupBy(walk_key)
    month_counts = month_counts.agg(
        count_distinct("number").alias("months_found"),
        F.sum(size("listed")).alias("links_seen"),
    )

    outcomes = get_page_outcomes(fetches, archive.listed_posts(archives)).join(
        posts.select("url", "id"), "url", "left"
    )
    is_readable = isnull("problem")
    post_counts = skew_safe_join(
        archive.posts_per_walk(sites, archives), outcomes, ["url"]
    ).groupBy(walk_key)
    post_counts = post_counts.agg(
        count("*").alias("posts_listed"),
        count_if(~col("problem").eqNullSafe(MISSING_PAGE)).alias("posts_fetched"),
        count_if(is_readable).alias("posts_readable"),
        count_if(is_readable & isnull("id")).alias("posts_new"),
    )
    requested = archive.walks(sites).select(
        "site_id", *walk_key, archive.months_wanted(end_year).alias("months_wanted")
    )
    return (
        skew_safe_join(
            requested,
            month_counts.join(post_counts, walk_key, "left"),
            walk_key,
            "left",
        )
        .drop(*walk_key)
        .fillna(0)
    )


def find_unstored_images(
    fetches: DataFrame,
    posts: DataFrame,
    images: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Return each ``post_url`` and image ``url`` found in a fetch but not in the store, with its first-seen time."""
    image_refs = extract_post_images(fetches, profile).groupBy(
        "post_url", col("image_url").alias("url")
    )
    image_refs = image_refs.agg(F.min("fetched_at").alias("first_wanted"))
    post_ids = posts.selectExpr("url AS post_url", "id AS post_id")
    keyed_refs = materialize_in_small_batches(
        image_refs.join(post_ids, "post_url", "left")
    )
    return skew_safe_join(
        keyed_refs,
        semi_join_batch(images, keyed_refs, ["post_id"]),
        IMAGE_KEY,
        "left_anti",
    ).drop("post_id")


def find_pending_downloads(unstored_images: DataFrame, files: DataFrame) -> DataFrame:
    """Return the URLs from :func:`find_unstored_images` whose download failed or was never attempted."""
    required_urls = unstored_images.groupBy("url").agg(
        count("*").alias("posts"), F.min("first_wanted").alias("first_wanted")
    )
    # A separate IS NULL filter is pushed down to Parquet, which uses null counts to skip pages full of image data.
    failures = files.filter(isnull("content")).select("url", lit(True).alias("failed"))
    attempts = files.select(
        "url", col("fetched_at").alias("failed_at"), lit(True).alias("tried")
    )
    pending = (
        required_urls.join(attempts, "url", "left")
        .join(failures, "url", "left")
        .filter("failed OR tried IS NULL")
    )
    return pending.select(
        col("url").alias("image_url"), "posts", "first_wanted", "failed_at"
    )


def preview_archive_rejects(
    crawl: Crawl,
    sites: DataFrame,
    posts: DataFrame,
    images: DataFrame,
    end_year: int = archive.END_YEAR,
) -> DataFrame:
    """Return the rejects that an archive ingest into these tables would produce, as a dry run."""
    archives = crawl.archives(sites, end_year)
    post_urls = materialize(archive.listed_posts(archives))
    fetches = crawl.parse(PagePart.IMAGES, post_urls)
    unstored_images = materialize(
        find_unstored_images(fetches, posts, images, crawl.profile)
    )
    return (
        archive_verdicts(sites, archives, end_year)
        .union(post_verdicts(fetches, post_urls))
        .union(image_verdicts(crawl.measure(unstored_images)))
        .dropna(subset="reason")
    )


def get_images_added_by_run(
    posts: DataFrame, baseline: DataFrame, snapshots: Sequence[DataFrame]
) -> DataFrame:
    """Return the images added since ``baseline``, with the number of the run that added each in ``added_in``.

    ``snapshots`` holds the image table after each run, and ``posts`` is the final post table.
    """
    is_recent = new_key_lower_bound_filter(snapshots[-1], baseline, "id")
    *earlier_snapshots, final_snapshot = (
        images.filter(is_recent) for images in snapshots
    )
    added = final_snapshot.join(
        baseline.filter(is_recent), "id", "left_anti"
    ).withColumn("added_in", lit(len(snapshots)))
    for run_number, images in enumerate(earlier_snapshots, start=1):
        added = added.join(
            images.select("id", lit(run_number).alias("present_in")), "id", "left"
        )
        added = added.withColumn("added_in", least("added_in", "present_in")).drop(
            "present_in"
        )
    return with_post_columns(
        added, posts, col("url").alias("post_url"), "title"
    ).selectExpr("post_url", "url AS image_url", "title", "file_size", "added_in")


def stale_images(
    fetches: DataFrame,
    posts: DataFrame,
    images: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Return the stored images that the latest version of their post no longer references."""
    latest_versions = latest_per_key(
        filter_post_versions(fetches).select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    checked_posts = latest_versions.join(posts, "url").selectExpr(
        "id AS post_id",
        "url AS post_url",
        "fetch_id AS checked_fetch",
        "fetched_at AS checked_at",
    )
    image_refs = extract_post_images(fetches, profile).select(
        "post_url", col("image_url").alias("url"), *FETCH_ORDER
    )
    latest_refs = latest_per_key(image_refs, ["url", "post_url"], FETCH_ORDER)
    stored = images.join(materialize(checked_posts), "post_id").join(
        latest_refs, ["url", "post_url"], "left"
    )
    return stored.filter("NOT fetch_id <=> checked_fetch").selectExpr(
        "id AS image_id",
        "post_id",
        "url AS image_url",
        "file_size",
        "checked_at",
        "fetched_at AS last_shown_at",
    )


def audit_stored_images(images: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each stored image with its current file, and report the ``status`` and the changed fields."""
    metadata = extract_file_metadata(
        prefilter_by_keys(files, images, ["url"]), "fetched_at"
    )
    current_values = when(col("status") == OK, struct(*IMAGE_VALUES.names)).alias("now")
    compared = skew_safe_join(
        images,
        metadata.select("url", "fetched_at", "status", current_values),
        ["url"],
        "left",
    )

    field_diffs = (
        when(~col(name).eqNullSafe(col(f"now.{name}")), name)
        for name in IMAGE_VALUES.names
    )
    changed_fields = when(isnotnull("now"), array_compact(array(*field_diffs)))
    audited = compared.withColumn("changed_fields", changed_fields).selectExpr(
        "id AS image_id",
        *IMAGE_KEY,
        "fetched_at AS checked_at",
        "if(now IS NULL, coalesce(status, 'not_cached'), if(size(changed_fields) = 0, 'same', 'changed')) AS status",
        "changed_fields",
        "now.file_size AS current_size",
        "now.width AS current_width",
        "now.height AS current_height",
    )
    return materialize_in_small_tasks(audited, images.count())


def summarize_image_host_health(
    fetches: DataFrame, files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count readable, unreadable, failed and absent image URLs per host, along with the affected posts."""
    image_refs = extract_post_images(fetches, profile).select(
        "post_url", col("image_url").alias("url")
    )
    image_refs = materialize_in_small_batches(image_refs.distinct())
    statuses = read_headers(
        prefilter_by_keys(files.select("url", "content"), image_refs, ["url"]),
        with_exif=False,
    )
    urls = (
        image_refs.select("url")
        .distinct()
        .join(statuses.select("url", "status"), "url", "left")
    )
    urls = materialize_in_small_batches(urls.withColumn("host", host("url")))

    status = col("status")
    url_counts = urls.groupBy("host").agg(
        count("*").alias("addresses"),
        count_if(status == OK).alias("readable"),
        count_if(status == UNREADABLE_IMAGE).alias("unreadable"),
        count_if(status == MISSING_BLOB).alias("failed"),
        count_if(status.isNull()).alias("absent"),
    )
    per_post = (
        image_refs.join(urls, "url")
        .groupBy("host", "post_url")
        .agg(bool_or(status != OK).alias("harmed"))
    )
    post_counts = per_post.groupBy("host").agg(
        count("*").alias("posts"), count_if("harmed").alias("posts_harmed")
    )
    return url_counts.join(post_counts, "host")
