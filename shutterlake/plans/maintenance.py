"""Jobs that persist pending records and audit the crawl and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shutterlake.extract.pages import PagePart, parse_fetches
from shutterlake.ingest import (
    audit,
    changes,
    integrity,
    lookup,
    migration,
    pruning,
    records,
    relational,
    requests,
)
from shutterlake.ingest.archive import END_YEAR
from shutterlake.ingest.crawl import Crawl
from shutterlake.reports.facts import posts_with_images, total_bytes, with_image_totals
from shutterlake.session import materialize_in_small_batches
from shutterlake.sources.database import MAX_CONNECTIONS, Database
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.embedded_database import open_database
from shutterlake.sources.folders import materialize, resolve_output_folder
from shutterlake.sources.schemas import POST_VALUES
from shutterlake.sources.store import Store
from shutterlake.sources.table import publish


def upsert_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the post records into the store's post table and return the outcome for each post."""
    dataset = Dataset(spark, data_dir)
    return records.upsert_posts(dataset.open_store(output), dataset.post_records)


def append_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the image records missing from the store's image table and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    return records.append_images(dataset.open_store(output), dataset.image_records)


def lookup_posts(
    spark: SparkSession, store: str, data_dir: str | None = None, url: str | None = None
) -> DataFrame:
    """Look up stored posts and their images, either for the requests in ``data_dir`` or for a single ``url``."""
    if (data_dir is None) == (url is None):
        raise ValueError("Give either a data folder with requests or one address.")
    post_requests = (
        Dataset(spark, data_dir).requests
        if url is None
        else requests.create_single_request(spark, post_url=url)
    )
    return lookup.lookup_posts_by_url(
        Store(spark, store), requests.get_requested_post_urls(post_requests)
    )


def prune_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove deleted posts and stale images from the store and return the files that are no longer referenced."""
    dataset = Dataset(spark, data_dir)
    return pruning.prune(dataset.open_store(output), dataset.pages)


def integrity_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows that would violate a constraint if the pending records were appended unchanged."""
    dataset = Dataset(spark, data_dir)
    violations = integrity.find_violations(
        dataset.posts, dataset.images, dataset.post_records, dataset.image_records
    )
    return publish(violations, f"{resolve_output_folder(spark, output)}/violations")


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Export posts and images to a relational database and read them back."""
    dataset = Dataset(spark, data_dir)
    with open_database(spark, jdbc_url, connections) as database:
        database.export(dataset.posts, dataset.images)
        return materialize(
            posts_with_images(database.read_posts(), database.read_images())
        )


def database_upsert(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str | None = None,
    output: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Upsert the pending records into a database loaded with the stored posts and images, and summarise each post."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    records.set_aside_post_records(dataset.post_records, output)
    records.set_aside_image_records(dataset.image_records, dataset.posts, output)
    with open_database(spark, jdbc_url, connections) as database:
        database.load(dataset.posts, dataset.images)
        relational.save_records(
            database, dataset.posts, dataset.post_records, dataset.image_records
        )
        aggregates = {"images": count("*"), "image_bytes": total_bytes()}
        posts = materialize(
            with_image_totals(
                database.read_posts(), database.read_images(), **aggregates
            )
        )
    posts = posts.join(
        dataset.posts.select("url", lit(True).alias("was_stored")), "url", "left"
    )
    return posts.selectExpr(
        "url", "if(was_stored, id, NULL) AS stored_id", *POST_VALUES.names, *aggregates
    )


def migrate_to_database(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str,
    output: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Migrate the store to empty database tables with 32-bit auto-increment ids and return the old-to-new id map."""
    dataset = Dataset(spark, data_dir)
    database = Database(spark, jdbc_url, connections=connections)
    return migration.move_store(
        database,
        dataset.starting_posts(),
        dataset.starting_images(),
        resolve_output_folder(spark, output),
    )


def save_posts_to_database(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str,
    output: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Save the pending post records to a database with concurrent writers and return the matching posts."""
    post_records = Dataset(spark, data_dir).post_records
    database = Database(spark, jdbc_url, connections=connections)
    records.set_aside_post_records(post_records, resolve_output_folder(spark, output))
    relational.save_posts(database, post_records)
    return database.find_posts(post_records)


def post_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edit history that upserting the post records would overwrite."""
    history = changes.build_post_history(Dataset(spark, data_dir).post_records)
    return publish(history, f"{resolve_output_folder(spark, output)}/post_history")


def refresh_camera_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored image counts per camera and year from the pending records."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, output)
    return changes.refresh_camera_counts(
        output_folder,
        dataset.posts,
        dataset.images,
        dataset.post_records,
        dataset.image_records,
    )


def pending_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of images that the crawler still has to download or retry."""
    dataset = Dataset(spark, data_dir)
    unstored_images = audit.find_unstored_images(
        parse_fetches(dataset.pages, PagePart.IMAGES), dataset.posts, dataset.images
    )
    return publish(
        audit.find_pending_downloads(unstored_images, dataset.files),
        f"{resolve_output_folder(spark, output)}/pending_downloads",
    )


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Write every archive page, post and image that an archive ingest would reject, with the reason."""
    dataset = Dataset(spark, data_dir)
    rejects = audit.preview_archive_rejects(
        Crawl(dataset.pages, dataset.files),
        dataset.sites,
        dataset.posts,
        dataset.images,
        end_year,
    )
    return publish(rejects, f"{resolve_output_folder(spark, output)}/rejects")


def stale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored images that no longer appear in their post."""
    dataset = Dataset(spark, data_dir)
    fetches = materialize_in_small_batches(
        parse_fetches(dataset.pages, PagePart.IMAGES)
    )
    return audit.stale_images(fetches, dataset.posts, dataset.images)


def audit_stored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract the metadata of stored images and find the files that have changed or become unreadable."""
    dataset = Dataset(spark, data_dir)
    return audit.audit_stored_images(dataset.images, dataset.files)


def crawl_coverage(
    spark: SparkSession, data_dir: str, end_year: int = END_YEAR
) -> DataFrame:
    """Compute each blog's crawl coverage, from expected archive months to parseable posts."""
    dataset = Dataset(spark, data_dir)
    fetches = materialize_in_small_batches(
        parse_fetches(dataset.pages, PagePart.LISTING)
    )
    return audit.compute_crawl_coverage(dataset.sites, fetches, dataset.posts, end_year)


def image_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure link rot: how many of the referenced images are still available from each host."""
    dataset = Dataset(spark, data_dir)
    return audit.summarize_image_host_health(
        parse_fetches(dataset.pages, PagePart.IMAGES), dataset.files
    )
