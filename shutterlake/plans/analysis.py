"""Analytics jobs for cameras, photos, storage, tags, blogs and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shutterlake.extract.pages import PagePart, parse_fetches
from shutterlake.ingest import archive
from shutterlake.reports import blogs, cameras, links, photos, storage, tags
from shutterlake.session import materialize_in_small_batches
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.folders import resolve_output_folder
from shutterlake.sources.table import publish


def camera_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each camera was in use, separating out timestamps from incorrect camera clocks."""
    dataset = Dataset(spark, data_dir)
    return cameras.camera_lifespans(dataset.posts, dataset.images)


def camera_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each camera's share of photos year over year."""
    dataset = Dataset(spark, data_dir)
    return cameras.camera_share_trend(dataset.posts, dataset.images)


def camera_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each blog's primary camera."""
    dataset = Dataset(spark, data_dir)
    return cameras.camera_switches(dataset.posts, dataset.images)


def cameras_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most used cameras for each tag."""
    dataset = Dataset(spark, data_dir)
    return cameras.cameras_by_tag(dataset.posts, dataset.images)


def light_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scene brightness across cameras and years."""
    dataset = Dataset(spark, data_dir)
    return photos.light_levels(dataset.posts, dataset.images)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between photo capture and publication."""
    dataset = Dataset(spark, data_dir)
    return photos.publication_lag(dataset.posts, dataset.images)


def shooting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each blog's photos into shooting sessions."""
    dataset = Dataset(spark, data_dir)
    return photos.shooting_sessions(dataset.posts, dataset.images)


def post_photo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the photos in each post."""
    dataset = Dataset(spark, data_dir)
    return photos.post_photo_summary(dataset.posts, dataset.images)


def exif_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many images have each EXIF field populated, by year."""
    dataset = Dataset(spark, data_dir)
    return photos.exif_completeness(dataset.posts, dataset.images)


def reused_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image files that appear in multiple posts."""
    dataset = Dataset(spark, data_dir)
    return storage.reused_images(dataset.posts, dataset.images)


def storage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute image storage totals by blog and year, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return storage.storage_totals(dataset.posts, dataset.images)


def shared_photo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of posts linked by shared photos."""
    return storage.shared_photo_groups(Dataset(spark, data_dir).images)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate file size quantiles by camera and year."""
    dataset = Dataset(spark, data_dir)
    return storage.file_size_quantiles(dataset.posts, dataset.images)


def approx_distinct_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one cardinality sketch per year and use them to estimate yearly and cumulative distinct file counts."""
    dataset = Dataset(spark, data_dir)
    sketches_df = storage.file_sketches(dataset.posts, dataset.images)
    return storage.distinct_files(
        publish(sketches_df, f"{resolve_output_folder(spark, output)}/file_sketches")
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that account for at least 1% of a year's tag occurrences."""
    return tags.frequent_tags(Dataset(spark, data_dir).posts)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and their lift."""
    return tags.tag_pairs(Dataset(spark, data_dir).posts)


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five tags with the largest increase in post count for each year."""
    return tags.rising_tags(Dataset(spark, data_dir).posts)


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three posts from the same blog for each post, by tag similarity."""
    return tags.related_posts(Dataset(spark, data_dir).posts)


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster related tags into communities."""
    return tags.tag_communities(Dataset(spark, data_dir).posts)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find camera models and tags whose counts are split across multiple spellings."""
    dataset = Dataset(spark, data_dir)
    return tags.spelling_variants(dataset.posts, dataset.images)


def blog_year_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly summary for each blog."""
    dataset = Dataset(spark, data_dir)
    return blogs.blog_year_favourites(dataset.posts, dataset.images)


def posting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blog's monthly post count as a gap-filled time series."""
    return blogs.posting_cadence(Dataset(spark, data_dir).posts)


def post_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank crawled posts by the strength of their inbound links from other posts."""
    return links.post_link_rank(
        parse_fetches(Dataset(spark, data_dir).pages, PagePart.LINKS)
    )


def link_discovery(
    spark: SparkSession, data_dir: str, end_year: int = archive.END_YEAR
) -> DataFrame:
    """Follow links from posts listed in archives to discover unlisted posts and URLs to fetch."""
    dataset = Dataset(spark, data_dir)
    fetches_df = materialize_in_small_batches(
        parse_fetches(dataset.pages, PagePart.LINKS | PagePart.LISTING)
    )
    return links.link_discovery(
        fetches_df,
        archive.listed_posts(
            archive.archive_fetches(dataset.sites, fetches_df, end_year)
        ),
    )
