"""Joins and aggregations shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from shutterlake.functions.dates import utc_year
from shutterlake.functions.labels import SERVICE_TAGS, is_subject_tag
from shutterlake.functions.urls import host
from shutterlake.sources.folders import materialize

CAMERA_MODEL_COLUMN = "exif_camera_model"


def publication_year() -> Column:
    return utc_year("date_published").alias("year")


def blog_host() -> Column:
    """Return the host of the post URL, which identifies its blog."""
    return host("url").alias("blog")


def with_post_columns(
    df: DataFrame, posts: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add the given post columns to ``df`` with an inner join on ``post_id``."""
    return df.join(posts.select(col("id").alias("post_id"), *columns), "post_id")


def count_images_per_post(
    images: DataFrame, key: Column | str, *aggregates: Column
) -> DataFrame:
    """Count ``images`` per post and key. Pre-aggregating before the join to posts leaves only a few rows per post."""
    return images.groupBy("post_id", key).agg(count("*").alias("images"), *aggregates)


def count_images_per_year(posts: DataFrame, images: DataFrame, key: str) -> DataFrame:
    """Count ``images`` per non-null ``key`` and year; undated posts are grouped under a null year."""
    post_counts = count_images_per_post(images.filter(isnotnull(key)), key)
    return (
        with_post_columns(post_counts, posts, publication_year())
        .groupBy(key, "year")
        .agg(F.sum("images").alias("images"))
    )


def with_repeated_url(images: DataFrame) -> DataFrame:
    """Add ``repeated_url``: the URL of every file that appears in multiple posts, and null for nearly all others.

    Most files appear once and can be counted without deduplication. Hashing identifies them while shuffling only
    eight bytes each, and a collision just sends a file through the more expensive exact deduplication as well.
    """
    hashed_images = images.withColumn("url_hash", xxhash64("url"))
    duplicate_hashes = materialize(
        hashed_images.groupBy("url_hash")
        .agg(count("*").alias("showings"))
        .filter("showings > 1")
    )
    repeated_url = when(isnotnull("showings"), col("url")).alias("repeated_url")
    return hashed_images.join(duplicate_hashes, "url_hash", "left").select(
        *images.columns, repeated_url
    )


def explode_tags(posts: DataFrame, excluded: Sequence[str] = SERVICE_TAGS) -> DataFrame:
    """Return one ``year`` and ``tag`` row per occurrence of a subject tag, including duplicates."""
    tags = posts.select(publication_year(), "tags").select(
        "year", explode("tags").alias("tag")
    )
    return tags.filter(is_subject_tag(col("tag"), excluded))


def tag_counts(posts: DataFrame, excluded: Sequence[str] = SERVICE_TAGS) -> DataFrame:
    """Count the ``uses`` of each tag per year."""
    return (
        explode_tags(posts, excluded)
        .groupBy("year", "tag")
        .agg(count("*").alias("uses"))
    )


def total_bytes(size: Column | str = "file_size") -> Column:
    """Sum file sizes, treating null as 0."""
    return coalesce(F.sum(size), lit(0))


def with_image_totals(
    posts: DataFrame, images: DataFrame, /, **aggregates: Column
) -> DataFrame:
    """Add named image aggregates to each post; numeric aggregates default to 0 for posts without images."""
    image_totals = images.groupBy(col("post_id").alias("id")).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return posts.join(image_totals, "id", "left").fillna(0, list(aggregates))


def posts_with_images(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per post and image; a post without images gets one row with null image columns."""
    posts = posts.withColumnsRenamed({"id": "post_id", "url": "post_url"})
    images = images.withColumnsRenamed({"id": "image_id", "url": "image_url"})
    # Spark cannot split a skewed partition on an outer join's nullable side, so add placeholder rows and inner join.
    posts_without_images = posts.select("post_id").join(
        images.select("post_id").distinct(), "post_id", "left_anti"
    )
    return posts.join(
        images.unionByName(posts_without_images, allowMissingColumns=True), "post_id"
    )
