"""Reports on the size of the image corpus and on file reuse across posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from shutterlake.operators.graph import connected_components
from shutterlake.operators.joins import skew_safe_join
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    blog_host,
    publication_year,
    total_bytes,
    with_post_columns,
    with_repeated_url,
)

# A HyperLogLog sketch with 2 ** 14 buckets takes 8 KB and has a standard error below one percent.
SKETCH_BITS = 14


def reused_images(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Find files used in multiple posts, with the first post to use each and the total bytes of its duplicates."""
    repeated_images = (
        with_repeated_url(images)
        .filter(isnotnull("repeated_url"))
        .fillna({"file_size": 0})
    )
    occurrences = with_post_columns(
        repeated_images, posts, blog_host(), "date_published"
    )
    sort_key = struct(
        isnull("date_published"), "date_published", "post_id", "file_size"
    )
    file_stats = occurrences.groupBy("url").agg(
        count("*").alias("posts"),
        count_distinct("blog").alias("blogs"),
        F.min(sort_key).alias("earliest"),
        F.max("date_published").alias("last_published"),
        F.sum("file_size").alias("bytes"),
    )
    return file_stats.filter("posts >= 2").selectExpr(
        "url",
        "posts",
        "blogs",
        "earliest.post_id AS first_post_id",
        "earliest.date_published AS first_published",
        "last_published",
        "bytes - earliest.file_size AS repeat_bytes",
    )


def storage_totals(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Count images and bytes per blog and year with subtotals, both before and after deduplicating by URL."""
    levels = {
        "blog_year": ["blog", "year"],
        "blog": ["blog"],
        "year": ["year"],
        "all": [],
    }
    level = get(lit(list(levels)), grouping("blog") * 2 + grouping("year"))
    occurrences = with_post_columns(
        with_repeated_url(images), posts, blog_host(), publication_year()
    )
    # Distinct counts are not additive across levels, so each level first aggregates to one row per repeated
    # file, plus one row for all files that appear only once.
    grouping_sets = [[*keys, "repeated_url"] for keys in levels.values()]
    file_stats = occurrences.groupingSets(
        grouping_sets, "blog", "year", "repeated_url"
    ).agg(
        level.alias("level"),
        count("*").alias("images"),
        F.sum("file_size").alias("shown_bytes"),
        F.max("file_size").alias("largest"),
    )
    return file_stats.groupBy("level", "blog", "year").agg(
        F.sum("images").alias("images"),
        total_bytes("shown_bytes").alias("shown_bytes"),
        F.sum(expr("if(repeated_url IS NULL, images, 1)")).alias("files"),
        total_bytes(expr("if(repeated_url IS NULL, shown_bytes, largest)")).alias(
            "file_bytes"
        ),
    )


def shared_photo_groups(images: DataFrame, max_posts: int = 10) -> DataFrame:
    """Group posts connected by shared photos. Files in more than ``max_posts`` posts are ignored as boilerplate."""
    occurrences = (
        with_repeated_url(images)
        .filter(isnotnull("repeated_url"))
        .select("url", "post_id")
    )
    file_stats = occurrences.groupBy("url").agg(
        count("*").alias("posts"), F.min("post_id").alias("src")
    )
    # Linking each post to the file's lowest post id yields the same components as linking all pairs.
    edges = skew_safe_join(
        occurrences, file_stats.filter(col("posts").between(2, max_posts)), ["url"]
    )
    components = connected_components(edges.select("src", col("post_id").alias("dst")))
    return components.selectExpr(
        "node AS post_id", "component AS group_id", "size AS group_size"
    )


def file_sketches(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return the image count and a mergeable HyperLogLog ``sketch`` of image URLs per year."""
    url_hashes = images.select("post_id", xxhash64("url").alias("file"))
    hashes_with_year = with_post_columns(
        url_hashes, posts.filter(isnotnull("date_published")), publication_year()
    )
    return hashes_with_year.groupBy("year").agg(
        count("*").alias("images"), hll_sketch_agg("file", SKETCH_BITS).alias("sketch")
    )


def distinct_files(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct file counts using only the yearly sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("year"))
    return sketches.select(
        "year",
        "images",
        hll_sketch_estimate("sketch").alias("files"),
        hll_sketch_estimate(cumulative_sketch).alias("files_to_date"),
    )


def file_size_quantiles(
    posts: DataFrame, images: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate file size percentiles per camera and year, with a relative rank error of at most ``1 / accuracy``."""
    images_with_size = with_post_columns(
        images.filter(isnotnull("file_size")), posts, publication_year()
    )
    size_stats = images_with_size.groupBy(CAMERA_MODEL_COLUMN, "year").agg(
        count("*").alias("images"),
        percentile_approx("file_size", [0.5, 0.9, 0.99], accuracy).alias("sizes"),
        F.max("file_size").alias("max_size"),
    )
    return size_stats.selectExpr(
        CAMERA_MODEL_COLUMN,
        "year",
        "images",
        "sizes[0] AS p50",
        "sizes[1] AS p90",
        "sizes[2] AS p99",
        "max_size",
    )
