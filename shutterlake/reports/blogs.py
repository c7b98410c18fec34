"""Per-blog reports: most frequent values by year and posting cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from shutterlake.functions.dates import utc_date
from shutterlake.functions.labels import is_subject_tag, size_label
from shutterlake.operators.ranking import most_frequent
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    blog_host,
    publication_year,
    with_post_columns,
)


def blog_year_favourites(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return post and image counts and the most frequent camera, ISO, image size and tag per blog and year."""
    keys = ["blog", "year"]
    has_dimensions = isnotnull("width") & isnotnull("height")
    image_attributes = with_post_columns(
        images, posts, blog_host(), publication_year()
    ).select(
        *keys,
        col(CAMERA_MODEL_COLUMN).alias("camera"),
        col("exif_iso").alias("iso"),
        when(has_dimensions, size_label("width", "height")).alias("size"),
    )
    keyed_posts = posts.select(blog_host(), publication_year(), "tags")
    tags = keyed_posts.select(*keys, lit("tag"), explode("tags").alias("value")).filter(
        is_subject_tag(col("value"))
    )
    # Count all attributes in one aggregation. Nulls are kept so that each attribute's counts sum to its row count.
    attributes = (
        image_attributes.unpivot(keys, ["camera", "iso", "size"], "trait", "value")
        .union(tags)
        .union(keyed_posts.select(*keys, lit("post"), lit(None)))
    )
    attribute = col("trait")
    has_value = isnotnull("value")
    totals = [
        F.sum(when(attribute == name, col("count")).otherwise(0)).alias(alias)
        for alias, name in {"posts": "post", "images": "size"}.items()
    ]
    top_values = [
        most_frequent("value", "count", among=has_value & (attribute == name)).alias(
            f"top_{name}"
        )
        for name in ("camera", "iso", "size", "tag")
    ]
    return (
        attributes.groupBy(*keys, "trait", "value")
        .count()
        .groupBy(*keys)
        .agg(*totals, *top_values)
    )


def posting_cadence(posts: DataFrame) -> DataFrame:
    """Count each blog's posts per month from its first post to its last, including months with no posts."""
    month = trunc(utc_date("date_published"), "month").alias("month")
    active_months = (
        posts.filter(isnotnull("date_published")).groupBy(blog_host(), month).count()
    )

    blog_window = Window.partitionBy("blog").orderBy("month")
    month_number = year("month") * 12 + F.month("month")
    gap_months = coalesce(
        lead(month_number).over(blog_window) - month_number - 1, lit(0)
    )
    all_months = (
        active_months.withColumn("silence", gap_months)
        .withColumn("silent_months", explode(sequence(lit(0), "silence")))
        .select(
            "blog",
            add_months("month", "silent_months").alias("month"),
            when(col("silent_months") == 0, col("count")).otherwise(0).alias("posts"),
            "silent_months",
        )
    )
    return all_months.select(
        "blog",
        "month",
        "posts",
        F.sum("posts").over(blog_window.rowsBetween(-11, 0)).alias("last_12_months"),
        F.sum("posts").over(blog_window).alias("posts_to_date"),
        "silent_months",
    )
