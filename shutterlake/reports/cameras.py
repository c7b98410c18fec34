"""Camera usage reports by time, blog and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    rank,
    unix_micros,
    when,
)

from shutterlake.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from shutterlake.functions.labels import distinct_subject_tags
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.ranking import most_frequent, top_k_with_ties
from shutterlake.operators.runs import collapse_runs
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    blog_host,
    count_images_per_post,
    count_images_per_year,
    with_post_columns,
)


def camera_lifespans(
    posts: DataFrame, images: DataFrame, max_wait_days: int = 1825
) -> DataFrame:
    """Return each camera's usage counts and its range of plausible capture times.

    A capture time after publication, or more than ``max_wait_days`` before it, suggests an incorrect camera clock.
    """
    camera_images = with_post_columns(
        images.filter(isnotnull(CAMERA_MODEL_COLUMN)), posts, "date_published"
    )
    lag_micros = unix_micros("date_published") - unix_micros("exif_date_time")
    max_lag_micros = max_wait_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    plausible_capture_time = when(
        lag_micros.between(0, max_lag_micros), col("exif_date_time")
    )
    camera_stats = camera_images.groupBy(CAMERA_MODEL_COLUMN).agg(
        count("*").alias("images"),
        F.min("exif_date_time").alias("first_capture"),
        F.min(plausible_capture_time).alias("first_credible"),
        F.max(plausible_capture_time).alias("last_credible"),
        count_if(lag_micros < 0).alias("too_late"),
        count_if(lag_micros > max_lag_micros).alias("too_early"),
    )
    # Aggregate separately to avoid shuffling URLs through the join.
    distinct_counts = images.groupBy(CAMERA_MODEL_COLUMN).agg(
        count_distinct("post_id").alias("posts"), count_distinct("url").alias("files")
    )
    return camera_stats.join(distinct_counts, CAMERA_MODEL_COLUMN).select(
        CAMERA_MODEL_COLUMN,
        "images",
        "posts",
        "files",
        "first_capture",
        "first_credible",
        "last_credible",
        "too_late",
        "too_early",
    )


def camera_share_trend(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return each camera's share of images and rank per year, along with its share in the previous year."""
    counts = count_images_per_year(
        posts.filter(isnotnull("date_published")), images, CAMERA_MODEL_COLUMN
    )
    totals = counts.groupBy("year").agg(F.sum("images").alias("total"))
    previous_totals = totals.selectExpr("year + 1 AS year", "total AS previous_total")

    camera_window = Window.partitionBy(CAMERA_MODEL_COLUMN).orderBy("year")
    previous_images = coalesce(
        F.sum("images").over(camera_window.rangeBetween(-1, -1)), lit(0)
    )
    ranked = counts.withColumn(
        "rank", rank().over(Window.partitionBy("year").orderBy(desc("images")))
    )
    return (
        ranked.join(totals, "year")
        .join(previous_totals, "year", "left")
        .select(
            CAMERA_MODEL_COLUMN,
            "year",
            "images",
            (col("images") / col("total")).alias("share"),
            col("rank").cast("long"),
            (previous_images / col("previous_total")).alias("previous_share"),
            F.sum("images").over(camera_window).alias("images_to_date"),
        )
    )


def camera_switches(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return each blog's runs of consecutive posts that have the same most-used camera."""
    post_counts = count_images_per_post(
        images.filter(isnotnull(CAMERA_MODEL_COLUMN)), CAMERA_MODEL_COLUMN
    )
    main_cameras = post_counts.groupBy("post_id").agg(
        most_frequent(CAMERA_MODEL_COLUMN, "images").alias("camera")
    )
    dated_cameras = with_post_columns(
        main_cameras,
        posts.filter(isnotnull("date_published")),
        blog_host(),
        "date_published",
    )
    return collapse_runs(
        dated_cameras, "blog", "date_published", "post_id", ["camera"]
    ).selectExpr(
        "blog",
        "run AS spell",
        "value.camera",
        "previous_value.camera AS previous_camera",
        "rows AS posts",
        "started AS first_published",
        "ended AS last_published",
    )


def cameras_by_tag(
    posts: DataFrame, images: DataFrame, k: int = 3, min_images: int = 100
) -> DataFrame:
    """Return the top ``k`` cameras by image count, including ties, for each tag with at least ``min_images`` images."""
    post_counts = count_images_per_post(
        images.filter(isnotnull(CAMERA_MODEL_COLUMN)), CAMERA_MODEL_COLUMN
    )
    tagged_counts = with_post_columns(
        post_counts, posts, distinct_subject_tags("tags").alias("tags")
    ).withColumn("tag", explode("tags"))
    counts = tagged_counts.groupBy("tag", CAMERA_MODEL_COLUMN).agg(
        F.sum("images").alias("images"), count("*").alias("posts")
    )
    totals = counts.groupBy("tag").agg(F.sum("images").alias("tag_images"))
    top_cameras = skew_safe_join(
        top_k_with_ties(counts, ["tag"], "images", k),
        totals.filter(col("tag_images") >= min_images),
        ["tag"],
    )
    return top_cameras.selectExpr(
        "tag",
        CAMERA_MODEL_COLUMN,
        "images",
        "posts",
        "tag_images",
        "images / tag_images AS share",
        "rank",
    )
