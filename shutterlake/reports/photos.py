"""Reports on photo exposure, capture times and metadata."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    log2,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from shutterlake.functions.dates import SECONDS_PER_DAY, seconds_between
from shutterlake.functions.text import parse_log2_ratio
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.quantiles import exact_percentiles
from shutterlake.operators.sessions import (
    assign_session_numbers,
    summarise_slots,
    time_span_aggregates,
)
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    blog_host,
    publication_year,
    total_bytes,
    with_post_columns,
    with_repeated_url,
)
from shutterlake.session import materialize_in_small_tasks
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import IMAGE_VALUES

LAG_PERCENTILES = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def light_levels(
    posts: DataFrame,
    images: DataFrame,
    dim_below: float = 5.5,
    bright_above: float = 10.5,
) -> DataFrame:
    """Compute scene brightness per camera and year as the exposure value (EV) at ISO 100."""
    setting_columns = ["exif_aperture_value", "exif_exposure_time", "exif_iso"]
    log2_aperture, log2_time, log2_iso = (
        parse_log2_ratio(col(name)) for name in setting_columns
    )
    images_with_year = with_post_columns(
        images.dropna(subset=setting_columns), posts, publication_year()
    )
    # Settings repeat, so aggregate first and parse each combination once per group.
    exposures = images_with_year.groupBy(
        CAMERA_MODEL_COLUMN, "year", *setting_columns
    ).count()
    exposures = exposures.withColumn(
        "ev", 2 * log2_aperture - log2_time - log2_iso + log2(lit(100))
    ).dropna(subset="ev")

    ev, count = col("ev"), col("count")
    return exposures.groupBy(CAMERA_MODEL_COLUMN, "year").agg(
        F.sum(count).alias("images"),
        (F.sum(ev * count) / F.sum(count)).alias("mean_ev"),
        F.sum(when(ev < dim_below, count).otherwise(0)).alias("dim_images"),
        F.sum(when(ev > bright_above, count).otherwise(0)).alias("bright_images"),
    )


def publication_lag(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Summarise the lag between capture and publication per year, with exact percentiles."""
    dated_posts = posts.filter(isnotnull("date_published"))
    lags = with_post_columns(
        images.filter(isnotnull("exif_date_time")), dated_posts, "date_published"
    ).select(
        publication_year(),
        seconds_between("exif_date_time", "date_published").alias("lag"),
    )
    lag = col("lag")
    counts = lags.groupBy("year").agg(
        F.count("*").alias("images"),
        count_if(lag < 0).alias("negative"),
        count_if(lag.between(0, SECONDS_PER_DAY - 1)).alias("within_day"),
    )
    return counts.join(
        exact_percentiles(lags.filter(lag >= 0), ["year"], "lag", LAG_PERCENTILES),
        "year",
        "left",
    )


def shooting_sessions(
    posts: DataFrame, images: DataFrame, gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Sessionize photos per blog and camera, splitting on pauses longer than ``gap``, and count files and posts."""
    keys = ["blog", CAMERA_MODEL_COLUMN]
    timestamped_images = images.filter(
        isnotnull(CAMERA_MODEL_COLUMN) & isnotnull("exif_date_time")
    )
    slot_keys = ["post_id", CAMERA_MODEL_COLUMN, "repeated_url"]
    slots = summarise_slots(
        with_repeated_url(timestamped_images),
        slot_keys,
        "exif_date_time",
        gap,
        F.count("*").alias("images"),
    )
    slots = materialize(with_post_columns(slots, posts, blog_host(), "date_published"))

    sessions = assign_session_numbers(
        slots.groupBy(*keys, "slot").agg(*time_span_aggregates()), keys, gap
    )
    single_use_file_count = F.sum(F.expr("if(repeated_url IS NULL, images, 0)"))
    return (
        skew_safe_join(
            slots, sessions.select(*keys, "slot", "session"), [*keys, "slot"]
        )
        .groupBy(*keys, "session")
        .agg(
            *time_span_aggregates(),
            (single_use_file_count + count_distinct("repeated_url")).alias("files"),
            count_distinct("post_id").alias("posts"),
            F.min("date_published").alias("first_published"),
        )
        .drop("session")
    )


def post_photo_summary(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Summarise each post's images: count, total bytes, orientations, cameras, capture period and largest file."""
    width, height = col("width"), col("height")
    aggregates = {
        "images": F.count("*"),
        "image_bytes": total_bytes(),
        "landscape": count_if(width > height),
        "portrait": count_if(width < height),
        "square": count_if(width == height),
    }
    largest_then_lowest_id = when(
        isnotnull("file_size"), struct("file_size", bitwise_not("id"))
    )
    image_stats = images.groupBy("post_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        sort_array(collect_set(CAMERA_MODEL_COLUMN)).alias("cameras"),
        F.min("exif_date_time").alias("first_capture"),
        F.max("exif_date_time").alias("last_capture"),
        max_by("url", largest_then_lowest_id).alias("largest_url"),
    )
    summaries = posts.select(col("id").alias("post_id")).join(
        image_stats, "post_id", "left"
    )
    return summaries.fillna(0, list(aggregates)).withColumn(
        "cameras", coalesce("cameras", array())
    )


def exif_completeness(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Count the non-null and distinct values of each metadata field per year."""
    normalized_images = images.withColumn(
        "exif_date_time", unix_micros("exif_date_time")
    )
    string_fields = with_post_columns(
        normalized_images, posts, publication_year()
    ).selectExpr(
        "year", *(f"CAST({name} AS STRING) AS {name}" for name in IMAGE_VALUES.names)
    )
    field_values = string_fields.unpivot("year", IMAGE_VALUES.names, "field", "value")
    counts = field_values.groupBy("year", "field").agg(
        F.count("*").alias("images"),
        F.count("value").alias("filled"),
        count_distinct("value").alias("distinct_values"),
    )
    return materialize_in_small_tasks(
        counts.withColumn("share", col("filled") / col("images")), images.count()
    )
