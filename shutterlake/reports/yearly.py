"""Standard yearly reports: cameras, ISO settings, posts, image sizes and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
)

from shutterlake.functions.dates import year_start, format_year
from shutterlake.functions.labels import SERVICE_TAGS, size_label
from shutterlake.functions.text import parse_integer, parse_ratio
from shutterlake.operators.crosstab import year_cells, year_columns
from shutterlake.operators.ranking import most_frequent, top_k_with_ties
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    count_images_per_post,
    count_images_per_year,
    publication_year,
    tag_counts,
    with_post_columns,
)

YEARS = range(2008, 2020)
MIN_CAMERA_IMAGES = 500
MIN_SETTING_IMAGES = 100
NUM_TOP_TAGS = 5
POSTS_LABEL = "Posts count"
LENS_SETTINGS = ["focal_length", "exposure_time", "aperture_value"]


def pivot_image_counts(
    counts: DataFrame,
    keys: Sequence[str],
    years: Sequence[int],
    min_images: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot ``images`` counts into one column per year, keeping keys whose ``total`` is at least ``min_images``.

    The total also includes undated posts and years outside ``years``.
    """
    matrix = counts.groupBy(*keys).agg(
        *year_columns("images", years), F.sum("images").alias("total"), *extra_aggs
    )
    return matrix.filter(col("total") >= min_images)


def _order_matrix(matrix: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a ``position`` column. A global window is safe, as there is only one row per common camera or setting."""
    return matrix.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def cameras_by_year(
    posts: DataFrame,
    images: DataFrame,
    years: Sequence[int] = YEARS,
    min_images: int = MIN_CAMERA_IMAGES,
) -> DataFrame:
    """Count images per year for each frequently used camera, ordered by the camera's first capture time."""
    per_post = count_images_per_post(
        images.filter(isnotnull(CAMERA_MODEL_COLUMN)),
        CAMERA_MODEL_COLUMN,
        _first_capture(),
    )
    return camera_matrix(
        with_post_columns(per_post, posts, publication_year()), years, min_images
    )


def camera_matrix(
    counts: DataFrame, years: Sequence[int] = YEARS, min_images: int = MIN_CAMERA_IMAGES
) -> DataFrame:
    """Build the camera report from partial ``images`` counts with a model, a ``year`` and a first capture time."""
    matrix = pivot_image_counts(
        counts, [CAMERA_MODEL_COLUMN], years, min_images, _first_capture()
    )
    return _order_matrix(
        matrix, asc_nulls_last("exif_date_time"), CAMERA_MODEL_COLUMN
    ).drop("exif_date_time")


def _first_capture() -> Column:
    return F.min("exif_date_time").alias("exif_date_time")


def iso_by_year(
    posts: DataFrame,
    images: DataFrame,
    years: Sequence[int] = YEARS,
    min_images: int = MIN_SETTING_IMAGES,
) -> DataFrame:
    """Count images per year for each common ISO setting, in numeric order with non-integer settings last."""
    per_post = count_images_per_post(images.filter(isnotnull("exif_iso")), "exif_iso")
    return iso_matrix(
        with_post_columns(per_post, posts, publication_year()), years, min_images
    )


def iso_matrix(
    counts: DataFrame,
    years: Sequence[int] = YEARS,
    min_images: int = MIN_SETTING_IMAGES,
) -> DataFrame:
    """Build the ISO report from partial ``images`` counts with an ISO setting and a ``year``."""
    matrix = pivot_image_counts(counts, ["exif_iso"], years, min_images)
    return _order_matrix(
        matrix, parse_integer(col("exif_iso")).asc_nulls_last(), "exif_iso"
    )


def posts_by_year(posts: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Count posts per year as a single labelled row. The result is empty if there are no posts."""
    return post_matrix(posts.select(publication_year(), lit(1).alias("posts")), years)


def post_matrix(counts: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Build the post report from partial ``posts`` counts with a ``year``."""
    return (
        counts.withColumn("metric", lit(POSTS_LABEL))
        .groupBy("metric")
        .agg(*year_columns("posts", years))
    )


def popular_dimensions(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return the most common image size per year, ignoring orientation."""
    side_lengths = struct(
        greatest("width", "height").alias("longer"),
        least("width", "height").alias("shorter"),
    )
    return most_common_sizes(
        count_images_per_year(posts, images.withColumn("sides", side_lengths), "sides")
    )


def most_common_sizes(counts: DataFrame) -> DataFrame:
    """Build the size report from one ``images`` count per ``year`` and ``sides`` struct (``longer``, ``shorter``)."""
    sizes = counts.withColumn("image_size", size_label("sides.longer", "sides.shorter"))
    top_sizes = sizes.groupBy(year_start("year").alias("date_published")).agg(
        most_frequent("image_size", "images").alias("image_size"),
        F.max("images").alias("count"),
    )
    return top_sizes.withColumn("row_number", lit(1).cast("long"))


def lens_settings_by_year(
    posts: DataFrame,
    images: DataFrame,
    years: Sequence[int] = YEARS,
    min_images: int = MIN_SETTING_IMAGES,
) -> DataFrame:
    """Count images per year for each common focal length, exposure time and aperture, with its numeric value."""
    settings = images.select(
        "post_id", *(col(f"exif_{setting}").alias(setting) for setting in LENS_SETTINGS)
    )
    with_year = with_post_columns(
        settings.dropna(how="all", subset=LENS_SETTINGS), posts, publication_year()
    )
    unpivoted = with_year.unpivot("year", LENS_SETTINGS, "setting", "value").dropna(
        subset="value"
    )
    return lens_setting_cells(unpivoted.withColumn("images", lit(1)), years, min_images)


def lens_setting_cells(
    counts: DataFrame,
    years: Sequence[int] = YEARS,
    min_images: int = MIN_SETTING_IMAGES,
) -> DataFrame:
    """Build the lens report from partial ``images`` counts with a ``setting``, its ``value`` and a ``year``."""
    matrix = pivot_image_counts(counts, ["setting", "value"], years, min_images)
    return year_cells(matrix, ["setting", "value", "total"], years, "images").select(
        "setting",
        "value",
        "year",
        parse_ratio(col("value")).alias("number"),
        "images",
        "total",
    )


def top_tags(
    posts: DataFrame, k: int = NUM_TOP_TAGS, excluded: Sequence[str] = SERVICE_TAGS
) -> DataFrame:
    """Return the ``k`` most used tags per year with their ``uses`` and ``rank``, including ties."""
    return top_k_with_ties(tag_counts(posts, excluded), ["year"], "uses", k)


def top_tags_matrix(
    posts: DataFrame,
    years: Sequence[int] = YEARS,
    k: int = NUM_TOP_TAGS,
    excluded: Sequence[str] = SERVICE_TAGS,
) -> DataFrame:
    """Pivot the top tags by year. A cell is 0 if the tag is not in that year's top ``k``, even if it was used."""
    return top_tags(posts, k, excluded).groupBy("tag").agg(*year_columns("uses", years))


def top_tags_grid(
    posts: DataFrame, k: int = NUM_TOP_TAGS, excluded: Sequence[str] = SERVICE_TAGS
) -> DataFrame:
    """Return one row per top tag and year that has top tags, for charting. Counts for the null year are always 0."""
    ranked_tags = top_tags(posts, k, excluded).withColumn(
        "year", format_year(col("year"))
    )
    # The number of years is bounded, so the array stays small. The struct stops collect_set dropping the null year.
    years = ranked_tags.agg(collect_set(struct("year"))).scalar()
    grid = (
        ranked_tags.select("tag")
        .distinct()
        .withColumn("years", years)
        .select("tag", inline("years"))
    )
    return grid.join(ranked_tags, ["tag", "year"], "left").select(
        "tag", "year", coalesce("uses", lit(0)).alias("tags_count"), "rank"
    )
