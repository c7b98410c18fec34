"""A denormalized table of the store that analysts can query without joins or parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shutterlake.functions.text import parse_ratio
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    blog_host,
    publication_year,
    with_post_columns,
)

SETTING_COLUMNS = {
    "focal_mm": "exif_focal_length",
    "exposure_seconds": "exif_exposure_time",
    "f_number": "exif_aperture_value",
    "iso": "exif_iso",
}
POST_DETAIL_COLUMNS = ["title", "date_published", "tags"]
IMAGE_DETAIL_COLUMNS = [
    "file_size",
    "width",
    "height",
    CAMERA_MODEL_COLUMN,
    "exif_date_time",
]


def photo_table(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per image with its post details, numeric camera settings and publication ``year``."""
    return with_post_columns(
        images, posts, col("url").alias("post_url"), blog_host(), *POST_DETAIL_COLUMNS
    ).select(
        col("id").alias("image_id"),
        col("url").alias("image_url"),
        "post_id",
        "post_url",
        "blog",
        *POST_DETAIL_COLUMNS,
        *IMAGE_DETAIL_COLUMNS,
        *(
            parse_ratio(col(exif_column)).alias(alias)
            for alias, exif_column in SETTING_COLUMNS.items()
        ),
        publication_year(),
    )
