"""Explicit schemas for the input tables and the store. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
STRING_ARRAY = ArrayType(STRING)


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _image_values_schema(capture_time: DataType) -> StructType:
    return columns(
        file_size=LONG,
        width=INT,
        height=INT,
        exif_camera_model=STRING,
        exif_focal_length=STRING,
        exif_exposure_time=STRING,
        exif_date_time=capture_time,
        exif_aperture_value=STRING,
        exif_iso=STRING,
    )


POST_VALUES = columns(
    title=STRING, date_published=TIMESTAMP, date_modified=TIMESTAMP, tags=STRING_ARRAY
)
IMAGE_VALUES = _image_values_schema(capture_time=TIMESTAMP)
EXIF_COLUMNS = [name for name in IMAGE_VALUES.names if name.startswith("exif_")]
IMAGE_KEY = ["post_id", "url"]

POSTS = columns(columns(id=LONG, url=STRING), POST_VALUES)
IMAGES = columns(columns(id=LONG, post_id=LONG, url=STRING), IMAGE_VALUES)
REJECTS = columns(stage=STRING, url=STRING, reason=STRING, affected=LONG)

SITES = columns(site_id=LONG, base_url=STRING, from_year=INT, from_month=INT)
REQUESTS = columns(request_id=LONG, site_id=LONG, post_url=STRING, image_url=STRING)
PAGES = columns(
    fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT, html=STRING
)
FILES = columns(url=STRING, fetched_at=TIMESTAMP, content=BINARY)
POST_RECORDS = columns(
    columns(record_id=LONG, scraped_at=TIMESTAMP, url=STRING), POST_VALUES
)
IMAGE_RECORDS = columns(
    columns(record_id=LONG, scraped_at=TIMESTAMP, post_id=LONG, url=STRING),
    _image_values_schema(capture_time=STRING),
)
CACHE_MANIFEST = columns(url=STRING, file_name=STRING)
PAGE_MANIFEST = columns(
    fetch_id=LONG, url=STRING, fetched_at=TIMESTAMP, file_name=STRING, charset=STRING
)

# Ordering columns that determine the latest version of a post.
FETCH_ORDER = ["fetched_at", "fetch_id"]
RECORD_ORDER = ["scraped_at", "record_id"]

# Lineage columns maintained by every store writer: a post's latest fetch and record, and an image's source record.
POST_ORIGINS = columns(
    fetched_at=TIMESTAMP, fetch_id=LONG, scraped_at=TIMESTAMP, record_id=LONG
)
STORED_POSTS = columns(POSTS, POST_ORIGINS)
STORED_IMAGES = columns(IMAGES, record_id=LONG)
PENDING_IMAGES = columns(post_id=LONG, url=STRING, reason=STRING)
