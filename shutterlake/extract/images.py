"""Extract sizes and camera metadata from downloaded image files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, when

from shutterlake.extract.image_headers import describe
from shutterlake.functions.dates import parse_capture_time
from shutterlake.functions.text import blank_to_null
from shutterlake.operators.joins import skew_safe_join, prefilter_by_keys
from shutterlake.operators.payloads import parse_payloads
from shutterlake.sources.schemas import EXIF_COLUMNS, IMAGE_VALUES, INT, STRING, columns

OK = "ok"
MISSING_BLOB = "missing_blob"
UNREADABLE_IMAGE = "unreadable_image"

_HEADER_SCHEMA = columns(
    format=STRING, width=INT, height=INT, **dict.fromkeys(EXIF_COLUMNS, STRING)
)


def read_headers(files: DataFrame, with_exif: bool = True) -> DataFrame:
    """Replace ``content`` with ``status``, ``format``, ``file_size``, ``width``, ``height`` and raw EXIF strings."""
    files_with_size = files.withColumn("file_size", length("content").cast("long"))
    headers = parse_payloads(
        files_with_size,
        "content",
        partial(describe, with_exif=with_exif),
        _HEADER_SCHEMA,
    )
    status = (
        when(isnull("file_size"), MISSING_BLOB)
        .when(isnull("format"), UNREADABLE_IMAGE)
        .otherwise(OK)
    )
    headers = headers.withColumn("status", status)
    return headers if with_exif else headers.drop(*EXIF_COLUMNS)


def nullify_blank_exif(df: DataFrame) -> DataFrame:
    """Replace blank EXIF strings with null, leaving the capture time as a string."""
    return df.withColumns({name: blank_to_null(col(name)) for name in EXIF_COLUMNS})


def clean_exif(df: DataFrame) -> DataFrame:
    """Replace blank EXIF strings with null and parse the capture time to a timestamp (null if invalid)."""
    cleaners = {
        **dict.fromkeys(EXIF_COLUMNS, blank_to_null),
        "exif_date_time": parse_capture_time,
    }
    return df.withColumns({name: clean(col(name)) for name, clean in cleaners.items()})


def extract_file_metadata(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each file's ``url``, ``extra_columns``, ``status`` and image metadata (null unless the status is ok)."""
    headers = clean_exif(read_headers(files.select("url", *extra_columns, "content")))
    metadata = headers.withColumn(
        "file_size", when(col("status") == OK, col("file_size"))
    )
    return metadata.select("url", *extra_columns, "status", *IMAGE_VALUES.names)


def join_file_metadata(image_refs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join ``metadata`` to ``image_refs`` on ``url``. Unmatched rows get the status ``missing_blob``."""
    return skew_safe_join(image_refs, metadata, ["url"], "left").fillna(
        {"status": MISSING_BLOB}
    )


def measure(image_refs: DataFrame, files: DataFrame) -> DataFrame:
    """Enrich ``image_refs`` with file metadata, parsing each referenced file only once."""
    return join_file_metadata(
        image_refs, extract_file_metadata(prefilter_by_keys(files, image_refs, ["url"]))
    )
