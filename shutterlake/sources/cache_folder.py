"""Readers for a crawler's download cache: many small files and a manifest that maps each URL to its file."""

from __future__ import annotations

import errno
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from shutterlake.extract.charsets import decode_page
from shutterlake.sources.folders import Folder
from shutterlake.sources.schemas import CACHE_MANIFEST, FILES, PAGES

# A task emits an Arrow batch once it has buffered this many bytes of file content.
BATCH_BYTES = 32 << 20


def read_manifest(
    spark: SparkSession, path: str, schema: StructType = CACHE_MANIFEST
) -> DataFrame:
    """Read the Parquet manifest, which maps each ``url`` to a ``file_name`` relative to the cache folder."""
    return spark.read.schema(schema).parquet(path)


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a URI that Arrow file systems accept."""
    return quote(re.sub(r"^s3[an]:", "s3:", Folder(spark, folder).uri()), safe="/:@")


def read_cache(manifest: DataFrame, folder: str) -> DataFrame:
    """Return each manifest ``url`` with its file's ``content``, which is null if the file is missing."""
    with_content = _with_file_contents(
        _repartition_manifest(manifest, "url"),
        folder,
        FILES["content"],
        lambda content, _: content,
    )
    return with_content.select("url", "content")


def read_page_cache(manifest: DataFrame, folder: str) -> DataFrame:
    """Return one row per ``fetch_id`` with its ``html`` decoded from any charset, or null if the file is missing."""
    fetches = _repartition_manifest(manifest, "fetch_id").dropDuplicates(["fetch_id"])
    pages = _with_file_contents(
        fetches,
        folder,
        PAGES["html"],
        lambda content, entry: decode_page(content, entry["charset"]),
    )
    return pages.select("fetch_id", "url", "fetched_at", "html")


def _repartition_manifest(manifest: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``. The manifest is far smaller than its files, so its size must not set the parallelism."""
    spark = manifest.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return manifest.repartition(num_partitions, key)


def _with_file_contents(
    manifest: DataFrame,
    folder: str,
    field: StructField,
    convert: Callable[[bytes, dict], bytes | str],
) -> DataFrame:
    """Add ``field`` as a column, computed as ``convert(file_content, entry)`` for each manifest entry.

    Each task opens the files listed in its partition of the manifest. Spark's ``binaryFile`` source would instead
    list the whole cache on one machine, shuffle the contents to join them to their URLs, and drop empty files.
    """
    uri = to_arrow_uri(manifest.sparkSession, folder)
    arrow_type = to_arrow_type(field.dataType)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)

        def load_content(entry: dict) -> bytes | str | None:
            content = _read_file(filesystem, root, entry["file_name"])
            return None if content is None else convert(content, entry)

        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, entry in enumerate(batch.to_pylist(), start=1):
                contents.append(load_content(entry))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        field.name, pa.array(contents, arrow_type)
                    )
                    contents, buffered_bytes = [], 0

    return manifest.mapInArrow(read_files, StructType([*manifest.schema, field]))


def _read_file(
    filesystem: FileSystem, root: str, file_name: str | None
) -> bytes | None:
    """Read a cached file, or return None if the cache has no such file. Storage errors propagate so Spark retries."""
    if not file_name or "\0" in file_name or ".." in file_name.split("/"):
        return None
    path = f"{root}/{file_name}"
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, NotADirectoryError):
        return None
    except OSError as error:
        if (
            error.errno == errno.ENAMETOOLONG
            or filesystem.get_file_info(path).type == FileType.Directory
        ):
            return None
        raise
