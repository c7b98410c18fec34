"""The input tables of a job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shutterlake.session import empty_dataframe, get_payload_session
from shutterlake.sources import schemas
from shutterlake.sources.database import Database
from shutterlake.sources.downloads import Downloads
from shutterlake.sources.folders import Folder, resolve_output_folder
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table, get_published_folder

JDBC_PREFIX = "jdbc:"


@dataclass
class Dataset:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``.

    If the folder contains a :class:`Store`, posts, images and any imported pages are read from the store. ``folder``
    may also be a JDBC URL, which provides only posts and images, the two tables that the reports need.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def database(self) -> Database | None:
        """The source database if ``folder`` is a JDBC URL, otherwise None."""
        return (
            Database(self.spark, self.folder)
            if self.folder.startswith(JDBC_PREFIX)
            else None
        )

    @cached_property
    def sites(self) -> DataFrame:
        """One row per blog, with the start month of its archive crawl."""
        return self._read("blog_sites", schemas.SITES)

    @cached_property
    def requests(self) -> DataFrame:
        """Requests to crawl one post, one image or a blog's whole archive."""
        return self._read("crawl_requests", schemas.REQUESTS)

    @cached_property
    def pages(self) -> DataFrame:
        """The log of page fetches."""
        return self._read_payloads("crawl_pages", schemas.PAGES)

    @cached_property
    def files(self) -> DataFrame:
        """Downloaded images, one row per URL."""
        return self._read_payloads("image_files", schemas.FILES)

    @property
    def downloads(self) -> Downloads:
        """The Parquet files backing :attr:`files`."""
        return Downloads(self.spark, self._payload_folder("image_files"))

    @cached_property
    def posts(self) -> DataFrame:
        """Stored posts."""
        if self.database:
            return self.database.read_posts()
        store = Store(self.spark, self.folder)
        return (
            store.read_posts()
            if store.posts.exists()
            else self._read("blog_posts", schemas.POSTS)
        )

    @cached_property
    def images(self) -> DataFrame:
        """Stored images, one row per post and file."""
        if self.database:
            return self.database.read_images()
        store = Store(self.spark, self.folder)
        return (
            store.read_images()
            if store.images.exists()
            else self._read("blog_images", schemas.IMAGES)
        )

    @cached_property
    def post_records(self) -> DataFrame:
        """Externally scraped posts awaiting ingestion."""
        return self._read("post_records", schemas.POST_RECORDS)

    @cached_property
    def image_records(self) -> DataFrame:
        """Externally extracted image metadata awaiting cleaning and ingestion."""
        return self._read("image_records", schemas.IMAGE_RECORDS)

    def open_store(self, folder: str | None) -> Store:
        """Open the store in ``folder``. A new store is seeded with this dataset's posts and images, if any."""
        posts = self.posts if self._has("blog_posts") else None
        images = self.images if self._has("blog_images") else None
        return Store(
            self.spark, resolve_output_folder(self.spark, folder), posts, images
        )

    def starting_posts(self) -> DataFrame:
        """Return the stored posts, or an empty DataFrame if the table does not exist."""
        return (
            self.posts
            if self._has("blog_posts")
            else empty_dataframe(self.spark, schemas.POSTS)
        )

    def starting_images(self) -> DataFrame:
        """Return the stored images, or an empty DataFrame if the table does not exist."""
        return (
            self.images
            if self._has("blog_images")
            else empty_dataframe(self.spark, schemas.IMAGES)
        )

    def _has(self, table_name: str) -> bool:
        if self.database:
            return True
        return self._is_published(table_name) or Folder(self.spark, self.folder).holds(
            f"{table_name}.parquet"
        )

    def _is_published(self, table_name: str) -> bool:
        return Table(self.spark, f"{self.folder}/{table_name}", StructType()).exists()

    def _payload_folder(self, table_name: str) -> str:
        path = f"{self.folder}/{table_name}"
        return (
            get_published_folder(self.spark, path)
            if self._is_published(table_name)
            else f"{path}.parquet"
        )

    def _read_payloads(self, table_name: str, schema: StructType) -> DataFrame:
        """Scan a table in small batches. The union rebinds the result to this session and is optimized away."""
        df = (
            get_payload_session(self.spark)
            .read.schema(schema)
            .parquet(self._payload_folder(table_name))
        )
        return empty_dataframe(self.spark, schema).union(df)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
