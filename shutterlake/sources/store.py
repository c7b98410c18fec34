"""The store: the post and image tables that ingest jobs maintain."""

from __future__ import annotations

import copy

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shutterlake.operators.keys import IdRange
from shutterlake.sources import schemas
from shutterlake.sources.table import Table


class Store:
    """A folder of tables: posts keyed by URL, append-only images, and ingestion failures.

    The ``posts`` and ``images`` arguments are read-only seed data for a store that has never been written to.
    ``rejects`` has one row per stage and URL, and ``awaited`` one per post image that has no usable file yet.
    Rows in both are deleted once resolved. The lookup key is ``post_id`` for images and ``url`` for the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        posts: DataFrame | None = None,
        images: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.starting_posts = posts

        def bucketed_table(name: str, schema: StructType, **options) -> Table:
            return Table(spark, f"{folder}/{name}", schema, bucketed=True, **options)

        self.posts = bucketed_table(
            "blog_posts", schemas.STORED_POSTS, key=["url"], initial=posts
        )
        self.images = bucketed_table(
            "blog_images",
            schemas.STORED_IMAGES,
            order=schemas.IMAGE_KEY,
            initial=images,
        )
        self.rejects = bucketed_table(
            "rejects", schemas.REJECTS, key=["url", "stage"], required="reason"
        )
        self.awaited = bucketed_table(
            "awaited_images",
            schemas.PENDING_IMAGES,
            key=["url", "post_id"],
            required="reason",
        )
        self.retired_ids = Table(
            spark,
            f"{folder}/retired_ids",
            schemas.columns(name=schemas.STRING, id=schemas.LONG),
        )

    def create(self) -> Store:
        """Initialize the posts and images tables from the seed data if they do not exist yet."""
        for table in (self.posts, self.images):
            if not table.exists():
                table.replace(table.read())
        return self

    def read_posts(self) -> DataFrame:
        """Read the posts without their lineage columns."""
        return self.posts.read().select(schemas.POSTS.names)

    def read_images(self) -> DataFrame:
        """Read the images without their lineage column."""
        return self.images.read().select(schemas.IMAGES.names)

    def taken_ids(self, table: Table) -> IdRange:
        """Return the range of ids allocated in the posts or images table, including the ids of pruned rows."""
        retired_rows = (
            self.retired_ids.read().collect() if self.retired_ids.exists() else []
        )
        bounds = {
            *table.bounds("id"),
            *(bound for name, bound in retired_rows if name == _table_name(table)),
        } - {None}
        return min(bounds, default=None), max(bounds, default=None)

    def retire_ids(self) -> None:
        """Record each table's minimum and maximum id before rows are deleted, so that ids are never reused."""
        bounds = [
            (_table_name(table), bound)
            for table in (self.posts, self.images)
            for bound in self.taken_ids(table)
        ]
        names, ids = zip(*bounds)
        self.retired_ids.replace(
            self.spark.createDataFrame(
                pa.table({"name": names, "id": pa.array(ids, pa.int64())})
            )
        )

    def afresh(self) -> Store:
        """Return a copy of this store that ignores existing data, so the next update is a full refresh."""
        empty_store = copy.copy(self)
        empty_store.posts, empty_store.images = (
            self.posts.afresh(),
            self.images.afresh(),
        )
        empty_store.rejects, empty_store.awaited = (
            self.rejects.afresh(),
            self.awaited.afresh(),
        )
        empty_store.retired_ids = self.retired_ids.afresh()
        return empty_store


def _table_name(table: Table) -> str:
    return table.path.rpartition("/")[2]
