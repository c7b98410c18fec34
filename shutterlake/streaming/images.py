"""Streaming jobs for image records. Records arrive in ascending ``record_id`` order, so the earliest is seen first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from shutterlake.ingest import merge
from shutterlake.ingest.records import posts_meant_by, save_images
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.operators.joins import skew_safe_join, semi_join_batch, anti_join_table
from shutterlake.reports.facts import count_images_per_year
from shutterlake.reports.yearly import MIN_SETTING_IMAGES, YEARS, pivot_image_counts
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import IMAGE_KEY, INT, LONG, STRING, columns
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table, publish
from shutterlake.streaming.job import StreamJob

ALREADY_STORED = "already_stored"
DUPLICATE = "duplicate"

OUTCOMES_SCHEMA = columns(
    record_id=LONG, post_id=LONG, url=STRING, outcome=STRING, stored_size=LONG
)
COUNTED_IMAGES_SCHEMA = columns(post_id=LONG, url=STRING, exif_iso=STRING)


class ImageAppender(StreamJob):
    """Appends image records to the store's image table, deduplicated by post and URL.

    Each appended image keeps its ``record_id``. Every record's outcome can therefore be derived from the table,
    so a replayed batch produces the same outcomes.
    """

    def __init__(self, store: Store):
        super().__init__(store.folder)
        self.store = store
        self.outcomes = Table(
            store.spark,
            f"{store.folder}/image_record_outcomes",
            OUTCOMES_SCHEMA,
            order=["record_id"],
            bucketed=True,
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        posts = posts_meant_by(batch, self.store)
        save_images(self.store, batch, posts, label)

        records = anti_join_table(
            batch.select("record_id", *IMAGE_KEY).distinct(),
            self.outcomes.find(batch),
            ["record_id"],
        )
        stored = semi_join_batch(self.store.images.find(batch), batch, IMAGE_KEY)
        stored = stored.selectExpr(
            *IMAGE_KEY, "record_id AS stored_by", "file_size AS stored_size"
        )
        outcome = coalesce(
            "reason",
            when(isnull("stored_by"), ALREADY_STORED)
            .when(col("stored_by") == col("record_id"), merge.INSERTED)
            .otherwise(DUPLICATE),
        )
        validated = skew_safe_join(
            merge.validate_image_records(records, posts), stored, IMAGE_KEY, "left"
        )
        self.outcomes.draft_addition(
            materialize(validated.withColumn("outcome", outcome)), label
        ).publish()

    def result(self) -> DataFrame:
        """Return each record's ``outcome`` and the stored file size of its image."""
        return self.outcomes.read()


class IsoReportJob(StreamJob):
    """Incrementally maintains the ISO-by-year report. The initial ``images`` are counted once, then each batch is added.

    The first batch also copies their keys into a bucketed table, so later batches look up only the posts they reference.
    """

    def __init__(
        self,
        folder: str,
        posts: DataFrame,
        images: DataFrame,
        years: Sequence[int] = YEARS,
        min_images: int = MIN_SETTING_IMAGES,
    ):
        super().__init__(folder)
        spark = posts.sparkSession
        self.posts = posts
        self.years = years
        self.min_images = min_images
        table_options = {
            "schema": COUNTED_IMAGES_SCHEMA,
            "order": IMAGE_KEY,
            "bucketed": True,
        }
        self.stored = Table(
            spark, f"{folder}/starting_images", initial=images, **table_options
        )
        self.counted = Table(spark, f"{folder}/counted_images", **table_options)
        self.counts = Table(
            spark,
            f"{folder}/iso_counts",
            columns(exif_iso=STRING, year=INT, images=LONG),
            initial=count_images_per_year(posts, images, "exif_iso"),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        if not self.stored.exists():
            self.stored.compact()
        existing = run_concurrently(
            batch.sparkSession,
            lambda: self.stored.find(batch),
            lambda: self.counted.find(batch),
        )
        new_images = materialize(
            merge.find_new_image_records(
                batch, self.posts, DataFrame.union(*existing)
            ).to(COUNTED_IMAGES_SCHEMA)
        )
        draft = self.counted.draft_addition(new_images, label)
        # Write the counts first: until the images are also published, a replay finds the same new images and skips this step.
        if not self.counts.has(label):
            batch_counts = count_images_per_year(self.posts, draft.added, "exif_iso")
            grouped = self.counts.read().union(batch_counts).groupBy("exif_iso", "year")
            self.counts.replace(grouped.agg(F.sum("images").alias("images")), label)
        draft.publish()
        publish(self.result(), f"{self.folder}/iso_report")

    def result(self) -> DataFrame:
        return pivot_image_counts(
            self.counts.read(), ["exif_iso"], self.years, self.min_images
        )
