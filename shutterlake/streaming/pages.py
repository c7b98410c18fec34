"""Streaming jobs that ingest fetched pages and match their images with late-arriving downloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, least, lit
from pyspark.sql.streaming import StreamingQuery

from shutterlake.extract.images import OK, extract_file_metadata, read_headers
from shutterlake.extract.pages import PagePart, parse_fetches, extract_post_images
from shutterlake.extract.profile import DEFAULT_PROFILE, SiteProfile
from shutterlake.functions.dates import seconds_between
from shutterlake.ingest.crawl import (
    IMAGE_STAGE,
    Crawl,
    prepare_everything,
    retry_images,
)
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.operators.joins import (
    skew_safe_join,
    new_key_lower_bound_filter,
    semi_join_batch,
    anti_join_table,
)
from shutterlake.operators.ranking import latest_per_key
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    total_bytes,
    with_image_totals,
    with_post_columns,
)
from shutterlake.session import (
    rebind_to_session,
    materialize_in_small_batches,
    empty_dataframe,
)
from shutterlake.sources.downloads import LISTING, Downloads
from shutterlake.sources.folders import materialize, working_space
from shutterlake.sources.schemas import (
    FILES,
    IMAGE_VALUES,
    TIMESTAMP,
    INT,
    PAGES,
    POSTS,
    STRING,
    columns,
)
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table
from shutterlake.streaming.job import StreamJob

WAITING, STORED = "waiting", "stored"
# Unprocessed download files are selected by modification time; this caps the distinct timestamps per step.
TIMES_PER_STEP = 10_000

FILE_METADATA_SCHEMA = columns(
    columns(url=STRING, fetched_at=TIMESTAMP, status=STRING), IMAGE_VALUES
)
ARRIVED_FILES_SCHEMA = columns(
    image_url=STRING, status=STRING, file_at=TIMESTAMP, width=INT, height=INT
)
MATCHES_SCHEMA = columns(
    columns(post_url=STRING, wanted_at=TIMESTAMP), ARRIVED_FILES_SCHEMA
)
MATCH_KEY = ["post_url", "image_url"]


def _measured_files(store: Store) -> Table:
    """Return the file metadata table that the store's streams share, so each download's bytes are read only once."""
    return Table(
        store.spark,
        f"{store.folder}/file_metadata",
        FILE_METADATA_SCHEMA,
        key=["url"],
        bucketed=True,
    )


def _take_in_files(store: Store, files: DataFrame, label: str = "") -> None:
    """Extract and upsert the metadata of new files, and store the pending images that reference them. Idempotent."""
    metadata_table = _measured_files(store)
    incoming = materialize_in_small_batches(extract_file_metadata(files, "fetched_at"))
    # Prefer a successful download over a failed one, regardless of arrival order.
    candidates = incoming.withColumn("new", lit(True)).unionByName(
        metadata_table.find(incoming), allowMissingColumns=True
    )
    candidates = candidates.withColumn("usable", col("status") == OK)
    deduplicated = materialize(
        latest_per_key(candidates, ["url"], ["usable", "fetched_at", "new"]).to(
            FILE_METADATA_SCHEMA
        )
    )
    run_concurrently(
        store.spark,
        lambda: metadata_table.draft_addition(deduplicated, label).publish(),
        lambda: retry_images(
            store,
            Crawl(
                empty_dataframe(store.spark, PAGES),
                files,
                metadata=lambda _: deduplicated,
            ),
            incoming,
            label,
        ),
    )


class PageIngestJob(StreamJob):
    """Ingests incoming post pages into the store.

    An older fetch that arrives late adds its images but does not update the post. On startup, the job reads any
    unprocessed Parquet files in ``downloads`` and stores the pending images that reference them. If there are no such
    files, startup costs a single file listing.
    """

    def __init__(
        self,
        store: Store,
        downloads: Downloads | None = None,
        profile: SiteProfile = DEFAULT_PROFILE,
    ):
        super().__init__(store.folder)
        self.store = store
        self.downloads = downloads
        self.profile = profile
        self.seen = Table(store.spark, f"{store.folder}/seen_downloads", LISTING)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        if self.downloads:
            with working_space(self.store.spark):
                self._take_in_new_downloads()
        return super().start(stream, interval)

    def apply(self, batch: DataFrame, label: str) -> None:
        # The pending images table is published last, so it serves as the batch's commit marker.
        if not self.store.awaited.has(label):
            # Use the store's session: the stream's small reader batch size would also apply to intermediate tables.
            pages = rebind_to_session(self.store.spark, batch)
            crawl = Crawl(
                pages,
                empty_dataframe(self.store.spark, FILES),
                self.profile,
                _measured_files(self.store).find,
            )
            prepare_everything(self.store, crawl, label).publish()

    def _take_in_new_downloads(self) -> None:
        """Ingest unprocessed download files in steps, so an interruption loses only the current step.

        Modification times are tracked per file, because an old file may be moved in late.
        """
        listing, has_more = self.downloads.listing(), True
        while has_more:
            unprocessed_files = listing.join(
                self.seen.read(), LISTING.names, "left_anti"
            )
            oldest = (
                unprocessed_files.select("written")
                .distinct()
                .orderBy("written")
                .take(TIMES_PER_STEP)
            )
            if timestamps := [row.written for row in oldest]:
                _take_in_files(self.store, self.downloads.written_at(timestamps))
                remaining = unprocessed_files.filter(col("written") > timestamps[-1])
                self.seen.replace(listing.join(remaining, LISTING.names, "left_anti"))
            has_more = len(timestamps) == TIMES_PER_STEP

    def result(self) -> DataFrame:
        """Return the posts inserted or updated by the stream, with totals over all their images."""
        posts = self.store.posts.read().dropna(subset="fetch_id").select(POSTS.names)
        totals = {
            "images": count("*"),
            "image_bytes": total_bytes(),
            "with_camera": count(CAMERA_MODEL_COLUMN),
        }
        return with_image_totals(posts, self.store.images.read(), **totals).drop("id")


class ImageBackfillJob(StreamJob):
    """Backfills the store's images as their downloads arrive, without re-reading any pages.

    File metadata is persisted, so :class:`PageIngestJob` can look it up for pages that arrive later.
    """

    def __init__(self, store: Store, starting_images: DataFrame):
        super().__init__(store.folder)
        self.store = store
        self.starting_images = starting_images

    def apply(self, batch: DataFrame, label: str) -> None:
        _take_in_files(self.store, rebind_to_session(self.store.spark, batch), label)

    def result(self) -> DataFrame:
        """Return each referenced image not in the initial table, with its ``outcome`` and, if stored, its metadata."""
        images = self.store.images.read()
        initial_images = self.starting_images
        in_new_id_range = new_key_lower_bound_filter(images, initial_images, "id")
        added = (
            images.filter(in_new_id_range)
            .join(initial_images.filter(in_new_id_range), "id", "anti")
            .withColumn("outcome", lit(STORED))
        )
        reasons = (
            self.store.rejects.read()
            .filter(col("stage") == IMAGE_STAGE)
            .selectExpr("url", "reason AS outcome")
        )
        outcomes = added.unionByName(
            skew_safe_join(self.store.awaited.read(), reasons, ["url"]),
            allowMissingColumns=True,
        )
        with_post_url = with_post_columns(
            outcomes, self.store.posts.read(), col("url").alias("post_url")
        )
        return with_post_url.selectExpr(
            "post_url", "url AS image_url", "outcome", *IMAGE_VALUES.names
        )


def union_pages_and_files(
    pages: DataFrame, files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Parse the payloads of both streams and union them. Rows with a ``post_url`` are image references; the rest are files."""
    post_images = extract_post_images(
        parse_fetches(pages, PagePart.IMAGES, profile), profile
    )
    image_refs = post_images.select(*MATCH_KEY, col("fetched_at").alias("wanted_at"))
    file_headers = read_headers(files, with_exif=False).withColumnsRenamed(
        {"url": "image_url", "fetched_at": "file_at"}
    )
    return image_refs.unionByName(
        file_headers.select(ARRIVED_FILES_SCHEMA.names), allowMissingColumns=True
    )


class LateFileMatchJob(StreamJob):
    """Matches image references with their downloads, in either arrival order. Consumes :func:`union_pages_and_files`.

    A stream-stream join emits an unmatched row only after the watermark expires it. Nothing expires here,
    so both sides are persisted in tables, where a pending image stays visible until its file arrives.

    Matches are looked up by post, and only pending matches are looked up by file. The cost of a batch therefore depends
    only on its own rows, even for a hot key such as a button image that appears in every earlier post.
    """

    def __init__(self, folder: str, spark: SparkSession):
        super().__init__(folder)
        self.files = Table(
            spark,
            f"{folder}/arrived_files",
            ARRIVED_FILES_SCHEMA,
            order=["image_url"],
            bucketed=True,
        )
        self.matches = Table(
            spark,
            f"{folder}/image_matches",
            MATCHES_SCHEMA,
            key=MATCH_KEY,
            bucketed=True,
        )
        self.waiting = Table(
            spark,
            f"{folder}/waiting_matches",
            MATCHES_SCHEMA,
            key=["image_url", "post_url"],
            initial=self.matches.read().filter(col("status") == WAITING),
            required="status",
            bucketed=True,
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        spark, batch = batch.sparkSession, materialize(batch)
        image_refs = batch.filter(isnotnull("post_url"))
        incoming_files = batch.filter(isnull("post_url"))
        existing_files, existing_matches, resolved_matches = run_concurrently(
            spark,
            lambda: materialize(self.files.find(batch)),
            lambda: semi_join_batch(
                self.matches.find(image_refs), image_refs, MATCH_KEY
            ),
            lambda: materialize(
                semi_join_batch(
                    self.waiting.find(incoming_files), incoming_files, ["image_url"]
                )
            ),
        )
        new_files = materialize(
            anti_join_table(incoming_files, existing_files, ["image_url"]).to(
                ARRIVED_FILES_SCHEMA
            )
        )

        affected_refs = (
            image_refs.unionByName(existing_matches)
            .unionByName(resolved_matches)
            .groupBy(MATCH_KEY)
        )
        affected_refs = affected_refs.agg(F.min("wanted_at").alias("wanted_at"))
        matches = skew_safe_join(
            affected_refs, existing_files.union(new_files), ["image_url"], "left"
        )
        matches = materialize(matches.fillna({"status": WAITING}))
        pending_updates = matches.filter(col("status") == WAITING).unionByName(
            resolved_matches.drop("status"), allowMissingColumns=True
        )

        # Publish the pending matches last, so a replay can still find the posts that an incoming file resolves.
        writes = {
            self.files: new_files,
            self.matches: matches,
            self.waiting: pending_updates,
        }
        drafts = run_concurrently(
            spark,
            *(partial(table.draft_addition, df, label) for table, df in writes.items()),
        )
        for draft in drafts:
            draft.publish()

    def result(self) -> DataFrame:
        """Return one row per post and image, with its status and the time spent waiting for its file."""
        wait_seconds = seconds_between(least("wanted_at", "file_at"), "file_at").alias(
            "wait_seconds"
        )
        return self.matches.read().select(
            *MATCH_KEY,
            "status",
            "wanted_at",
            "file_at",
            wait_seconds,
            "width",
            "height",
        )
