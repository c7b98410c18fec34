"""Change tracking for batches of scraped records: post version history and incrementally maintained counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from shutterlake.ingest.merge import find_new_image_records
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.operators.joins import semi_join_batch, anti_join_table
from shutterlake.operators.ranking import latest_per_key
from shutterlake.operators.runs import collapse_runs
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    count_images_per_year,
    publication_year,
)
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import (
    IMAGE_KEY,
    TIMESTAMP,
    INT,
    LONG,
    POST_VALUES,
    RECORD_ORDER,
    STRING,
    columns,
)
from shutterlake.sources.table import Table

DELTA_COLUMNS = ["images_before", "moved_out", "moved_in", "added"]
CAMERA_COUNTS_SCHEMA = columns(
    exif_camera_model=STRING,
    year=INT,
    **dict.fromkeys(DELTA_COLUMNS, LONG),
    images_after=LONG,
)
COUNTED_YEARS_SCHEMA = columns(
    url=STRING, year=INT, scraped_at=TIMESTAMP, record_id=LONG
)
COUNTED_CAMERAS_SCHEMA = columns(post_id=LONG, url=STRING, exif_camera_model=STRING)


def build_post_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of posts: one row per version, with its validity interval."""
    # Deduplicate first so that duplicate records neither inflate the counts nor skew a slice.
    unique_records = records.filter(isnotnull("url")).distinct()
    return collapse_runs(
        unique_records, "url", *RECORD_ORDER, POST_VALUES.names
    ).selectExpr(
        "url",
        "run AS version",
        "value.*",
        "started AS valid_from",
        "next_started AS valid_to",
        "rows AS records",
    )


def refresh_camera_counts(
    folder: str,
    posts: DataFrame,
    images: DataFrame,
    post_records: DataFrame,
    image_records: DataFrame,
) -> DataFrame:
    """Incrementally update the image counts per camera and year in ``folder`` from a batch, and return them.

    ``posts`` and ``images`` are fully aggregated only on the first run. After that, state tables in the folder track
    each counted image and the year and record each post is counted under. Updates are therefore idempotent: a record
    is applied once, whichever batches contain it. A batch that produces no deltas leaves the counts table unchanged.
    """
    spark = posts.sparkSession
    counts = Table(spark, f"{folder}/camera_counts", CAMERA_COUNTS_SCHEMA)
    years = Table(spark, f"{folder}/counted_years", COUNTED_YEARS_SCHEMA, key=["url"])
    cameras = Table(
        spark, f"{folder}/counted_cameras", COUNTED_CAMERAS_SCHEMA, order=IMAGE_KEY
    )
    if not counts.exists():
        post_years = posts.select("url", publication_year())
        run_concurrently(
            spark, lambda: years.replace(post_years), lambda: cameras.replace(images)
        )
        initial_counts = count_images_per_year(
            posts, images, CAMERA_MODEL_COLUMN
        ).select(CAMERA_MODEL_COLUMN, "year", lit("images_before"), "images")
        counts.replace(_aggregate_deltas(initial_counts))
    years.catch_up(counts)
    cameras.catch_up(counts)

    edits = materialize(_find_newer_edits(years.read(), post_records))
    new_images = materialize(
        find_new_image_records(image_records, posts, cameras.read())
    )
    parent_posts = posts.select(col("id").alias("post_id"), "url", publication_year())
    parent_posts = materialize(semi_join_batch(parent_posts, new_images, ["post_id"]))
    # A post that was stored outside these batches is tracked from its first counted image onward.
    untracked_posts = anti_join_table(parent_posts, years.read(), ["url"]).join(
        edits, "url", "left_anti"
    )
    post_years, label = (
        edits.unionByName(untracked_posts, allowMissingColumns=True),
        uuid.uuid4().hex,
    )
    drafts = run_concurrently(
        spark,
        lambda: years.draft_addition(post_years, label),
        lambda: cameras.draft_addition(new_images, label),
    )
    final_years = (
        parent_posts.drop("year").join(drafts[0].rows, "url").select("post_id", "year")
    )
    added = new_images.join(final_years, "post_id").selectExpr(
        CAMERA_MODEL_COLUMN, "year", "'added'", "1"
    )
    deltas = _year_change_deltas(posts, edits, cameras.read()).union(added)
    deltas = materialize(deltas.filter(isnotnull(CAMERA_MODEL_COLUMN)))
    if not deltas.isEmpty():
        nonzero_counts = counts.read().filter("images_after > 0")
        previous_counts = nonzero_counts.select(
            CAMERA_MODEL_COLUMN, "year", lit("images_before"), "images_after"
        )
        counts.replace(_aggregate_deltas(previous_counts.union(deltas)), label)
    for draft in drafts:
        draft.publish()
    return counts.read()


def _find_newer_edits(years: DataFrame, records: DataFrame) -> DataFrame:
    """Return each URL's latest record unless it is no newer than the counted one, with ``year`` and ``old_year``."""
    edits = records.filter(isnotnull("url")).select(
        "url", publication_year(), *RECORD_ORDER
    )
    counted = years.selectExpr(
        "url", "year AS old_year", "(scraped_at, record_id) AS counted"
    )
    latest = latest_per_key(edits, ["url"], RECORD_ORDER).join(
        semi_join_batch(counted, edits, ["url"]), "url", "left"
    )
    return latest.filter("counted IS NULL OR (scraped_at, record_id) > counted")


def _year_change_deltas(
    posts: DataFrame, edits: DataFrame, counted_images: DataFrame
) -> DataFrame:
    """Emit a ``moved_out`` and a ``moved_in`` delta row for each counted image whose post changed year."""
    year_changes = edits.filter("NOT old_year <=> year").join(
        posts.selectExpr("url", "id AS post_id"), "url"
    )
    moved_images = counted_images.join(
        materialize(year_changes.select("post_id", "old_year", "year")), "post_id"
    )
    return moved_images.selectExpr(
        CAMERA_MODEL_COLUMN, "stack(2, old_year, 'moved_out', year, 'moved_in')", "1"
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = [
        expr(f"sum(if(movement = '{name}', images, 0)) AS {name}")
        for name in DELTA_COLUMNS
    ]
    totals = (
        deltas.toDF(CAMERA_MODEL_COLUMN, "year", "movement", "images")
        .groupBy(CAMERA_MODEL_COLUMN, "year")
        .agg(*sums)
    )
    return totals.withColumn(
        "images_after", expr("images_before - moved_out + moved_in + added")
    )
