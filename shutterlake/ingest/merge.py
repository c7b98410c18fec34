"""Rules for merging new data into the store.

Posts are upserted by URL: the latest version overwrites all values, including with nulls, and the id
is preserved. Conflicts between fetches and records are resolved by timestamp.
Images are keyed by post and URL and are insert-only: the first write wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shutterlake.extract.images import clean_exif
from shutterlake.operators.joins import skew_safe_join, semi_join_batch
from shutterlake.operators.keys import IdRange, with_fresh_ids
from shutterlake.operators.ranking import earliest_per_key, latest_per_key
from shutterlake.sources.schemas import (
    IMAGE_KEY,
    IMAGE_VALUES,
    POST_ORIGINS,
    POST_VALUES,
    STORED_POSTS,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
NULL_KEY = "null_key"
UNKNOWN_POST = "unknown_post"


def match_posts(
    stored: DataFrame, versions: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the merged row for each non-null URL in ``versions``, with its ``action`` and the existing ``stored`` row.

    Pass only the stored posts that match the versions. In the result, ``stored`` is a struct that is null for a new
    post. ``order`` names the timestamp and id columns of ``versions``. A late-arriving version that is older than the
    source of a stored post never overwrites its values.
    """
    versions = versions.filter(isnotnull("url")).select(
        "url", *POST_VALUES.names, *order
    )
    existing = stored.to(STORED_POSTS).select("url", struct("*").alias("stored"))
    matched = latest_per_key(versions, ["url"], order).join(existing, "url", "left")

    time_column, id_column = order
    should_update_origin = (
        f"({time_column}, {id_column}) >= (stored.{time_column}, stored.{id_column})"
    )
    should_update_values = f"{should_update_origin} AND ({time_column} < greatest(stored.fetched_at, stored.scraped_at)) IS NOT TRUE"
    merged = matched.selectExpr(
        "url",
        "stored",
        *(
            f"if({should_update_values}, {name}, stored.{name}) AS {name}"
            for name in POST_VALUES.names
        ),
        *(
            f"if({should_update_origin}, {name}, stored.{name}) AS {name}"
            for name in order
        ),
        *(f"stored.{name}" for name in POST_ORIGINS.names if name not in order),
    )
    action = (
        when(isnull("stored"), INSERTED)
        .when(_matches_stored(POST_VALUES.names), UNCHANGED)
        .otherwise(UPDATED)
    )
    return merged.withColumn("action", action)


def with_post_ids(matched: DataFrame, taken: IdRange) -> DataFrame:
    """Materialize the matched posts, keeping each stored ``id`` and assigning the next free ids to new posts."""
    with_ids = with_fresh_ids(matched, ["url"], taken, new=isnull("stored"))
    return with_ids.withColumn("id", coalesce("stored.id", "id"))


def stored_posts(matched: DataFrame) -> DataFrame:
    """Return the ``id`` and ``url`` of the matched posts that already exist in the store."""
    return matched.select("stored.id", "url").dropna()


def filter_changed_posts(matched: DataFrame) -> DataFrame:
    """Return the matched posts that need writing, including those where only the origin columns changed."""
    return matched.filter(
        (col("action") != UNCHANGED) | ~_matches_stored(POST_ORIGINS.names)
    )


def _matches_stored(column_names: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} <=> stored.{name}" for name in column_names))


def find_invalid_post_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated records with a null URL, with the reject ``reason``."""
    return (
        records.filter(isnull("url"))
        .dropDuplicates(["record_id"])
        .withColumn("reason", lit(NULL_KEY))
    )


def validate_image_records(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Add a reject ``reason`` column, which is null for valid records."""
    has_null_key = isnull("post_id") | isnull("url")
    existing_ids = _find_existing_post_ids(posts, records).withColumn(
        "known", lit(True)
    )
    reason = when(has_null_key, NULL_KEY).when(isnull("known"), UNKNOWN_POST)
    return skew_safe_join(records, existing_ids, ["post_id"], "left").select(
        *records.columns, reason.alias("reason")
    )


def find_invalid_image_records(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the deduplicated records with a null key or an unknown post, with the reject ``reason``."""
    return (
        validate_image_records(records, posts)
        .dropna(subset="reason")
        .dropDuplicates(["record_id"])
    )


def find_new_image_records(
    records: DataFrame, posts: DataFrame, images: DataFrame
) -> DataFrame:
    """Return the first record of each image that has a known post and is not in ``images``, with cleaned EXIF values."""
    earliest = earliest_per_key(
        records.dropna(subset=IMAGE_KEY).drop("scraped_at"), IMAGE_KEY, ["record_id"]
    )
    valid_records = skew_safe_join(
        earliest, _find_existing_post_ids(posts, records), ["post_id"], "left_semi"
    )
    new_records = valid_records.join(
        semi_join_batch(images, records, IMAGE_KEY), IMAGE_KEY, "left_anti"
    )
    return clean_exif(new_records).select(*IMAGE_KEY, "record_id", *IMAGE_VALUES.names)


def _find_existing_post_ids(posts: DataFrame, records: DataFrame) -> DataFrame:
    return semi_join_batch(
        posts.select(col("id").alias("post_id")), records, ["post_id"]
    )


def with_image_ids(
    images: DataFrame, taken: IdRange, new: Column | None = None
) -> DataFrame:
    """Materialize the images, assigning the next free ``id`` to each row that matches ``new`` (all rows by default)."""
    return with_fresh_ids(images, IMAGE_KEY, taken, new)
