"""Integrity constraints of the store: non-null columns, unique keys, and the foreign key from images to posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
)

from shutterlake.operators.concurrency import run_concurrently
from shutterlake.operators.joins import skew_safe_join, semi_join_batch
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import IMAGE_KEY
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table


class IntegrityError(RuntimeError):
    """Raised when a write would violate a constraint. The write is not published."""


def validate_constraints(
    store: Store,
    posts: DataFrame | None = None,
    images: DataFrame | None = None,
    found_posts: DataFrame | None = None,
    found_images: DataFrame | None = None,
) -> None:
    """Raise :class:`IntegrityError` if adding these rows to the store would violate a constraint.

    All constraints reduce to one check: every key that an added row contains or references must match exactly one row
    of the resulting tables, and a key containing a null matches no row. Posts are upserted by URL.

    Rows the caller has already looked up are not read again. ``found_posts`` has the ``id`` of any stored posts, with
    their ``url`` if known. ``found_images`` must include all stored images that share a key with an added one.
    """
    posts = store.posts.empty() if posts is None else posts
    known_posts = [
        df.select("id", "url")
        for df in (posts, store.posts.empty() if found_posts is None else found_posts)
    ]
    required_ids = (
        posts.select("id")
        if images is None
        else posts.select("id").union(images.select("post_id"))
    )

    def count_post_ids() -> DataFrame:
        other_posts = _find_rows_in_id_range(
            store.posts, required_ids.join(known_posts[1], "id", "left_anti")
        ).select("id", "url")
        posts_by_id = (
            reduce(DataFrame.union, known_posts, other_posts)
            .dropna(subset="id")
            .groupBy("id")
        )
        id_counts = posts_by_id.agg(
            greatest(size(collect_set("url")), lit(1)).alias("holders")
        )
        return _key_count_deltas("post id", required_ids, "0", "id").union(
            _key_count_deltas("post id", id_counts, "holders", "id")
        )

    def count_image_ids() -> DataFrame:
        image_ids = images.select("id").union(
            _find_rows_in_id_range(store.images, images).select("id")
        )
        return _key_count_deltas("image id", image_ids, "1", "id")

    def count_image_urls() -> DataFrame:
        stored = store.images.find(images) if found_images is None else found_images
        return _key_count_deltas(
            "image url",
            images.select(IMAGE_KEY).union(stored.select(IMAGE_KEY)),
            "1",
            *IMAGE_KEY,
        )

    checks = (
        [count_post_ids]
        if images is None
        else [count_post_ids, count_image_ids, count_image_urls]
    )
    key_counts = reduce(
        DataFrame.union,
        run_concurrently(store.spark, *checks),
        _key_count_deltas("post url", posts, "1", text="url"),
    )
    invalid_keys = (
        key_counts.groupBy("key", "number", "text")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders != 1")
    )
    violations = (
        invalid_keys.groupBy(expr("if(holders = 0, 'missing ', 'repeated ') || key"))
        .count()
        .collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(f"{rule} ({count})" for rule, count in sorted(violations))
        )


def _key_count_deltas(
    key_name: str, df: DataFrame, count_expr: str, number: str = "0L", text: str = "''"
) -> DataFrame:
    """Return each row's contribution to the row count of its key, which has a numeric part, a text part or both."""
    delta_expr = f"if({number} IS NULL OR {text} IS NULL, 0, {count_expr}) AS holders"
    return df.selectExpr(
        f"'{key_name}' AS key", f"{number} AS number", f"{text} AS text", delta_expr
    )


def _find_rows_in_id_range(table: Table, ids: DataFrame) -> DataFrame:
    """Look up stored rows by id. New ids exceed the stored ones, so a range filter skips files by footer statistics."""
    in_range = table.written().filter(
        col("id").between(*ids.agg(F.min("id"), F.max("id")).first())
    )
    return semi_join_batch(in_range, ids, ["id"])


def add_posts(
    store: Store,
    posts: DataFrame,
    label: str = "",
    found_posts: DataFrame | None = None,
) -> None:
    """Upsert posts, publishing the write only if it satisfies the constraints."""
    draft, _ = run_concurrently(
        store.spark,
        lambda: store.posts.draft_addition(posts, label),
        lambda: validate_constraints(store, posts, found_posts=found_posts),
    )
    draft.publish()


def add_images(
    store: Store,
    images: DataFrame,
    label: str = "",
    found_posts: DataFrame | None = None,
    found_images: DataFrame | None = None,
) -> None:
    """Append new images, publishing the write only if it satisfies the constraints.

    If the store's initial posts have not been written yet, they are written first so the images are not orphaned.
    """
    draft, *_ = run_concurrently(
        store.spark,
        lambda: store.images.draft_addition(images, label),
        lambda: store.posts.exists() or store.posts.replace(store.posts.read()),
        lambda: validate_constraints(store, None, images, found_posts, found_images),
    )
    draft.publish()


def find_violations(
    posts: DataFrame,
    images: DataFrame,
    post_records: DataFrame,
    image_records: DataFrame,
) -> DataFrame:
    """Return the rows that would violate a constraint if the records were appended as is, one row per violation."""
    post_keys = _select_keys(posts, "blog_posts", "id", ["url"]).union(
        _select_keys(post_records, "post_records", "record_id", ["url"]).distinct()
    )
    image_keys = _select_keys(images, "blog_images", "id", IMAGE_KEY).union(
        _select_keys(image_records, "image_records", "record_id", IMAGE_KEY).distinct()
    )
    post_ids = posts.select(col("id").alias("post_id"))
    violations = [
        _to_violations(post_keys.filter(isnull("url")), "null_url"),
        _to_violations(image_keys.filter(isnull("url")), "null_url"),
        _to_violations(image_keys.filter(isnull("post_id")), "null_post_id"),
        _to_violations(
            image_keys.filter(isnotnull("post_id")).join(
                post_ids, "post_id", "left_anti"
            ),
            "unknown_post",
        ),
        _find_duplicate_keys(post_keys, ["url"]),
        _find_duplicate_keys(image_keys, IMAGE_KEY),
    ]
    return reduce(DataFrame.union, violations)


def _select_keys(
    df: DataFrame, source: str, id_column: str, key: Sequence[str]
) -> DataFrame:
    return df.select(lit(source).alias("source"), col(id_column).alias("row_id"), *key)


def _to_violations(df: DataFrame, rule: str) -> DataFrame:
    group_size = (
        col("group_size") if "group_size" in df.columns else lit(None).cast("long")
    )
    return df.select(
        "source", "row_id", lit(rule).alias("rule"), group_size.alias("group_size")
    )


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    non_null = df.dropna(subset=key)
    duplicate_keys = (
        non_null.groupBy(*key)
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return _to_violations(
        skew_safe_join(non_null, materialize(duplicate_keys), key), "duplicate_key"
    )
