"""Tests for the store contents written by the ingest and record jobs."""

from __future__ import annotations

import logging
import re

import pytest
from shutterlake.ingest.integrity import IntegrityError, validate_constraints
from shutterlake.plans import maintenance
from shutterlake.plans.statements import statement
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.schemas import IMAGES, POSTS
from shutterlake.sources.store import Store
from shutterlake.sources.table import read_published
from tests.support import datasets
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.naive import naive


def read_store_tables(spark, store_dir) -> tuple[list, list]:
    store = Store(spark, str(store_dir))
    return collect_sorted_tuples(store.read_posts()), collect_sorted_tuples(
        store.read_images()
    )


def assert_store_integrity(posts: list, images: list) -> None:
    for keys in (
        [post[0] for post in posts],
        [post[1] for post in posts],
        [image[0] for image in images],
    ):
        assert len(set(keys) - {None}) == len(keys)
    assert len({image[1:3] for image in images}) == len(images)
    assert {image[1] for image in images} <= {post[0] for post in posts}


@pytest.mark.parametrize(
    ("posts", "images", "rule"),
    [
        ([{"id": 2}], [], "missing post url"),
        ([{"id": 1, "url": "other"}], [], "repeated post id"),
        ([{"id": 2, "url": "new"}, {"id": 3, "url": "new"}], [], "repeated post url"),
        ([], [{"id": 2, "post_id": 1}], "missing image url"),
        ([], [{"id": 1, "post_id": 1, "url": "other"}], "repeated image id"),
        ([], [{"id": 2, "post_id": 1, "url": "i"}], "repeated image url"),
        ([], [{"id": 2, "post_id": 9, "url": "i"}], "missing post id"),
    ],
)
def test_constraint_violation_raises_integrity_error(
    spark, tmp_path, posts, images, rule
):
    stored_posts = datasets.create_df(spark, [{"id": 1, "url": "p"}], POSTS)
    stored_images = datasets.create_df(
        spark, [{"id": 1, "post_id": 1, "url": "i"}], IMAGES
    )
    store = Store(spark, str(tmp_path), stored_posts, stored_images)
    new_dfs = datasets.create_df(spark, posts, POSTS), datasets.create_df(
        spark, images, IMAGES
    )

    for lookup_dfs in ((), (stored_posts, stored_images)):
        with pytest.raises(IntegrityError, match=f"^{re.escape(rule)} \\(1\\)$"):
            validate_constraints(store, *new_dfs, *lookup_dfs)


def test_upsert_posts_merges_records_by_url(spark, data_dir, tmp_path):
    merged_df = maintenance.upsert_posts(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        merged_df.drop("id"), run_sql(data_dir, statement("parts/merged_posts"))
    )
    posts, _ = read_store_tables(spark, tmp_path)
    assert_store_integrity(posts, [])
    assert posts == collect_sorted_tuples(merged_df, *POSTS.names)
    expected_rejected = run_sql(
        data_dir,
        "SELECT DISTINCT *, 'null_key' AS reason FROM post_records WHERE url IS NULL",
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/rejected_post_records"), expected_rejected
    )


def test_append_images_deduplicates_by_post_and_url(spark, data_dir, tmp_path):
    dataset = Dataset(spark, data_dir)

    appended_df = maintenance.append_images(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        appended_df.drop("id"), run_sql(data_dir, statement("parts/added_images"))
    )
    _, images = read_store_tables(spark, tmp_path)
    assert_store_integrity(collect_sorted_tuples(dataset.posts), images)
    assert images == collect_sorted_tuples(
        dataset.images.union(appended_df.select(IMAGES.names))
    )
    outcomes = [
        (row["record_id"], row["outcome"])
        for row in naive(data_dir).stream_append_images()
    ]
    rejected = collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/rejected_image_records"),
        "record_id",
        "reason",
    )
    assert rejected == [
        outcome for outcome in outcomes if outcome[1] in ("null_key", "unknown_post")
    ]


@pytest.mark.parametrize("job", [maintenance.upsert_posts, maintenance.append_images])
def test_record_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    tables_after_first_run = read_store_tables(spark, tmp_path)

    job(spark, odd_dir, str(tmp_path))

    assert read_store_tables(spark, tmp_path) == tables_after_first_run


def test_prune_store_preserves_remaining_rows_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    deleted_post_ids = {
        row["post_id"]
        for row in collect_dicts(maintenance.prune_store(spark, odd_dir, str(tmp_path)))
        if row["gone_at"]
    }
    posts, images = read_store_tables(spark, tmp_path)

    rerun_df = maintenance.prune_store(spark, odd_dir, str(tmp_path))

    assert_store_integrity(posts, images)
    assert posts == [
        post
        for post in collect_sorted_tuples(dataset.posts)
        if post[0] not in deleted_post_ids
    ]
    assert set(images) < set(collect_sorted_tuples(dataset.images))
    assert rerun_df.filter("images_removed > 0 OR gone_at IS NOT NULL").isEmpty()
    assert read_store_tables(spark, tmp_path) == (posts, images)
    unreferenced_urls = set(collect_sorted_tuples(dataset.images, "url")) - {
        image[2:3] for image in images
    }
    assert collect_sorted_tuples(
        read_published(spark, f"{tmp_path}/released_files")
    ) == sorted(unreferenced_urls)


def test_refresh_camera_counts_is_idempotent(spark, odd_dir, tmp_path):
    maintenance.refresh_camera_counts(spark, odd_dir, str(tmp_path))

    rerun_df = maintenance.refresh_camera_counts(spark, odd_dir, str(tmp_path))

    assert_rows_equal(rerun_df, run_sql(odd_dir, statement("refresh_camera_counts")))
