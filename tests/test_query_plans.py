"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from shutterlake.cli import discover_jobs
from shutterlake.extract.images import extract_file_metadata
from shutterlake.ingest import audit, integrity
from shutterlake.ingest.merge import match_posts, find_new_image_records
from shutterlake.operators.joins import prefilter_by_keys
from shutterlake.operators.membership import key_filter
from shutterlake.sources import buckets
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.schemas import RECORD_ORDER
from shutterlake.sources.table import Table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_columns = []
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffle_columns.append(set(node.schema().fieldNames()))
    return shuffle_columns


def test_small_batch_is_broadcast_joined_to_image_table(spark, settings, sample_dir):
    settings({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    dataset = Dataset(spark, sample_dir)

    plan = get_physical_plan(
        find_new_image_records(dataset.image_records, dataset.posts, dataset.images)
    )

    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*Filter.*\n)?.*FileScan.*blog_images", plan
    )


def test_files_are_prefiltered_before_python_udf_above_key_limit(
    spark, settings, sample_dir
):
    settings({"spark.sql.adaptive.enabled": "false"})
    files = Dataset(spark, sample_dir).files
    requested_urls = files.select("url").filter(xxhash64("url") % 10 == 0)

    file_metadata = extract_file_metadata(
        prefilter_by_keys(files, requested_urls, ["url"], limit=50)
    )

    assert re.search(
        "(?s)MapInArrow.*BroadcastHashJoin.*LeftSemi", get_physical_plan(file_metadata)
    )
    assert not any(
        "content" in columns for columns in get_shuffle_columns(file_metadata)
    )
    assert requested_urls.count() <= file_metadata.count() < 0.2 * files.count()


def test_integrity_check_prefilters_stored_rows_above_key_limit(
    spark, sample_dir, tmp_path, monkeypatch
):
    store = Dataset(spark, sample_dir).open_store(str(tmp_path))
    stored_images = store.images.replace(store.images.read())
    find_results = []
    new_images = stored_images.filter("post_id % 50 = 0")
    new_images = new_images.withColumns(
        {"id": expr("id + 10000000000"), "url": expr("url || '?new'")}
    )
    original_find = Table.find
    monkeypatch.setattr(buckets, "key_filter", partial(key_filter, limit=100))
    monkeypatch.setattr(
        Table,
        "find",
        lambda *args: find_results.append(original_find(*args)) or find_results[-1],
    )

    integrity.validate_constraints(store, images=new_images)

    assert (
        100
        < new_images.count()
        <= find_results[0].count()
        < 0.1 * stored_images.count()
    )


def test_single_post_lookup_pushes_down_key_filter(spark, settings, odd_dir, tmp_path):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    dataset = Dataset(spark, odd_dir)
    store = dataset.open_store(str(tmp_path))
    record = dataset.post_records.limit(1).withColumn("url", lit("http://h/1"))
    store.posts.compact()

    plan = get_physical_plan(
        match_posts(store.posts.find(record), record, RECORD_ORDER)
    )

    assert re.search(
        r"blog_posts.*PushedFilters: \[[^]]*EqualTo\(url,http://h/1\)", plan
    )
    assert store.posts.bounds("id") == tuple(
        dataset.posts.agg(F.min("id"), F.max("id")).first()
    )


def test_failed_download_scan_pushes_down_null_filter(spark, settings, odd_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    required_files = spark.range(9).selectExpr(
        "string(id) AS url", "timestamp_seconds(id) AS first_wanted"
    )

    plan = get_physical_plan(
        audit.find_pending_downloads(required_files, Dataset(spark, odd_dir).files)
    )

    assert [
        "IsNull(content)" in scan
        for scan in re.findall("FileScan.*content:binary", plan)
    ] == [True]
