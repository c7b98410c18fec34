"""Tests that installed report views reflect store updates in open sessions and other processes."""

from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import pytest
from shutterlake.reports.stored_views import attach_views, create_views, install_views
from shutterlake.sources import buckets
from shutterlake.sources.dataset import Dataset
from shutterlake.sources.schemas import IMAGES, POSTS
from shutterlake.sources.store import Store
from tests.support.compare import collect_sorted_tuples, utc
from tests.support.datasets import create_df

READER_SCRIPT = """
import json, pathlib, sys
from pyspark.sql import SparkSession

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
for statement in filter(str.strip, pathlib.Path(sys.argv[1]).read_text().split(";")):
    spark.sql(statement)
print(json.dumps({name: [row[-1] for row in spark.table(name).collect()] for name in sys.argv[2:]}))
"""


def create_post_df(spark, post_id: int, year: int):
    return create_df(
        spark,
        [{"id": post_id, "url": str(post_id), "date_published": utc(year)}],
        POSTS,
    )


@pytest.mark.parametrize("in_metastore", [False, True])
def test_open_session_sees_published_writes_but_not_staged_writes(
    spark, tmp_path, in_metastore
):
    store = Store(spark, f"{tmp_path}/the store")
    reader_session = spark.newSession()
    if in_metastore:
        create_views(spark, store.folder, "photos")
        reader_session.catalog.setCurrentDatabase("photos")
    else:
        install_views(spark, store.folder, f"{tmp_path}/catalog")
        attach_views(reader_session, f"{tmp_path}/catalog")

    def read_post_counts() -> list[tuple]:
        return collect_sorted_tuples(
            reader_session.sql("SELECT `2015`, `2016` FROM posts_stat")
        )

    assert (
        read_post_counts() == []
        and not store.posts.exists()
        and Dataset(spark, store.folder).starting_images().isEmpty()
    )
    store.posts.add(create_post_df(spark, 1, 2015))
    store.posts.draft_addition(create_post_df(spark, 9, 2015))
    store.posts.add(create_post_df(spark, 2, 2015))
    store.posts.draft_replacement(create_post_df(spark, 9, 2016))
    assert read_post_counts() == [(2, 0)]
    store.posts.add(
        create_post_df(spark, 1, 2016).union(create_post_df(spark, 2, 2016))
    )
    store.posts.add(store.posts.empty())
    assert read_post_counts() == [(0, 2)]
    store.posts.replace(create_post_df(spark, 3, 2015))
    assert read_post_counts() == [(1, 0)]
