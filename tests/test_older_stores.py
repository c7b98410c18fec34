"""Tests that legacy stores (commit markers inside data directories) stay usable and are never treated as empty."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shutterlake.plans import maintenance
from shutterlake.sources.live_sql import build_live_query
from shutterlake.sources.schemas import INT, STORED_POSTS, columns
from shutterlake.sources.store import Store
from tests.support import datasets
from tests.support.compare import collect_sorted_tuples, utc

STORED_ROWS = [(1, "a", "edited"), (2, "b", "first")]


@pytest.fixture
def store(spark, tmp_path):
    """Return a legacy store with a snapshot, a published delta and an unpublished staged write."""
    writes = {
        "000001-snapshot": [
            {"id": 1, "url": "a", "title": "first"},
            {"id": 2, "url": "b", "title": "first"},
        ],
        "000002-delta-batch0": [
            {"id": 1, "url": "a", "title": "edited", "_version": 2}
        ],
        "000003-delta-batch1": [
            {"id": 2, "url": "b", "title": "unpublished", "_version": 3}
        ],
    }
    for name, rows in writes.items():
        version_dir = tmp_path / "store" / "blog_posts" / name
        version_dir.mkdir(parents=True)
        schema = (
            columns(STORED_POSTS, _version=INT) if "delta" in name else STORED_POSTS
        )
        pq.write_table(
            datasets.create_arrow_table(rows, schema), version_dir / "part-0.parquet"
        )
        if not name.endswith("batch1"):
            (version_dir / "_PUBLISHED").touch()
    return Store(spark, str(tmp_path / "store"))


def test_reads_only_published_writes(store):
    assert (
        collect_sorted_tuples(store.read_posts(), "id", "url", "title") == STORED_ROWS
    )
    assert store.posts.has("batch0") and not store.posts.has("batch1")


def test_upsert_continues_id_sequence_without_superseding_versions(
    spark, store, tmp_path
):
    records = [{"record_id": 1, "scraped_at": utc(2021), "url": "c", "title": "new"}]

    maintenance.upsert_posts(
        spark, datasets.write(tmp_path / "data", post_records=records), store.folder
    )

    assert collect_sorted_tuples(store.read_posts(), "id", "url", "title") == [
        *STORED_ROWS,
        (3, "c", "new"),
    ]
    assert collect_sorted_tuples(
        maintenance.lookup_posts(spark, store.folder, url="a"), "title"
    ) == [("edited",)]
    assert store.posts.superseded() == []


def test_sql_views_require_compaction(spark, store):
    with pytest.raises(ValueError, match="compact"):
        build_live_query(store.posts, ["id", "url", "title"])

    store.posts.compact()

    assert (
        collect_sorted_tuples(
            spark.sql(build_live_query(store.posts, ["id", "url", "title"]))
        )
        == STORED_ROWS
    )
