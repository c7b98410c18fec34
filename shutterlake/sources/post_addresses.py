"""A secondary index from post id to URL, for batches that reference posts by id while the store is keyed by URL.

The index is derived from the posts table and refreshed lazily: incrementally from unindexed deltas, or fully after a
new snapshot. Maintenance cost is therefore proportional to the data written, and post writers need not be aware of it.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame

from shutterlake.sources.schemas import LONG, STRING, columns
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table, Version

POST_URLS_SCHEMA = columns(id=LONG, url=STRING)


def lookup_post_urls(store: Store, ids_df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``url`` of every stored post whose ``id`` is in ``ids_df``, possibly with extra posts.

    Pairs may be duplicated or stale, so verify them against the posts table. Refreshing the index is a write, so only
    the single writer of the store's images should call this. A posts table too small to be bucketed is scanned directly.
    """
    versions = store.posts.writes()
    if all(version.buckets == 1 for version in versions):
        return store.posts.written().to(POST_URLS_SCHEMA)
    url_index = Table(
        store.spark,
        f"{store.folder}/post_addresses",
        POST_URLS_SCHEMA,
        order=["id"],
        bucketed=True,
    )
    unindexed_versions = list(
        takewhile(
            lambda version: not url_index.has(_version_label(version)),
            reversed(versions),
        )
    )
    if unindexed_versions:
        stage_write = (
            url_index.draft_replacement
            if versions[0] in unindexed_versions
            else url_index.draft_addition
        )
        stage_write(
            store.posts.written(unindexed_versions), _version_label(versions[-1])
        ).publish()
    return url_index.find(ids_df)


def _version_label(version: Version) -> str:
    return f"posts{version.number}"
