"""Streaming jobs for scraped post records.

Each post is stored with the timestamp and id of its source record, so the latest scrape takes precedence
regardless of arrival order, and replaying a record is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, nullifzero

from shutterlake.ingest import merge
from shutterlake.ingest.records import save_posts
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.operators.joins import semi_join_batch
from shutterlake.operators.ranking import top_k_with_ties
from shutterlake.reports.facts import tag_counts, explode_tags
from shutterlake.reports.yearly import NUM_TOP_TAGS
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import (
    INT,
    LONG,
    POST_RECORDS,
    POST_VALUES,
    RECORD_ORDER,
    STORED_POSTS,
    STRING,
    columns,
)
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table, publish
from shutterlake.streaming.job import StreamJob

TAG_COUNTS_SCHEMA = columns(year=INT, tag=STRING, uses=LONG, cell=STRING)


class PostUpsertJob(StreamJob):
    """Upserts post records into the post table of a store initialized with ``starting_posts``."""

    def __init__(self, store: Store, starting_posts: DataFrame):
        super().__init__(store.folder)
        self.store, self.initial = store, starting_posts
        self.rejected = Table(
            store.spark,
            f"{store.folder}/rejected_post_records",
            columns(POST_RECORDS, reason=STRING),
            key=["record_id"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: save_posts(self.store, batch, label),
            lambda: self.rejected.add(merge.find_invalid_post_records(batch), label),
        )

    def result(self) -> DataFrame:
        """Return every post with its ``stored_id`` in the initial table and the ``record_id`` that last wrote it."""
        stored_ids = self.initial.select("url", col("id").alias("stored_id"))
        posts = self.store.posts.read().join(stored_ids, "url", "left")
        return posts.select("url", "id", "stored_id", *POST_VALUES.names, "record_id")


class TopTagsJob(StreamJob):
    """Incrementally maintains the top ``k`` tags per year, starting from ``posts``.

    Each batch adds the tag counts of new post versions and retracts those of the versions they replace, so the
    posts are fully aggregated only once. After that, a batch writes only the counts that it changes.
    """

    def __init__(self, folder: str, posts: DataFrame, k: int = NUM_TOP_TAGS):
        super().__init__(folder)
        spark = posts.sparkSession
        self.k = k
        self.posts = Table(
            spark,
            f"{folder}/counted_posts",
            STORED_POSTS,
            key=["url"],
            initial=posts,
            bucketed=True,
        )
        counts = _with_year_tag_key(tag_counts(posts))
        self.counts = Table(
            spark,
            f"{folder}/tag_counts",
            TAG_COUNTS_SCHEMA,
            key=["cell"],
            initial=counts,
            required="uses",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        matched = merge.match_posts(self.posts.find(batch), batch, RECORD_ORDER)
        changed_posts = materialize(merge.filter_changed_posts(matched))
        # Write the counts first: until the posts are also written, a replay finds the same changes and skips this step.
        if not self.counts.has(label):
            additions = explode_tags(changed_posts).withColumn("uses", lit(1))
            retractions = explode_tags(changed_posts.select("stored.*")).withColumn(
                "uses", lit(-1)
            )
            deltas = materialize(
                _sum_tag_counts(
                    _with_year_tag_key(additions.union(retractions))
                ).filter("uses != 0")
            )
            counts = _sum_tag_counts(
                semi_join_batch(self.counts.read(), deltas, ["cell"]).unionByName(
                    deltas
                )
            )
            self.counts.add(counts.withColumn("uses", nullifzero("uses")), label)
        self.posts.add(changed_posts.withColumn("id", col("stored.id")), label)
        publish(self.result(), f"{self.folder}/top_tags")

    def result(self) -> DataFrame:
        return top_k_with_ties(
            self.counts.read().drop("cell"), ["year"], "uses", self.k
        )


def _with_year_tag_key(counts: DataFrame) -> DataFrame:
    """Add a composite key of year and tag that is non-null even for undated posts."""
    return counts.withColumn("cell", format_string("%s:%s", "year", "tag"))


def _sum_tag_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("year", "tag", "cell").agg(F.sum("uses").alias("uses"))
