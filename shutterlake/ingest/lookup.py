"""Lookup of stored posts by URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from shutterlake.reports.facts import posts_with_images
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import IMAGES, POSTS
from shutterlake.sources.store import Store


def lookup_posts_by_url(store: Store, urls: DataFrame) -> DataFrame:
    """Return one row per distinct non-null ``url`` and stored image of its post, with nulls for a missing post or image.

    Posts are looked up by URL and images by post id. Both lookups use bucket pruning, so a batch that is small relative
    to the store reads only a fraction of it. URLs must match exactly.
    """
    distinct_urls = materialize(urls.select("url").dropna().distinct())
    posts = materialize(
        distinct_urls.join(
            store.posts.find(distinct_urls).select(POSTS.names), "url", "left"
        )
    )
    images = materialize(
        store.images.find(posts.selectExpr("id AS post_id")).select(IMAGES.names)
    )
    unmatched_urls = posts.filter(isnull("id")).selectExpr("url AS post_url")
    return (
        posts_with_images(posts, images)
        .unionByName(unmatched_urls, allowMissingColumns=True)
        .select(
            "post_url",
            "post_id",
            *POSTS.names[2:],
            "image_id",
            "image_url",
            *IMAGES.names[3:],
        )
    )
