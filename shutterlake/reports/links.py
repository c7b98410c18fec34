"""Reports on the link graph of crawled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from shutterlake.extract.pages import filter_post_versions
from shutterlake.operators.graph import breadth_first, page_rank
from shutterlake.operators.keys import unique_row_id
from shutterlake.operators.ranking import latest_per_key
from shutterlake.session import materialize_in_small_batches
from shutterlake.sources.folders import materialize
from shutterlake.sources.schemas import FETCH_ORDER


def get_latest_links(fetches: DataFrame) -> DataFrame:
    """Return each post's ``url`` and the ``links`` in the body of its latest version."""
    return latest_per_key(
        filter_post_versions(fetches).select("url", "links", *FETCH_ORDER),
        ["url"],
        FETCH_ORDER,
    ).drop(*FETCH_ORDER)


def post_link_rank(fetches: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each post's inbound and outbound links to other posts, and its PageRank ``score``."""
    # Assign numeric node ids so that the PageRank iterations shuffle integers rather than URLs.
    posts = materialize_in_small_batches(
        get_latest_links(fetches).withColumn("node", unique_row_id(["url"]))
    )
    nodes = posts.select("url", "node")
    links = posts.select(col("node").alias("src"), explode("links").alias("url"))
    edges = (
        links.join(nodes, "url").selectExpr("src", "node AS dst").filter("src != dst")
    )
    return nodes.join(page_rank(nodes, edges, damping), "node").drop("node")


def link_discovery(fetches: DataFrame, seed_urls: DataFrame) -> DataFrame:
    """Find every URL reachable from ``seed_urls`` with a breadth-first search over post links."""
    posts = materialize(get_latest_links(fetches))
    edges = posts.select(col("url").alias("src"), explode("links").alias("dst"))
    reachable_nodes = breadth_first(seed_urls.select(col("url").alias("node")), edges)
    return reachable_nodes.join(posts, col("node") == col("url"), "left").selectExpr(
        "node AS url", "hops", "url IS NOT NULL AS is_post", "parent AS found_on"
    )
