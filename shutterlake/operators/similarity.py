"""Exact top-k Jaccard similarity search within groups, splitting large buckets to avoid all-pairs comparison.

Identical sets are deduplicated first. A bucket holds the sets that contain certain items, initially a single one. Each
set carries its suffix (``rest``): its items that are more frequent than the bucket's. Two sets become candidates in the
bucket of their rarest shared item. Each bucket is then processed in one of three ways:

* A small bucket is self-joined to compare all pairs.
* A large bucket is split by suffix item. Sets that share one are compared in a smaller child bucket. Among those that
  share none, the smallest sets are the most similar, so they are the only candidates the bucket itself yields.
* A large bucket that splitting would only inflate is dense, and is handled by :mod:`shutterlake.operators.crowds`.

Each set's similarity threshold (``bar``) is the similarity of its weakest top-k neighbour so far. A set is pruned from
a bucket once its suffix is too short to meet a threshold there. Items shared by every set in a bucket, such as
boilerplate tags, are consumed in a single step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shutterlake.operators.crowds import DenseBuckets
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.keys import unique_row_id
from shutterlake.operators.ranking import first_k_per_group
from shutterlake.sources.folders import materialize, tidy

# Buckets with at most this many sets are compared pairwise.
MAX_SMALL_BUCKET_SIZE = 16
# Maximum factor by which a split may increase the pair count; above it, the bucket is left unsplit.
MAX_SPLIT_GROWTH = 2
# An unsplit bucket is dense if its size exceeds this multiple of the small bucket limit.
DENSE_BUCKET_FACTOR = 4

MEMBER_COLUMNS = ["bucket", "set", "size", "shared", "further"]


def find_nearest_sets(
    df: DataFrame, k: int, small_bucket: int = MAX_SMALL_BUCKET_SIZE
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours in its group by Jaccard similarity; ties go to the smallest id.

    ``df`` must have a unique ``id``, a ``group`` and ``items``, a sorted array of distinct strings. The result
    contains ``id``, ``position``, ``neighbour``, ``shared`` and ``similarity``.
    """
    # Sorting by arrays is slow, so use their hash as the leading sort key.
    df = materialize(df.withColumn("hash", xxhash64("group", "items"))).filter(
        size("items") > 0
    )
    # Fetch one extra neighbour, since a row appears among the neighbours of its own set.
    num_neighbours = k + 1
    sets_df = materialize(_deduplicate_sets(df, num_neighbours))
    top_df = _search_neighbours(
        materialize(_encode_items_by_frequency(sets_df)), num_neighbours, small_bucket
    )

    entry = struct("position", "neighbour", "shared", "similarity")
    per_set_df = (
        top_df.groupBy("set")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .join(sets_df, "set")
    )
    neighbours = F.slice(
        F.filter("entries", lambda x: x["neighbour"] != col("id")), 1, k
    )
    return (
        df.join(per_set_df, ["hash", "group", "items"])
        .select("id", posexplode(neighbours).alias("index", "found"))
        .selectExpr(
            "id",
            "index + 1 AS position",
            "found.neighbour",
            "found.shared",
            "found.similarity",
        )
    )


def score_pairs(pairs_df: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the exact similarity of each (``set``, ``other``) pair, with one ``neighbour`` row per id of ``other``."""
    other_sets_df = sets.selectExpr(
        "set AS other", "size AS other_size", "items AS other_items", "ids"
    )
    joined_df = pairs_df.join(sets.select("set", "size", "items"), "set").join(
        other_sets_df, "other"
    )
    scored_df = joined_df.withColumn(
        "shared", size(array_intersect("items", "other_items"))
    )
    return scored_df.select(
        "set",
        explode("ids").alias("neighbour"),
        "shared",
        _jaccard("shared").alias("similarity"),
    )


def _deduplicate_sets(df: DataFrame, wanted: int) -> DataFrame:
    """Deduplicate sets within each group, keeping the ``wanted`` smallest ``ids``; the first is the ``set`` id.

    Larger ids can never be neighbours, because they always lose the tie-break to these.
    """
    dedup_keys = ["hash", "group", "items"]
    grouped = first_k_per_group(df, dedup_keys, ["id"], wanted).groupBy(dedup_keys)
    return grouped.agg(
        F.min("id").alias("set"), sort_array(collect_list("id")).alias("ids")
    )


def _encode_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size``, its shared ``items`` as ids (rarest first) and their frequencies (``holders``)."""
    exploded_df = sets.select("group", "set", "ids", explode("items").alias("item"))
    vocab_df = (
        exploded_df.groupBy("group", "item")
        .count()
        .withColumn("number", unique_row_id(["group", "item"]))
    )
    by_frequency = sort_array(
        collect_list(when(col("count") > 1, struct("count", "number")))
    )
    grouped = skew_safe_join(exploded_df, vocab_df, ["group", "item"]).groupBy(
        "group", "set", "ids"
    )
    return grouped.agg(
        count("*").cast("int").alias("size"),
        by_frequency["number"].alias("items"),
        by_frequency["count"].alias("holders"),
    )


@tidy
def _search_neighbours(sets: DataFrame, wanted: int, small_bucket: int) -> DataFrame:
    top_df = _top_neighbours(
        sets.selectExpr(
            "set", "explode(ids) AS neighbour", "size AS shared", "1D AS similarity"
        ),
        wanted,
    )
    level_df = sets.selectExpr("*", "posexplode(items) AS (place, bucket)").selectExpr(
        "bucket",
        "set",
        "size",
        "1 AS shared",
        "size(items) - place - 1 AS further",
        "slice(items, place + 2, size(items)) AS rest",
        "holders[place] AS holders",
    )
    pairwise_dfs, dense_dfs = [], []
    while not (large_df := level_df.filter(col("holders") > small_bucket)).isEmpty():
        smallest_sets_df = first_k_per_group(
            large_df.select(MEMBER_COLUMNS), ["bucket"], ["size", "set"], wanted
        )
        top_df = materialize(
            _refine_neighbours(
                top_df, large_df.select(MEMBER_COLUMNS), smallest_sets_df, sets, wanted
            )
        )
        candidates_df = materialize(
            _prune_candidates(_with_similarity_bounds(large_df, top_df, wanted))
        )
        children_df = materialize(_plan_child_buckets(candidates_df, small_bucket))
        # A bucket with no children has no shared suffix items, so scoring its smallest sets was sufficient.
        unsplit_df = children_df.filter("NOT split")
        is_dense = col("sets") > DENSE_BUCKET_FACTOR * small_bucket
        if not unsplit_df.filter(is_dense).isEmpty():
            dense_dfs.append(
                _get_bucket_members(candidates_df, unsplit_df.filter(is_dense))
            )
        non_dense_df = _get_bucket_members(candidates_df, unsplit_df.filter(~is_dense))
        pairwise_dfs.append(
            level_df.filter(col("holders") <= small_bucket)
            .select(MEMBER_COLUMNS)
            .union(non_dense_df)
        )
        level_df = materialize(
            _split_buckets(candidates_df, children_df.filter("split"))
        )
    pairwise_dfs.append(level_df.select(MEMBER_COLUMNS))

    if dense_dfs:
        top_df = _refine_neighbours_in_rounds(
            top_df,
            DenseBuckets(materialize(_union_levels(dense_dfs)), sets),
            sets,
            wanted,
        )
    members_df = _union_levels(pairwise_dfs)
    return _refine_neighbours(top_df, members_df, members_df, sets, wanted)


def _get_bucket_members(candidates_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    return skew_safe_join(
        candidates_df, buckets_df.select("bucket"), ["bucket"], "left_semi"
    ).select(MEMBER_COLUMNS)


def _union_levels(level_dfs: list[DataFrame]) -> DataFrame:
    """Union the bucket members of several levels, prefixing bucket ids with the level to keep them unique."""
    prefixed_dfs = (
        df.withColumn("bucket", array(lit(depth), "bucket"))
        for depth, df in enumerate(level_dfs)
    )
    return reduce(DataFrame.union, prefixed_dfs)


def _refine_neighbours_in_rounds(
    top_df: DataFrame, dense_buckets: DenseBuckets, sets: DataFrame, wanted: int
) -> DataFrame:
    for search_round in dense_buckets.waves():
        thresholds_df = top_df.filter(col("position") == wanted).select(
            "set", "neighbour", "similarity"
        )
        scored_df = score_pairs(
            dense_buckets.candidates(search_round, thresholds_df), sets
        ).filter("shared > 0")
        top_df = materialize(
            _top_neighbours(top_df.drop("position").union(scored_df), wanted)
        )
    return top_df


def _with_similarity_bounds(df: DataFrame, top_df: DataFrame, wanted: int) -> DataFrame:
    """Add each set's similarity threshold (``bar``) and its similarity upper bound in the bucket (``reach``)."""
    thresholds_df = top_df.filter(col("position") == wanted).selectExpr(
        "set", "similarity AS bar"
    )
    return (
        df.join(thresholds_df, "set", "left")
        .fillna({"bar": 0.0})
        .withColumn("reach", expr("(shared + further) / size"))
    )


def _refine_neighbours(
    top_df: DataFrame,
    query_df: DataFrame,
    candidates_df: DataFrame,
    sets: DataFrame,
    wanted: int,
) -> DataFrame:
    """Update the top neighbours by scoring candidates that could meet the threshold of a query set in their bucket."""
    query_df = _with_similarity_bounds(query_df, top_df, wanted).filter("reach >= bar")
    other_df = candidates_df.selectExpr(
        "bucket", "set AS other", "size AS other_size", "further AS other_further"
    )
    may_qualify = _jaccard("shared + least(further, other_further)") >= col("bar")
    # Force a sort-merge join: Spark estimates an exploded table's size from its input and would broadcast too many rows.
    pairs_df = (
        skew_safe_join(query_df, other_df.hint("merge"), ["bucket"])
        .filter(may_qualify)
        .filter("set != other")
    )
    return _top_neighbours(
        top_df.drop("position").union(
            score_pairs(pairs_df.select("set", "other").distinct(), sets)
        ),
        wanted,
    )


def _prune_candidates(df: DataFrame) -> DataFrame:
    """Keep sets with a non-empty suffix whose upper bound meets the lowest attainable threshold in their bucket."""
    active_df = df.filter("further > 0")
    thresholds_df = (
        active_df.filter("reach >= bar")
        .groupBy("bucket")
        .agg(F.min("bar").alias("lowest_bar"))
    )
    return (
        skew_safe_join(active_df, thresholds_df, ["bucket"])
        .filter("reach >= lowest_bar")
        .select(*MEMBER_COLUMNS, "rest")
    )


def _plan_child_buckets(candidates_df: DataFrame, small_bucket: int) -> DataFrame:
    """Return each shared suffix ``item`` per bucket, whether ``all`` sets have it, and whether to ``split`` the bucket.

    A split is worthwhile if it grows the pair count by at most ``MAX_SPLIT_GROWTH``, or if the longest suffix has no
    more subsets than the bucket has sets.
    """
    stats_df = candidates_df.groupBy("bucket").agg(
        count("*").alias("sets"), F.max("further").alias("longest")
    )
    items = candidates_df.select("bucket", explode("rest").alias("item")).groupBy(
        "bucket", "item"
    )
    items = skew_safe_join(
        items.agg(count("*").alias("holders")).filter("holders > 1"),
        stats_df,
        ["bucket"],
    )
    items = items.withColumn("all", expr("holders = sets"))
    pairs_after_split = F.sum(when(~col("all"), F.pow("holders", 2)).otherwise(0))
    is_worthwhile = (pairs_after_split <= MAX_SPLIT_GROWTH * F.pow("sets", 2)) | (
        F.pow(2, "longest") <= col("sets")
    )
    splits_df = items.groupBy("bucket", "sets", "longest").agg(
        (is_worthwhile & (col("sets") > small_bucket)).alias("split")
    )
    children_df = skew_safe_join(
        items.drop("longest"), splits_df.select("bucket", "split"), ["bucket"]
    )
    return children_df.withColumn("child", monotonically_increasing_id())


def _split_buckets(candidates_df: DataFrame, children_df: DataFrame) -> DataFrame:
    """Assign each set to the child bucket of each suffix item, counting items common to all sets in ``shared``.

    The common items also form a single child bucket, for the sets that share nothing else.
    """
    exploded_df = candidates_df.select(
        "bucket", "set", "size", "shared", posexplode("rest").alias("place", "item")
    )
    child_entry = struct("place", "item", "child", "holders")
    per_set_df = (
        skew_safe_join(exploded_df, children_df, ["bucket", "item"])
        .groupBy("bucket", "set", "size", "shared")
        .agg(
            sort_array(collect_list(when(col("all"), child_entry))).alias("common"),
            sort_array(collect_list(when(~col("all"), child_entry))).alias("steps"),
        )
    )
    return per_set_df.selectExpr(
        "*", "posexplode(concat(steps, slice(common, 1, 1))) AS (place, step)"
    ).selectExpr(
        "step.child AS bucket",
        "set",
        "size",
        "shared + size(common) + int(place < size(steps)) AS shared",
        "greatest(size(steps) - place - 1, 0) AS further",
        "slice(steps.item, place + 2, size(steps)) AS rest",
        "step.holders",
    )


def _top_neighbours(candidates_df: DataFrame, wanted: int) -> DataFrame:
    return first_k_per_group(
        candidates_df.distinct(), ["set"], [desc("similarity"), "neighbour"], wanted
    )


def _jaccard(overlap_sql: str) -> Column:
    return expr(f"({overlap_sql}) / (size + other_size - ({overlap_sql}))")
