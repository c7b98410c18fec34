"""Exact co-occurrence counts for pairs of items in sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from shutterlake.operators.joins import skew_safe_join
from shutterlake.sources.folders import materialize

# Sets up to this size are exploded into pairs directly; larger ones are counted through joins.
MAX_SMALL_SET_SIZE = 256


def find_frequent_pairs(
    sets: DataFrame, min_support: int, max_small_set_size: int = MAX_SMALL_SET_SIZE
) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_support`` sets, with their ``support``.

    ``sets`` has a column ``items``, a sorted array of distinct strings. Infrequent items are pruned first,
    and identical sets are processed once. Small sets yield a bounded number of pairs, which are partially
    aggregated before the shuffle; large sets are never exploded directly into all their pairs.
    """
    sets = materialize(_drop_infrequent_items(sets, min_support))
    pairs = (
        sets.filter(size("items").between(2, max_small_set_size))
        .select("items", "support", posexplode("items").alias("index", "a"))
        .select(
            "a",
            "support",
            explode(F.slice("items", col("index") + 2, max_small_set_size)).alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.sum("support").alias("support"))
    )
    large_sets = sets.filter(size("items") > max_small_set_size)
    if not large_sets.isEmpty():
        pairs = materialize(pairs)
        pairs = pairs.unionByName(_large_set_support(large_sets, pairs, min_support))
        pairs = pairs.groupBy("a", "b").agg(F.sum("support").alias("support"))
    return pairs.filter(col("support") >= min_support)


def _drop_infrequent_items(sets: DataFrame, min_support: int) -> DataFrame:
    """Deduplicate the sets, counting copies as ``support``, and drop items found in fewer than ``min_support`` sets."""
    distinct_sets = sets.groupBy("items").agg(count("*").alias("support"))
    sets_with_ids = materialize(
        distinct_sets.withColumn("set", monotonically_increasing_id())
    )
    set_items = sets_with_ids.select("set", "support", explode("items").alias("item"))
    frequent_items = (
        set_items.groupBy("item")
        .agg(F.sum("support").alias("sets"))
        .filter(col("sets") >= min_support)
    )
    frequent_items_by_set = skew_safe_join(
        set_items, frequent_items, ["item"], "left_semi"
    ).groupBy("set", "support")
    return frequent_items_by_set.agg(sort_array(collect_list("item")).alias("items"))


def _large_set_support(
    large_sets: DataFrame, small_set_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return the support that large sets contribute to each pair that can reach ``min_support``.

    A pair can qualify on large sets alone only if both items are frequent among them. Any other pair must also occur
    in a small set, so it is in ``small_set_pairs`` and is only looked up in the few large sets containing its rare item.
    """
    set_items = large_sets.select("set", "support", explode("items").alias("item"))
    frequency_flags = set_items.groupBy("item").agg(
        (F.sum("support") >= min_support).alias("common")
    )
    set_items = materialize(skew_safe_join(set_items, frequency_flags, ["item"]))

    def select_items_as(alias: str, condition: str = "true") -> DataFrame:
        return set_items.filter(condition).select(
            "set", "support", col("item").alias(alias)
        )

    small_set_pairs = small_set_pairs.select("a", "b")
    rare_a_pairs = small_set_pairs.join(select_items_as("a", "not common"), "a").join(
        select_items_as("b"), ["set", "support", "b"]
    )
    rare_b_pairs = small_set_pairs.join(select_items_as("b", "not common"), "b").join(
        select_items_as("a", "common"), ["set", "support", "a"]
    )
    return (
        rare_a_pairs.unionByName(rare_b_pairs)
        .drop("set")
        .unionByName(_generate_frequent_item_pairs(set_items.filter("common")))
    )


def _generate_frequent_item_pairs(
    set_items: DataFrame, num_buckets: int = 32
) -> DataFrame:
    """Generate each set's frequent item pairs, hashing items into buckets and distributing the work by bucket pair."""
    bucket = pmod(F.hash("item"), num_buckets).alias("stripe")
    bucketed_items = set_items.groupBy("set", "support", bucket).agg(
        collect_list("item").alias("items")
    )
    left_buckets = bucketed_items.withColumn(
        "partner", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    right_buckets = left_buckets.selectExpr(
        "set", "partner AS stripe", "stripe AS partner", "items AS others"
    )
    num_partitions = int(
        set_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        left_buckets.filter("stripe <= partner")
        .repartition(num_partitions, "set", "stripe", "partner")
        .join(right_buckets.hint("merge"), ["set", "stripe", "partner"])
        .selectExpr(
            "support", "others", "stripe < partner AS across", "explode(items) AS one"
        )
        .selectExpr("support", "across", "one", "explode(others) AS other")
        .filter("across OR one < other")
        .selectExpr("support", "least(one, other) AS a", "greatest(one, other) AS b")
    )
