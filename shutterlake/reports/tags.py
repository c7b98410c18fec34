"""Tag reports: trends, co-occurring pairs, communities, related posts and spelling variants."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    size,
)

from shutterlake.functions.labels import distinct_subject_tags
from shutterlake.functions.text import normalize_text
from shutterlake.operators.communities import detect_communities
from shutterlake.operators.cooccurrence import find_frequent_pairs
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.ranking import most_frequent, top_k_with_ties
from shutterlake.operators.similarity import find_nearest_sets
from shutterlake.reports.facts import (
    CAMERA_MODEL_COLUMN,
    blog_host,
    publication_year,
    explode_tags,
)
from shutterlake.sources.folders import checkpoint


def tag_pairs(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_posts`` posts, with their ``lift``."""
    tag_sets = posts.select(distinct_subject_tags("tags").alias("items"))
    tag_counts = tag_sets.select(explode("items").alias("tag")).groupBy("tag").count()
    tagged_post_count = tag_sets.agg(
        count_if(size("items") > 0).cast("double")
    ).scalar()

    pairs = find_frequent_pairs(tag_sets, min_posts).toDF("tag_a", "tag_b", "posts")
    for side in "ab":
        pairs = skew_safe_join(
            pairs, tag_counts.toDF(f"tag_{side}", f"posts_{side}"), [f"tag_{side}"]
        )
    count_product = col("posts_a").cast("double") * col("posts_b")
    return pairs.withColumn("lift", col("posts") * tagged_post_count / count_product)


def rising_tags(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` tags by year-over-year gain in posts, for each year whose previous year has posts."""
    dated_posts = posts.filter(isnotnull("date_published")).select(
        publication_year(), "tags"
    )
    grouped = dated_posts.select(
        "year", explode(distinct_subject_tags("tags")).alias("tag")
    ).groupBy("year", "tag")
    previous_year_window = (
        Window.partitionBy("tag").orderBy("year").rangeBetween(-1, -1)
    )
    gains = (
        grouped.agg(count("*").alias("posts"))
        .withColumn(
            "previous_posts",
            coalesce(F.sum("posts").over(previous_year_window), lit(0)),
        )
        .withColumn("gain", col("posts") - col("previous_posts"))
    )
    comparable_years = dated_posts.selectExpr("year + 1 AS year").distinct()
    return top_k_with_ties(gains.filter("gain > 0"), ["year"], "gain", k).join(
        comparable_years, "year"
    )


def frequent_tags(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return tags with at least ``min_share`` of a year's tag uses, estimated with one fixed-size sketch per year.

    Counts are never underestimated. The overestimate is less than ``min_share / 10`` of the year's total uses.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    num_counters = math.ceil(40 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col("tag"), lit(num_candidates), lit(num_counters)
    )
    yearly_sketches = (
        explode_tags(posts)
        .groupBy("year")
        .agg(sketch.alias("frequent"), count("*").alias("year_uses"))
    )
    estimates = yearly_sketches.select(
        "year", inline("frequent").alias("tag", "uses"), "year_uses"
    )
    return estimates.filter(col("uses") / col("year_uses") >= min_share)


def related_posts(posts: DataFrame, k: int = 3) -> DataFrame:
    """For each post, return the ``k`` posts from the same blog with the most similar tag sets."""
    tag_sets = posts.select(
        "id", blog_host().alias("group"), distinct_subject_tags("tags").alias("items")
    )
    return find_nearest_sets(tag_sets, k).toDF(
        "post_id", "position", "related_id", "shared_tags", "similarity"
    )


def tag_communities(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Detect communities of tags that co-occur in at least ``min_posts`` posts, each labelled by its minimum tag."""
    pairs = find_frequent_pairs(
        posts.select(distinct_subject_tags("tags").alias("items")), min_posts
    )
    return detect_communities(
        pairs.withColumnRenamed("support", "weight")
    ).withColumnRenamed("node", "tag")


def spelling_variants(posts: DataFrame, images: DataFrame) -> DataFrame:
    """Find camera models and tags that differ only in case, whitespace or Unicode form, with the preferred spelling."""
    cameras = images.select(
        lit("camera").alias("kind"), col(CAMERA_MODEL_COLUMN).alias("spelling")
    )
    occurrences = cameras.union(posts.select(lit("tag"), explode("tags"))).dropna(
        subset="spelling"
    )
    counts = occurrences.groupBy("kind", "spelling").agg(count("*").alias("uses"))
    spellings = checkpoint(
        counts.select(
            "kind", "spelling", normalize_text(col("spelling")).alias("folded"), "uses"
        )
    )
    variant_groups = spellings.groupBy("kind", "folded").agg(
        count("*").alias("spellings"),
        F.sum("uses").alias("family_uses"),
        most_frequent("spelling", "uses").alias("preferred"),
    )
    return skew_safe_join(
        spellings,
        variant_groups.filter("spellings >= 2").drop("spellings"),
        ["kind", "folded"],
    )
