"""Suggest tags from a post's title.

Each title word distributes one vote over the tags of the training posts that contain it, and the tags with the
highest total across a title's words are suggested. Any remaining slots are filled with the most frequent tags.

The weights are not pruned. The top k tags are found with the threshold algorithm (Fagin, Lotem and Naor, 2001): only
each word's highest-weighted tags are scored, and the depth grows only for titles where an unseen tag could still rank.
These weights give lower and upper bounds on each tag's score; exact scores are computed only where the order is ambiguous.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    nth_value,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shutterlake.functions.labels import distinct_subject_tags
from shutterlake.functions.text import words
from shutterlake.models.evaluation import held_out, report_holdout_metrics
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.ranking import first_k_per_group
from shutterlake.sources.folders import materialize
from shutterlake.sources.table import publish

NUM_SUGGESTIONS = 3

# Pseudo-count added to each word's post count, which down-weights rare words.
SMOOTHING = 2
# Weights are summed as fixed-point integers, so that results do not depend on summation order.
VOTE_SCALE = 10**12
# Initial number of tags scored per word, and the factor by which it grows each iteration.
DEPTH_STEP = 8
# Approximate number of weights aggregated per task.
WEIGHTS_PER_TASK = 2_000_000


def build_examples(posts: DataFrame) -> DataFrame:
    """Return each post's title ``words`` (null if it has no title) and its ``tags``."""
    return posts.select(
        col("id").alias("post_id"),
        held_out("id"),
        sort_array(words(col("title"))).alias("words"),
        distinct_subject_tags("tags").alias("tags"),
    )


def fit(training: DataFrame, k: int) -> DataFrame:
    """Learn a ``weight`` per ``word`` and ``tag``. Rows with a null word hold the counts of the ``k`` most frequent tags."""
    word_occurrences = training.filter(size("tags") > 0).select(
        explode("words").alias("word"), "tags"
    )
    votes = word_occurrences.select(
        "word", (1 / size("tags")).alias("vote"), explode("tags").alias("tag")
    )
    votes = votes.groupBy("word", "tag").agg(F.sum("vote").alias("votes"))
    weight = col("votes") / (col("count") + SMOOTHING)
    weights = skew_safe_join(
        votes, word_occurrences.groupBy("word").count(), ["word"]
    ).select("word", "tag", weight.alias("weight"))

    tag_counts = (
        training.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("weight"))
    )
    baseline = tag_counts.orderBy(desc("weight"), "tag").limit(k)
    return weights.unionByName(baseline, allowMissingColumns=True)


def _collect_tags_by_weight() -> Column:
    return sort_array(collect_list(struct(-col("weight"), "tag")))["tag"]


def _find_candidate_tags(
    weights: DataFrame, titles: DataFrame, k: int, depth: int, num_partitions: int
) -> DataFrame:
    """Return the tags among each word's top ``depth`` that could rank in the top ``k`` for a ``title``.

    ``least`` is a lower bound on the tag's score, and ``placed`` is true if its exact score cannot change its rank.
    ``bound`` is an upper bound on the score of any tag beyond that depth: the sum of every word's next weight.
    """
    position = col("position")
    title_window = Window.partitionBy("title")
    top_tags_by_word = (
        first_k_per_group(weights, ["word"], [desc("weight"), "tag"], depth + 1)
        .groupBy("word")
        .agg(
            collect_list(
                when(position <= depth, struct("position", "tag", "weight"))
            ).alias("offers"),
            F.max(when(position > depth, col("weight")).otherwise(0)).alias("next"),
        )
    )
    title_words = titles.repartition(num_partitions, "title").select(
        "title", explode("words").alias("word")
    )
    # If the word table is small enough to broadcast, the partitioning is preserved and Spark skips this second shuffle.
    tag_lists = title_words.join(materialize(top_tags_by_word), "word").repartition(
        num_partitions, "title"
    )

    partial_scores = (
        tag_lists.select("title", "next", inline("offers"))
        .groupBy("title", "tag")
        .agg(
            F.sum("weight").alias("least"),
            F.sum(col("weight") - col("next")).alias("lead"),
            F.sum(when(position == 1, col("next"))).alias("next"),
        )
    )
    unbounded_window = title_window.orderBy(desc("least")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_scores = partial_scores.withColumns(
        {
            "bound": F.sum("next").over(unbounded_window),
            "bar": nth_value("least", k).over(unbounded_window),
        }
    )
    lower_bound = col("least")
    upper_bound = col("bound") + col("lead")

    ascending_window = title_window.orderBy("least")
    max_preceding_bound = greatest(
        F.max(upper_bound).over(
            ascending_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "bound",
    )
    has_no_overlap = (lower_bound > max_preceding_bound) & coalesce(
        upper_bound < lead("least").over(ascending_window), lit(True)
    )
    candidates = partial_scores.filter(isnull("bar") | (upper_bound >= col("bar")))
    return candidates.select(
        "title",
        "bound",
        "tag",
        "least",
        (has_no_overlap | (lower_bound == upper_bound)).alias("placed"),
    )


def _top_voted_tags(model: DataFrame, titles: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tags as ``voted`` for each distinct ``words`` array that matches at least one tag."""
    scaled_weight = F.round(col("weight") * VOTE_SCALE).cast("long").alias("weight")
    weights = model.dropna(subset="word").select("word", "tag", scaled_weight)
    titles = materialize(
        titles.distinct().withColumn("title", monotonically_increasing_id())
    )
    pending_titles = titles
    results = []
    depth = max(DEPTH_STEP, k)
    while (
        num_words := pending_titles.agg(F.sum(size("words"))).first()[0] or 0
    ) or not results:
        num_partitions = max(
            num_words * depth // WEIGHTS_PER_TASK,
            titles.sparkSession.sparkContext.defaultParallelism,
        )
        candidates = materialize(
            _find_candidate_tags(weights, pending_titles, k, depth, num_partitions)
        )
        lookup_keys = (
            candidates.filter("NOT placed")
            .join(pending_titles, "title")
            .withColumn("word", explode("words"))
        )
        # Force a sort-merge join: as a broadcast hash table, the weights take many times their stored size.
        votes = lookup_keys.join(weights.hint("merge"), ["word", "tag"]).select(
            "title", "bound", "tag", "weight"
        )
        votes = votes.union(candidates.filter("placed").drop("placed")).repartition(
            "title"
        )
        scores = votes.groupBy("title", "bound", "tag").agg(
            F.sum("weight").alias("weight")
        )
        is_final = (count_if(col("weight") >= col("bound")) >= k) | (col("bound") == 0)
        top_tags = F.slice(_collect_tags_by_weight(), 1, k).alias("voted")
        ranked = materialize(
            scores.groupBy("title", "bound").agg(top_tags, is_final.alias("sure"))
        )
        results.append(ranked.filter("sure"))
        pending_titles = materialize(
            pending_titles.join(ranked.filter("NOT sure"), "title", "left_semi")
        )
        depth *= DEPTH_STEP
    return (
        reduce(DataFrame.union, results).join(titles, "title").select("words", "voted")
    )


def predict(model: DataFrame, examples: DataFrame, k: int) -> DataFrame:
    """Return each titled post's ``suggested`` tags, best first, and the most frequent tags as the ``baseline``."""
    titled_posts = examples.dropna(subset="words")
    top_tags = _top_voted_tags(model, titled_posts.select("words"), k)

    baseline = model.filter(isnull("word")).agg(_collect_tags_by_weight()).scalar()
    suggested = F.slice(array_union(coalesce("voted", array()), "baseline"), 1, k)
    predictions = skew_safe_join(titled_posts, top_tags, ["words"], "left").withColumn(
        "baseline", baseline
    )
    return predictions.select(
        "post_id", "held_out", "tags", suggested.alias("suggested"), "baseline"
    )


def suggest_tags(posts: DataFrame, folder: str, k: int = NUM_SUGGESTIONS) -> DataFrame:
    """Fit and save the model, suggest ``k`` tags for each titled post, and report the holdout hit rate."""
    examples = materialize(build_examples(posts))
    model = publish(fit(examples.filter("NOT held_out"), k), f"{folder}/model")
    predictions = publish(predict(model, examples, k), f"{folder}/predictions")
    hit_rates = (
        avg(arrays_overlap(name, "tags").cast("int"))
        for name in ("suggested", "baseline")
    )
    report_holdout_metrics(
        predictions.filter(size("tags") > 0), "hit_share", *hit_rates, folder
    )
    suggestions = predictions.select(
        "post_id", "held_out", posexplode("suggested").alias("index", "tag")
    )
    return suggestions.selectExpr("post_id", "index + 1 AS position", "held_out", "tag")
