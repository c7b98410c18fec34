"""Tests that approximate and heuristic jobs stay within their documented bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shutterlake.plans import analysis
from shutterlake.plans.statements import statement
from shutterlake.reports import tags
from tests.support import datasets
from tests.support.compare import collect_dicts, run_sql, collect_sorted_tuples
from tests.support.naive import group_rows, get_tag_set


def test_distinct_file_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_tuples(analysis.approx_distinct_files(spark, data_dir))

    images_by_year = group_rows(
        run_sql(data_dir, statement("parts/images")), lambda image: image["year"]
    )
    assert [year for year, *_ in estimates] == sorted(images_by_year.keys() - {None})
    cumulative_urls = set()
    for year, image_count, file_count, cumulative_file_count in estimates:
        urls = {image["url"] for image in images_by_year[year]}
        cumulative_urls |= urls
        assert image_count == len(images_by_year[year])
        assert (file_count, cumulative_file_count) == pytest.approx(
            (len(urls), len(cumulative_urls)), rel=0.05, abs=2
        )


def test_file_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = collect_sorted_tuples(
        analysis.approx_file_size_quantiles(spark, data_dir)
    )

    images_with_size = (
        image
        for image in run_sql(data_dir, statement("parts/images"))
        if image["file_size"] is not None
    )
    groups = group_rows(
        images_with_size, lambda image: (image["exif_camera_model"], image["year"])
    )
    assert len(estimates) == len(groups)
    for model, year, count, *quantiles, max_size in estimates:
        sizes = sorted(image["file_size"] for image in groups[model, year])
        assert (count, max_size) == (len(sizes), sizes[-1])
        assert quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_tags_include_all_frequent_and_exclude_rare_tags(spark, data_dir):
    estimates = {
        (row["year"], row["tag"]): row
        for row in collect_dicts(analysis.approx_frequent_tags(spark, data_dir))
    }

    posts = run_sql(data_dir, statement("parts/posts"))
    tag_counts = Counter(
        (post["year"], tag)
        for post in posts
        for tag in post["tags"] or []
        if tag not in (None, "p-news")
    )
    year_totals = Counter(year for year, _ in tag_counts.elements())
    assert estimates.keys() >= {
        key for key, count in tag_counts.items() if 100 * count >= year_totals[key[0]]
    }
    for key, row in estimates.items():
        assert row["year_uses"] == year_totals[key[0]]
        assert tag_counts[key] >= 0.008 * row["year_uses"]
        assert abs(row["uses"] - tag_counts[key]) <= 0.002 * row["year_uses"]


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 100 = 0 THEN 'just enough' WHEN id % 130 = 1 THEN 'too rare' ELSE string(id) END"
    posts = spark.range(300_000).selectExpr(
        "timestamp(NULL) AS date_published", f"array({tag_expr}) AS tags"
    )

    assert collect_sorted_tuples(tags.frequent_tags(posts)) == [
        (None, "just enough", pytest.approx(3000, abs=300), 300_000)
    ]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(weights: dict, labels: dict) -> float:
    total_weight = sum(weights.values())
    internal_weights = Counter()
    strengths = Counter()
    for (a, b), weight in weights.items():
        internal_weights[labels[a]] += weight * (labels[a] == labels[b])
        strengths[labels[a]] += weight
        strengths[labels[b]] += weight
    return sum(
        internal_weights[label] / total_weight - (strength / (2 * total_weight)) ** 2
        for label, strength in strengths.items()
    )


def test_communities_are_connected_and_meet_baseline_modularity(spark, data_dir):
    communities = collect_sorted_tuples(analysis.tag_communities(spark, data_dir))

    posts = datasets.read(data_dir, "blog_posts")
    pair_counts = Counter(
        pair for post in posts for pair in combinations(sorted(get_tag_set(post)), 2)
    )
    weights = {pair: count for pair, count in pair_counts.items() if count >= 2}
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    labels = {tag: community for tag, _, community in communities}
    max_weight_edges = [
        (tag, max(sorted(neighbours), key=neighbours.get))
        for tag, neighbours in adjacency.items()
    ]

    assert [row[:2] for row in communities] == sorted(
        (tag, sum(neighbours.values())) for tag, neighbours in adjacency.items()
    )
    assert labels == reference_connected_components(
        labels, [(a, b) for a, b in weights if labels[a] == labels[b]]
    )
    assert (
        modularity(weights, labels)
        >= modularity(weights, reference_connected_components(labels, max_weight_edges))
        - 1e-9
    )


def test_hub_tag_does_not_merge_separate_communities(spark):
    tag_groups = [[f"{prefix}{n}" for n in range(4)] for prefix in "abcde"]
    posts = [
        (["~everywhere", *pair],)
        for group in tag_groups
        for pair in combinations(group, 2)
    ] * 2

    communities = collect_sorted_tuples(
        tags.tag_communities(spark.createDataFrame(posts, ["tags"])), "tag", "community"
    )

    assert communities[:-1] == [
        (tag, group[0]) for group in tag_groups for tag in group
    ]
