"""Community detection in a weighted graph by linking each node to its best-scoring neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from shutterlake.operators.graph import connected_components
from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.ranking import most_frequent
from shutterlake.sources.folders import materialize

# Criteria for selecting a node's best neighbour. Raw weight gives the tightest communities, but merges them all
# when one hub is every node's heaviest neighbour; cosine similarity normalises by the neighbour's strength.
CRITERIA = ("weight", "cosine")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``strength`` (weighted degree) and ``community``, labelled by its smallest node.

    ``edges`` must list each undirected edge once, as ``a``, ``b`` and ``weight``. Nodes are clustered into connected
    communities once per criterion, and the clustering with the higher modularity is returned.
    """
    adjacency = materialize(edges).selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    strengths = materialize(
        adjacency.groupBy("node").agg(F.sum("weight").alias("strength"))
    )

    scored_edges = skew_safe_join(
        adjacency, strengths.withColumnRenamed("node", "other"), ["other"]
    )
    # A node's own strength is constant across its neighbours, so it is omitted from the denominator.
    scored_edges = scored_edges.withColumn("cosine", col("weight") / sqrt("strength"))
    best_neighbours = scored_edges.groupBy("node").agg(
        *(most_frequent("other", name).alias(name) for name in CRITERIA)
    )
    # Include the criterion in the node ID, so that one connected components run covers both clusterings.
    links = best_neighbours.unpivot("node", CRITERIA, "criterion", "other").selectExpr(
        "struct(criterion, node) AS src", "struct(criterion, other AS node) AS dst"
    )
    memberships = materialize(
        connected_components(links).selectExpr("node.*", "component.node AS community")
    )

    best_criterion = (
        _compute_modularities(adjacency, memberships)
        .agg(most_frequent("criterion", "modularity"))
        .scalar()
    )
    return strengths.join(
        memberships.filter(col("criterion") == best_criterion), "node"
    ).drop("criterion")


def _compute_modularities(adjacency: DataFrame, memberships: DataFrame) -> DataFrame:
    neighbour_memberships = memberships.toDF("criterion", "other", "other_community")
    labelled_edges = skew_safe_join(
        skew_safe_join(adjacency, memberships, ["node"]),
        neighbour_memberships,
        ["criterion", "other"],
    )
    community_weights = labelled_edges.groupBy("criterion", "community").agg(
        F.sum(expr("if(community = other_community, weight, 0)")).alias("inside"),
        F.sum("weight").alias("strength"),
    )
    modularity = (
        F.sum("inside") / F.sum("strength")
        - F.sum(col("strength") ** 2) / F.sum("strength") ** 2
    )
    # Cast to float so that rounding errors from summation order do not break ties.
    return community_weights.groupBy("criterion").agg(
        modularity.cast("float").alias("modularity")
    )
