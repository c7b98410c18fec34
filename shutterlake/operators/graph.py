"""Graph algorithms over an edge table with columns ``src`` and ``dst``.

Each runs to convergence with no iteration limit, and materializes its intermediate results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.ranking import earliest_per_key
from shutterlake.sources.folders import materialize, tidy

# Number of iterations planned as one query before the lineage is truncated.
STEPS_PER_CHECKPOINT = 8

# Search radius for the leader a node merges into. With two or more hops, a hub and all its leaves merge in one step.
MERGE_HOPS = 3

# BFS shortcut settings: iterations before shortcuts are built, maximum out-degree of a chain node, and maximum length.
PATIENCE = 24
CHAIN_WIDTH = 4
MAX_SHORTCUT_HOPS = 1 << 20


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, labelled by its smallest node, and the component ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the nearby node that
    comes first in a new pseudo-random order. The graph shrinks by a constant factor per iteration, so even
    a long chain needs only a logarithmic number of iterations.
    """
    edges = materialize(_to_undirected(edges))
    leader_mappings = [materialize(_select_leaders(edges, seed=0))]
    while not (
        edges := materialize(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings)))
        )

    roots = materialize(reduce(_compose_leader_mappings, reversed(leader_mappings)))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(roots, components, ["leader"]).drop("leader")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter("src != dst").select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("node"))

    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
    min_priority_node = F.min(least(priority("node"), priority("leader")))[
        "node"
    ].alias("leader")
    leaders = neighbours.toDF("node", "leader").groupBy("node").agg(min_priority_node)
    for _ in range(MERGE_HOPS - 1):
        leaders = (
            skew_safe_join(neighbours, leaders.toDF("other", "leader"), ["other"])
            .groupBy("node")
            .agg(min_priority_node)
        )
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _to_undirected(edges)


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    leader_to_root = later.select(
        col("node").alias("leader"), col("leader").alias("root")
    )
    return skew_safe_join(earlier, leader_to_root, ["leader"], "left").select(
        "node", coalesce("root", "leader").alias("leader")
    )


@tidy
def breadth_first(
    seeds: DataFrame, edges: DataFrame, patience: int = PATIENCE
) -> DataFrame:
    """Return each ``node`` reachable from the seeds, its distance in ``hops`` and its smallest shortest-path ``parent``.

    A search still running after ``patience`` iterations is assumed to be traversing long chains. Shortcut edges
    are then added along them, and from that point a node is revisited whenever a better path to it is found.
    """
    node_type = seeds.schema["node"].dataType
    seed_visits = materialize(
        seeds.select("node")
        .distinct()
        .withColumns({"hops": lit(0), "parent": lit(None).cast(node_type)})
    )
    paths = edges.selectExpr(
        "dst AS node", "src", "1 AS length", "src AS parent"
    ).filter("src != node")
    paths = materialize(paths.join(seed_visits, "node", "left_anti"))

    frontier, visits = seed_visits, []
    for step in count():
        if step == patience:
            paths = reduce(DataFrame.unionByName, _iter_shortcuts(paths), paths)
        candidates = paths.join(frontier.selectExpr("node AS src", "hops"), "src")
        candidates = _keep_shortest_visits(
            candidates.selectExpr("node", "hops + length AS hops", "parent")
        )
        if visits:
            visited = reduce(DataFrame.union, visits).selectExpr(
                "node AS seen", "(hops, parent) AS way"
            )
            candidates = candidates.join(
                visited, expr("node = seen AND way <= (hops, parent)"), "left_anti"
            )
        frontier = materialize(candidates)
        visits.append(frontier)
        if frontier.isEmpty():
            break
        # Compact the visit tables in tiers, as in an LSM tree, so each row is rewritten only O(log n) times.
        num_tables = step + 1
        while num_tables % STEPS_PER_CHECKPOINT == 0:
            visits[-STEPS_PER_CHECKPOINT:] = [
                materialize(reduce(DataFrame.union, visits[-STEPS_PER_CHECKPOINT:]))
            ]
            num_tables //= STEPS_PER_CHECKPOINT
    return seed_visits.union(_keep_shortest_visits(reduce(DataFrame.union, visits)))


def _keep_shortest_visits(visits: DataFrame) -> DataFrame:
    return earliest_per_key(visits, ["node"], ["hops", "parent"])


def _iter_shortcuts(paths: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts of 2, 4, 8, ... edges by path doubling. To limit their number, only low out-degree nodes are used."""
    for _ in range(min(paths.count(), MAX_SHORTCUT_HOPS).bit_length() - 1):
        extendable_paths = skew_safe_join(
            paths, paths.selectExpr("src AS node").distinct(), ["node"], "left_semi"
        )
        low_degree_nodes = (
            extendable_paths.groupBy("src").count().filter(col("count") <= CHAIN_WIDTH)
        )
        chain_paths = materialize(
            skew_safe_join(extendable_paths, low_degree_nodes, ["src"], "left_semi")
        )
        if chain_paths.isEmpty():
            return
        doubled = chain_paths.selectExpr("src AS origin", "node AS src").join(
            chain_paths, "src"
        )
        doubled = doubled.selectExpr(
            "node", "origin AS src", "2 * length AS length", "parent"
        ).filter("src != node")
        paths = materialize(earliest_per_key(doubled, ["node", "src"], ["parent"]))
        yield paths


@tidy
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with ``links_in``, ``links_out`` and its PageRank ``score``. The scores sum to 1.

    ``edges`` must have no duplicates or self-loops. Dangling nodes distribute their score evenly over all
    nodes, which only rescales the solution of ``weight = 1 + damping * inflow``. That system is therefore
    iterated, with no global sum per step, until no weight's relative change exceeds ``tolerance``.
    """
    endpoints = (
        nodes.selectExpr("node", "0 AS incoming", "0 AS outgoing")
        .union(edges.selectExpr("dst", "1", "0"))
        .union(edges.selectExpr("src", "0", "1"))
    )
    degrees = materialize(
        endpoints.groupBy("node").agg(
            F.sum("incoming").alias("links_in"), F.sum("outgoing").alias("links_out")
        )
    )
    transitions = edges.join(degrees.hint("merge"), col("src") == col("node")).select(
        "node", "dst", (damping / col("links_out")).alias("share")
    )
    # A zero-weight self-loop keeps every node in the result and carries its previous weight forward.
    transitions = materialize(
        transitions.union(degrees.selectExpr("node", "node", "0.0D"))
    )

    dst_node = col("dst").alias("node")
    update_exprs = expr("1 + sum(share * weight) AS weight"), expr(
        "sum(if(node = dst, weight, 0)) AS previous"
    )
    not_converged = F.abs(col("weight") - col("previous")) > tolerance * col("weight")
    weights = degrees.selectExpr("node", "1.0D AS weight", "0.0D AS previous")
    while not weights.filter(not_converged).isEmpty():
        for _ in range(STEPS_PER_CHECKPOINT):
            # Force a sort-merge join, or Spark would broadcast every iteration's weights and collect them all on the driver.
            weights = (
                weights.hint("merge")
                .join(transitions, "node")
                .groupBy(dst_node)
                .agg(*update_exprs)
            )
        weights = materialize(weights)

    total_weight = weights.agg(F.sum("weight")).scalar()
    return degrees.hint("merge").join(
        weights.select("node", (col("weight") / total_weight).alias("score")), "node"
    )
