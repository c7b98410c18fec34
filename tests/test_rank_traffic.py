"""Tests that PageRank iterations run on the executors without collecting the graph to the driver."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shutterlake.operators.graph import page_rank
from tests.support.tasks import recording_tasks


def test_graph_is_not_collected_on_every_iteration(spark, tmp_path):
    num_nodes = 30_000
    nodes = spark.range(num_nodes).toDF("node")
    edges = spark.range(4 * num_nodes).selectExpr(
        f"id % {num_nodes} AS src", f"pmod(xxhash64(id), {num_nodes}) AS dst"
    )

    with recording_tasks(spark, tmp_path) as tasks:
        ranks = page_rank(nodes, edges.filter("src != dst").distinct())

    assert ranks.agg(count("*"), F.sum("score")).first() == (
        num_nodes,
        pytest.approx(1),
    )
    assert sum(task.result_bytes for task in tasks) < 150 * num_nodes
