"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabwright.sources.storage import Workspace


def _with_parents(edges_df: DataFrame) -> DataFrame:
    """Orient edges towards the smaller id, deduplicate them and set each node's ``parent`` to its smallest target."""
    directed_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS target", "moved"
    )
    deduped_df = directed_df.groupBy("node", "target").agg(
        F.max("moved").alias("moved")
    )
    return deduped_df.withColumn(
        "parent", F.min("target").over(Window.partitionBy("node"))
    )


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every node that can reach a smaller id.

    ``edges_df`` has two id columns. Each iteration redirects a node's parent edge to its grandparent (pointer
    jumping) and moves every other edge to the parents of its endpoints, until only star graphs remain. Path
    lengths halve on each iteration. Nodes are never grouped by component: they are matched to their root only
    in a join, where adaptive query execution splits skewed partitions.
    """
    graph_df = workspace.store(
        _with_parents(edges_df.toDF("a", "b").withColumn("moved", lit(True)))
    )
    while not graph_df.filter("moved").isEmpty():
        parents_df = graph_df.filter("target = parent").selectExpr(
            "node AS target", "parent AS above"
        )
        updated_edges_df = graph_df.join(parents_df, "target", "left").selectExpr(
            "IF(target = parent, node, parent) AS a",
            "coalesce(above, target) AS b",
            "target != parent OR above IS NOT NULL AS moved",
        )
        graph_df = workspace.store(_with_parents(updated_edges_df))
    return graph_df.selectExpr("node AS id", "parent AS component")
