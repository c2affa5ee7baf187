"""Distributed union-find over an edge list that does not have to fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.batches import map_groups
from hirelake.llm.joins import salted_join
from hirelake.runtime import materialize

LINKS_PER_TASK = 250_000


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node of the edges (a, b).

    The root is the smallest node in its connected component. Each iteration runs union-find within
    partitions of bounded size, then points each node at its grandparent (pointer jumping). Edges
    are partitioned by their larger endpoint, so a hub's edges spread across all partitions. Each
    iteration is materialized to shared storage.
    """
    forest = links.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    forest = materialize(forest.distinct())
    partition_id = F.pmod(
        F.xxhash64("node"), F.lit(max(math.ceil(forest.count() / LINKS_PER_TASK), 1))
    )
    while True:
        partitioned = forest.withColumn("part", partition_id)
        forest = materialize(
            map_groups(
                partitioned, ["part"], _run_union_find, "node long, root long"
            ).distinct()
        )
        if _is_flat(forest):
            return forest
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        forest = salted_join(forest, parents, ["root"], "node", "left")
        forest = forest.selectExpr("node", "coalesce(above, root) AS root").distinct()


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").count() == 0


def _run_union_find(links: pa.Table) -> pa.Table:
    """Attach roots to smaller roots and compress paths until no edge connects two trees."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        left, right = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_child = nodes[parent] != nodes
    return pa.table({"node": nodes[is_child], "root": nodes[parent][is_child]})
