"""Connected components of a graph whose nodes are hashes, computed by contracting partitions of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.tables import store


class UnionFind:
    """Union-find over `range(num_nodes)`. `roots` maps each node to the smallest node in its component."""

    def __init__(self, num_nodes: int) -> None:
        self.roots = np.arange(num_nodes)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed_roots := self.roots[self.roots], self.roots
            ):
                self.roots = compressed_roots


def find_component_roots(
    edges_df: DataFrame, num_edges: int, *, links_per_task: int = 1 << 20
) -> DataFrame:
    """Map each `node` to its component's `root`, given about `num_edges` edges from a `node` to a smaller `parent`.

    A root is the smallest node in its component and has no output row. Edges are partitioned by source node, and
    each task points every node it sees to the smallest node in its local component. Once no task assigns a parent
    to a node from another partition, each node has a single parent, and pointer jumping resolves the roots.
    """
    num_tasks = max(1, math.ceil(num_edges / links_per_task))

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [partition["node"].to_numpy(), partition["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        components = UnionFind(len(nodes))
        components.unite(*node_indices.reshape(2, -1))
        parents = nodes[components.roots]
        in_other_partition = nodes % num_tasks != partition["task"][0].as_py()
        return pa.table(
            {"node": nodes, "parent": parents, "unsettled": in_other_partition}
        ).filter(nodes != parents)

    def contract_edges(df: DataFrame) -> DataFrame:
        by_task = df.select(
            "node", "parent", F.pmod("node", F.lit(num_tasks)).alias("task")
        ).groupBy("task")
        return by_task.applyInArrow(
            contract_partition, "node bigint, parent bigint, unsettled boolean"
        )

    parents_df = _iterate_until_converged(contract_edges, edges_df, num_tasks)
    if num_tasks > 1:
        parents_df = _iterate_until_converged(_jump_pointers, parents_df, num_tasks)
    return parents_df.select("node", F.col("parent").alias("root"))


def _iterate_until_converged(
    step: Callable[[DataFrame], DataFrame], ties: DataFrame, num_tasks: int
) -> DataFrame:
    while True:
        materialized = store(
            step(ties).coalesce(num_tasks), unsettled=F.count_if("unsettled")
        )
        ties = materialized.rows
        if not materialized.figures["unsettled"]:
            return ties


def _jump_pointers(ties: DataFrame) -> DataFrame:
    grandparents_df = ties.select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )
    parent_changed = F.col("grandparent").isNotNull().alias("unsettled")
    return ties.join(grandparents_df, "parent", "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent"), parent_changed
    )
