"""Partition the members of each cell into trees of bounded size, and traverse the trees to find matches.

Every member has one primary tree in its cell, and each tree is self-joined. In a cell with several trees, some
members are also replicated to all the other trees, in batches (`shifts`) that each form a tree of replicas.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.arrays import lengths_to_offsets
from shelfmeter.llm.batches import map_batches
from shelfmeter.llm.jaccard.components import UnionFind, find_component_roots
from shelfmeter.llm.jaccard.signature_tree import SignatureTree, token_bitmaps
from shelfmeter.llm.jaccard.similarity import Similarity
from shelfmeter.llm.rows import ROW_KEY_COLUMNS, row_key
from shelfmeter.llm.tables import MaterializedTable, lookup_join, store


@dataclass(frozen=True)
class Forest:
    """A similarity join over the output of `assign_sets_to_cells`, using trees with a weight of about `capacity`."""

    docs: DataFrame
    members: MaterializedTable
    similarity: Similarity
    capacity: int

    def counted_groups(self) -> DataFrame:
        """Return each matched `set` with its `group` and matching document count (`links`). Replicates all leaders."""
        cells = self._cells(F.sum(F.when(F.col("leads"), F.col("weight"))))
        matches = self._traverse(self.members.rows, cells, F.col("leads"), at_home=True)
        return _merge_components(matches).join(
            matches.rows.groupBy("set").agg(F.sum("links").alias("links")), "set"
        )

    def groups(self) -> DataFrame:
        """Return each matched `set` with its `group`, without comparing sets already known to be connected.

        The first pass replicates only the most central set of each cell, which connects most of a near-duplicate
        cluster. Any missing edge has an endpoint outside the cell's largest group and an endpoint that is a leader
        (`leads`). The second pass therefore only needs to replicate either the sets outside the largest group or
        the leaders, whichever have the lower total weight.
        """
        cells = self._cells(F.lit(1), F.max_by("set", "centrality").alias("center"))
        matches = self._traverse(
            self.members.rows, cells, F.col("set") == F.col("center"), at_home=True
        )
        groups_df = _merge_components(matches)
        if not cells.figures["split"]:
            return groups_df

        split_members_df = (
            lookup_join(self.members.rows, cells, ["cell"])
            .filter("trees > 1")
            .drop("shifts", "center")
        )
        labeled_df = split_members_df.join(groups_df, "set", "left").withColumn(
            "group", F.coalesce("group", "set")
        )
        members_df = self.members.store_beside(labeled_df).rows
        group_leader_weight = F.sum(F.when(F.col("leads"), F.col("weight"))).alias(
            "leaders"
        )
        group_weights_df = members_df.groupBy("cell", "trees", "group").agg(
            F.sum("weight").alias("weight"), group_leader_weight
        )
        weight_outside_largest = F.sum("weight") - F.max("weight")
        leader_weight = F.sum("leaders")
        replication_plan_df = group_weights_df.groupBy("cell", "trees").agg(
            F.when(
                weight_outside_largest < leader_weight, F.max_by("group", "weight")
            ).alias("largest"),
            F.ceil(
                F.least(weight_outside_largest, leader_weight) / self.capacity
            ).alias("shifts"),
        )
        cells = self.members.store_beside(replication_plan_df.filter("shifts > 0"))
        if not cells.count:
            return groups_df
        should_replicate = F.coalesce(F.col("group") != F.col("largest"), "leads")
        return _merge_components(
            matches,
            self._traverse(
                members_df.drop("trees"), cells, should_replicate, at_home=False
            ),
        )

    def _cells(
        self, replicated_weight: Column, *extra_aggs: Column
    ) -> MaterializedTable:
        """Compute the number of `trees` and replica batches (`shifts`) for each cell that could contain a match."""
        num_trees = F.least(F.ceil(F.sum("weight") / self.capacity), F.count("*"))
        num_replica_batches = F.least(
            F.ceil(replicated_weight / self.capacity), num_trees
        )
        has_candidates = ((F.count("*") > 1) & F.bool_or("leads")).alias("promising")
        cells_df = self.members.rows.groupBy("cell").agg(
            num_trees.alias("trees"),
            num_replica_batches.alias("shifts"),
            has_candidates,
            *extra_aggs,
        )
        num_split_cells = F.count_if(F.col("trees") > 1)
        return self.members.store_beside(
            cells_df.filter("promising").drop("promising"), split=num_split_cells
        )

    def _traverse(
        self,
        members_df: DataFrame,
        cells: MaterializedTable,
        should_replicate: Column,
        *,
        at_home: bool,
    ) -> MaterializedTable:
        """Shuffle each text to its assigned tasks, and run one traversal per tree and replica batch."""
        planned_df = lookup_join(members_df, cells, ["cell"]).withColumn(
            "travels", should_replicate
        )
        assignments = store(
            planned_df.select(
                *ROW_KEY_COLUMNS,
                "cell",
                "set",
                "copies",
                "earlier",
                "travels",
                F.inline(_task_assignments()),
            )
        )
        assigned_texts_df = lookup_join(
            self.docs.select(*row_key(), "text"), assignments, ROW_KEY_COLUMNS
        )
        member_struct = F.struct(
            "set", "copies", "earlier", "travels", "visits", "text"
        )
        tasks_df = assigned_texts_df.groupBy("cell", "tree", "shift").agg(
            F.collect_set(member_struct).alias("seats")
        )
        similarity = self.similarity

        def run_traversals(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for batch in batches:
                tasks = zip(batch["seats"], batch["shift"].to_pylist())
                matches = [
                    _join_within_task(
                        members.values, similarity, at_home and replica_batch == 0
                    )
                    for members, replica_batch in tasks
                ]
                yield [np.concatenate(column) for column in zip(*matches)]

        return store(
            map_batches(
                tasks_df, "set bigint, parent bigint, links bigint", run_traversals
            )
        )


def _task_assignments() -> Column:
    """Assign a member to its primary tree in every batch and, if replicated, to every other tree in one batch."""

    def index_range(count: Column) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), count - 1)

    def make_assignment(tree: Column, batch: Column, is_replica: bool) -> Column:
        return F.struct(
            tree.alias("tree"), batch.alias("shift"), F.lit(is_replica).alias("visits")
        )

    num_trees = F.col("trees")
    num_replica_batches = F.col("shifts")
    primary_tree = F.pmod("set", num_trees)
    replica_batch = F.pmod(F.xxhash64("set"), num_replica_batches)
    primary_assignments = F.transform(
        index_range(num_replica_batches),
        lambda batch: make_assignment(primary_tree, batch, False),
    )
    replica_assignments = F.transform(
        index_range(num_trees - 1),
        lambda offset: make_assignment(
            (primary_tree + offset + 1) % num_trees, replica_batch, True
        ),
    )
    return F.when(
        F.col("travels") & (num_trees > 1),
        F.concat(primary_assignments, replica_assignments),
    ).otherwise(primary_assignments)


def _join_within_task(
    members: pa.StructArray, similarity: Similarity, include_self_join: bool
) -> tuple[np.ndarray, ...]:
    """Return each set matched in this task, the smallest set id in its local component and its matching document count.

    Individual pairs are never emitted. To avoid double counting, a match is counted only in the first cell that
    both sets share and, if both are replicated, only in the primary tree of the set with the smaller id.
    """
    set_ids, first_indices = np.unique(
        members.field("set").to_numpy(), return_index=True
    )
    members, threshold = members.take(first_indices), similarity.ratio
    copies, is_replicated, is_replica = (
        members.field(name).to_numpy(False) for name in ("copies", "travels", "visits")
    )
    components = UnionFind(len(set_ids))
    match_counts = np.zeros(len(set_ids), np.int64)

    if not is_replica.all() and (include_self_join or is_replica.any()):
        hashes, offsets = similarity.shingle_sets(members.field("text"))
        bitmaps = token_bitmaps(hashes, offsets)
        sizes = np.diff(offsets)
        primary_tree = SignatureTree(bitmaps, sizes, np.flatnonzero(~is_replica))
        probe_trees = [primary_tree] if include_self_join else []
        if is_replica.any():
            probe_trees.append(
                SignatureTree(bitmaps, sizes, np.flatnonzero(is_replica))
            )
        earlier_cells = members.field("earlier")
        earlier_cell_bitmaps = token_bitmaps(
            earlier_cells.flatten().to_numpy(),
            lengths_to_offsets(earlier_cells.value_lengths().to_numpy()),
        )
        for probe_tree in probe_trees:
            for left, right in primary_tree.links(probe_tree, threshold):
                components.unite(left, right)
                counted_elsewhere = (
                    earlier_cell_bitmaps[left] & earlier_cell_bitmaps[right]
                ).any(axis=1)
                counted_elsewhere |= (
                    is_replica[right] & is_replicated[left] & (left > right)
                )
                np.add.at(
                    match_counts,
                    left[~counted_elsewhere],
                    copies[right[~counted_elsewhere]],
                )
                np.add.at(
                    match_counts,
                    right[~counted_elsewhere],
                    copies[left[~counted_elsewhere]],
                )

    has_match = np.bincount(components.roots)[components.roots] > 1
    return (
        set_ids[has_match],
        set_ids[components.roots[has_match]],
        match_counts[has_match],
    )


def _merge_components(
    matches: MaterializedTable, *extra_matches: MaterializedTable
) -> DataFrame:
    """Return each matched `set`, with the smallest set id in its connected component as its `group`."""
    edges_df, num_edges = matches.rows, matches.count
    for table in extra_matches:
        edges_df = edges_df.unionByName(table.rows)
        num_edges = num_edges + table.count
    roots_df = find_component_roots(
        edges_df.filter("parent < set").withColumnRenamed("set", "node"), num_edges
    ).toDF("set", "group")
    return roots_df.union(roots_df.select("group", "group").distinct())
