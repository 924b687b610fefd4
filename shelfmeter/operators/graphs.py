"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage. This truncates lineage, lets a job survive executor loss, and
makes both sides of the next join plain shuffles, whose skewed partitions Spark can split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import group_by_hashed_keys, is_small, union_all
from shelfmeter.workspace import IterationCheckpoint, snapshot


def resolve_chains(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve chains of `source` to `target` edges, one per source within `keys`, by pointer jumping.

    Returns each source's final `target`, the number of `hops` to it, and whether the path is `cyclic`, in which
    case the other two are null. A self-loop ends a chain. Each iteration doubles the distance covered.
    """
    is_self_loop = F.col("source") == F.col("target")
    hops = F.when(is_self_loop, 0).otherwise(1).cast("bigint")
    checkpoint = IterationCheckpoint()
    walks = checkpoint.advance(
        edges.select(
            *keys, "source", "target", hops.alias("hops"), is_self_loop.alias("ended")
        )
    )
    active_count = walks.filter(~F.col("ended")).count()
    while active_count:
        walks = checkpoint.advance(_extend_walks(walks, keys))
        previous_count = active_count
        active_count = walks.filter(~F.col("ended")).count()
        # At least one remaining acyclic walk finishes per iteration, so no progress means the rest are cyclic.
        if active_count == previous_count:
            break
    result_columns = {
        name: F.when(F.col("ended"), F.col(name)) for name in ("target", "hops")
    }
    return walks.withColumns({**result_columns, "cyclic": ~F.col("ended")}).drop(
        "ended"
    )


def _extend_walks(walks: DataFrame, keys: Sequence[str]) -> DataFrame:
    successors = walks.select(
        *keys,
        F.struct("target", "hops", "ended").alias("next"),
        F.col("source").alias("target"),
    )
    extended = (
        walks.filter(~F.col("ended"))
        .join(successors, [*keys, "target"], "left")
        .select(
            *keys,
            "source",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
            F.coalesce("next.ended", F.lit(True)).alias("ended"),
        )
    )
    return walks.filter("ended").unionByName(extended)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` of the undirected (`source`, `target`) edges with its component's smallest node as `root`.

    Each iteration makes a node's smallest neighbor its parent, shortcuts the parent pointers, and moves the other
    edges to their endpoints' parents (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components"). A leaf, which has no children, is then left with only its parent edge, and both are pruned.
    Long chains halve in each iteration, and the many small components are eliminated in the first.
    """
    input_edges = snapshot(
        links.select(*_order_endpoints(F.col("source"), F.col("target"))).distinct()
    )
    edges = input_edges.filter(F.col("high") != F.col("low"))
    checkpoint = IterationCheckpoint()
    pruned_leaves = []
    while not edges.isEmpty():
        parents = snapshot(
            group_by_hashed_keys(edges, ["high"], F.min("low").alias("parent"))
        )
        pruned_leaves.append(
            parents.join(_distinct_parents(parents), "high", "left_anti")
        )
        edges = checkpoint.advance(_contract_edges(edges, parents))

    # A pruned node's parent is either pruned in a later iteration or is the root, which is never pruned.
    empty = input_edges.filter(F.lit(False)).toDF("high", "parent")
    first_leaves = (pruned_leaves or [empty])[0]
    later_leaves = union_all([empty, *pruned_leaves[1:]])
    roots = resolve_chains(later_leaves.toDF("source", "target"), []).select(
        "source", "target"
    )
    resolved = first_leaves.join(roots.toDF("parent", "root"), "parent", "left").select(
        "high", F.coalesce("root", "parent")
    )
    nodes = input_edges.select(
        F.explode(F.array("high", "low")).alias("source")
    ).distinct()
    labeled = nodes.join(roots.union(resolved), "source", "left")
    return labeled.select(
        F.col("source").alias("node"), F.coalesce("target", "source").alias("root")
    )


def _order_endpoints(source: Column, target: Column) -> list[Column]:
    return [
        F.greatest(source, target).alias("high"),
        F.least(source, target).alias("low"),
    ]


def _distinct_parents(parents: DataFrame) -> DataFrame:
    return parents.select(F.col("parent").alias("high")).distinct()


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    non_leaf_edges = parents.join(_distinct_parents(parents), "high", "left_semi").toDF(
        "one", "low"
    )
    non_tree_edges = (
        edges.join(parents, "high")
        .filter(F.col("low") != F.col("parent"))
        .select("parent", "low")
    )
    with_parents = non_leaf_edges.union(non_tree_edges).join(
        parents.toDF("low", "parent"), "low", "left"
    )
    contracted = with_parents.select(
        *_order_endpoints(F.col("one"), F.coalesce("parent", "low"))
    )
    return contracted.filter(F.col("high") != F.col("low")).distinct()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    graph_key: str,
    *,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, separately for each value of the `graph_key` column.

    `edges` has one row per `source` and `target`, with a `weight`. Dangling nodes distribute their score
    uniformly. Each score is tracked in two parts: the inflow along edges, and a uniform share of the remainder.
    Only the inflow needs a join, and only over nodes that have edges.
    """
    nodes = snapshot(nodes.withColumn("id", F.monotonically_increasing_id()))
    graph_sizes = snapshot(nodes.groupBy(graph_key).agg(F.count("*").alias("size")))
    indexed_edges = snapshot(
        _index_edges(nodes, edges, graph_key).withColumn(
            "share", damping * F.col("share")
        )
    )
    can_broadcast = is_small(graph_sizes)

    def with_scores(df: DataFrame, inflows: DataFrame) -> DataFrame:
        base_score = (1 - F.zeroifnull(F.sum("inflow"))) / F.sum("size")
        base_scores = (
            union_all([graph_sizes, inflows])
            .groupBy(graph_key)
            .agg(base_score.alias("even"))
        )
        joined = df.join(inflows.drop(graph_key), "id", "left").join(
            F.broadcast(base_scores) if can_broadcast else base_scores, graph_key
        )
        return joined.withColumn("score", F.zeroifnull("inflow") + F.col("even"))

    checkpoint = IterationCheckpoint()
    inflows = nodes.filter(F.lit(False)).select(
        graph_key, "id", F.lit(0.0).alias("inflow")
    )
    for _ in range(iterations):
        by_target = with_scores(indexed_edges, inflows).groupBy(
            F.col("target_id").alias("id"), graph_key
        )
        inflows = checkpoint.advance(
            by_target.agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
    return with_scores(nodes, inflows).select(graph_key, "node", "score")


def _index_edges(nodes: DataFrame, edges: DataFrame, graph_key: str) -> DataFrame:
    """Map each edge to numeric `id` and `target_id` endpoints, with its `share` of the source's outgoing weight.

    Edges are shuffled and sorted in every iteration, which is much cheaper with numeric ids than with strings.
    """
    edges = snapshot(edges)
    out_weights = edges.groupBy(graph_key, "source").agg(
        F.sum("weight").alias("outgoing")
    )
    sources = snapshot(
        out_weights.join(
            nodes.withColumnRenamed("node", "source"), [graph_key, "source"]
        )
    )
    targets = nodes.withColumnsRenamed({"node": "target", "id": "target_id"})
    indexed_edges = edges.join(sources, [graph_key, "source"]).join(
        targets, [graph_key, "target"]
    )
    return indexed_edges.select(
        graph_key,
        "id",
        "target_id",
        (F.col("weight") / F.col("outgoing")).alias("share"),
    )
