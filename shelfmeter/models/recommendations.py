"""Recommend items that a visitor has not interacted with yet.

A visitor belongs to several audiences: one per site they use, weighted by their usage, and one for the whole
network. Each audience ranks items by their share of its interactions, and an item's score is the maximum across the
visitor's audiences. For a visitor who has seen `n` items, the top `n + k` candidates of each ranking therefore give
the exact top `k`, and the cost is linear in the number of interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, materialize_in_memory
from shelfmeter.operators.ordering import with_row_index, top_k
from shelfmeter.operators.skew import salted_join
from shelfmeter.workspace import snapshot

_SITE_WEIGHT, _NETWORK_WEIGHT = 0.8, 0.2
_NETWORK = "network"
_VISITOR_ITEM_KEYS = ["idvisitor", "identifier"]
_RANKS_PER_CHUNK = 10_000


def recommend_items(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return up to `k` top-scoring unseen items per visitor, given `used_item_facts` rows with an `idvisitor`."""
    audiences = F.explode(
        F.array(F.col("idsite").cast("string"), F.lit(_NETWORK))
    ).alias("audience")
    interactions = snapshot(
        interactions.select(*_VISITOR_ITEM_KEYS, audiences).distinct()
    )
    user_counts = interactions.groupBy("audience", "identifier").agg(
        F.count("*").alias("users")
    )
    rankings = with_row_index(
        user_counts, ["audience", F.desc("users"), "identifier"], "rank"
    )

    candidates = salted_join(
        _candidate_ranks(_audience_memberships(interactions, rankings), k),
        rankings,
        ["rank"],
    )
    scores = candidates.groupBy(*_VISITOR_ITEM_KEYS).agg(
        F.max(F.col("weight") * F.col("users")).alias("score")
    )
    unseen_items = scores.join(
        interactions.filter(F.col("audience") == _NETWORK),
        _VISITOR_ITEM_KEYS,
        "left_anti",
    )
    top_items = top_k(unseen_items, ["idvisitor"], [F.desc("score"), "identifier"], k)
    return top_items.select("idvisitor", "position", "identifier", "score")


def _audience_memberships(interactions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return one row per visitor and audience.

    Each has the visitor's seen-item count (`known`), the score `weight` per user, and the audience's `first` and
    `last` rank.
    """
    is_network = F.col("audience") == _NETWORK
    interaction_counts = interactions.groupBy("idvisitor", "audience").agg(
        F.count("*").alias("own")
    )
    seen_counts = (
        interactions.filter(is_network)
        .groupBy("idvisitor")
        .agg(F.count("*").alias("known"))
    )
    aggregates = (
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        F.sum("users").alias("uses"),
    )
    audience_stats = broadcast_if_small(
        materialize_in_memory(rankings.groupBy("audience").agg(*aggregates))
    )
    affinity = F.when(is_network, _NETWORK_WEIGHT).otherwise(
        _SITE_WEIGHT * F.col("own") / F.col("known")
    )
    memberships = interaction_counts.join(seen_counts, "idvisitor").join(
        audience_stats, "audience"
    )
    return snapshot(memberships.withColumn("weight", affinity / F.col("uses")))


def _candidate_ranks(memberships: DataFrame, k: int) -> DataFrame:
    # Explode the ranks in chunks to bound the array size, even for a visitor who has seen every item.
    end = F.least("last", F.col("first") + F.col("known") + k - 1)
    start = F.col("start")
    chunks = memberships.withColumn(
        "start", F.explode(F.sequence("first", end, F.lit(_RANKS_PER_CHUNK)))
    )
    chunk_ranks = F.sequence(start, F.least(end, start + _RANKS_PER_CHUNK - 1))
    return chunks.select("idvisitor", "weight", F.explode(chunk_ranks).alias("rank"))
