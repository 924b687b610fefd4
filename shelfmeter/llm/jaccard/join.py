"""Near-duplicate clustering and deduplication by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.jaccard.cells import (
    assign_sets_to_cells,
    summarize_shingle_sets,
    distinct_sets,
    dedup_sort_key,
)
from shelfmeter.llm.jaccard.forest import Forest
from shelfmeter.llm.jaccard.similarity import Similarity
from shelfmeter.llm.rows import ROW_KEY_COLUMNS, row_key, unnest_columns, nest_columns
from shelfmeter.llm.tables import lookup_join, store

TREE_SHINGLES = 1 << 16


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = True,
    tree_shingles: int = TREE_SHINGLES,
) -> DataFrame:
    """Run a similarity self-join on `docs` (`doc_id`, `text`) and return one row per input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width produces a single
    shingle of all its words. The output columns are `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    row's connected component) and `n_links` (the number of other rows it matches directly).

    Counting links requires a pairwise comparison of all trees in a large near-duplicate cluster. With
    `count_links=False`, `n_links` is omitted and sets already known to be connected are not compared, so the cost
    is linear in the cluster size. `tree_shingles` controls task size and never affects the result.

    Null texts and texts with no words have no shingles and match nothing. Texts are never truncated, and the
    threshold is inclusive. Each row is a separate document, even if its id is duplicated or null; a component with
    only null ids has a null `component_id`. Empty input returns no rows. Other columns are ignored.
    """
    component_id = F.when(~F.col("leader.unnamed"), F.col("leader.id")).otherwise(
        F.col("doc_id")
    )
    columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
    ]
    if count_links:
        columns.append(F.zeroifnull("n_links").alias("n_links"))
    return _with_representatives(docs, similarity, count_links, tree_shingles).select(
        *columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    tree_shingles: int = TREE_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_join` component, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an
    arbitrary one is kept. Rows with no words belong to no component and are all kept. Empty input returns no rows.
    """
    members = _with_representatives(docs, similarity, False, tree_shingles).filter(
        F.col("leader").isNotNull()
    )
    key_counts = members.groupBy(
        *ROW_KEY_COLUMNS, (dedup_sort_key() == F.col("leader")).alias("wins")
    ).count()
    duplicates = store(
        key_counts.filter(~F.col("wins") | (F.col("count") > 1)),
        repeated_winners=F.count_if("wins"),
    )
    keyed_docs = nest_columns(docs, *row_key())
    deduplicated = lookup_join(keyed_docs, duplicates, ROW_KEY_COLUMNS, "left_anti")
    if duplicates.figures["repeated_winners"]:
        representatives = lookup_join(
            keyed_docs,
            store(duplicates.rows.filter("wins")),
            ROW_KEY_COLUMNS,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            representatives.dropDuplicates(ROW_KEY_COLUMNS)
        )
    return unnest_columns(deduplicated)


def _with_representatives(
    docs: DataFrame, similarity: Similarity, count_links: bool, capacity: int
) -> DataFrame:
    """Return per-row shingle summaries, with the component's `leader` and optionally `n_links` on matched rows."""
    summaries = summarize_shingle_sets(docs, similarity)
    sets = distinct_sets(summaries)
    forest = Forest(
        docs,
        assign_sets_to_cells(docs, summaries, sets, similarity, capacity),
        similarity,
        capacity,
    )
    clustered = sets.join(
        forest.counted_groups() if count_links else forest.groups(), "set", "left"
    )
    columns = ["digest", "first", F.coalesce("group", "set").alias("group")]
    if count_links:
        columns.append((F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"))
    matched = summaries.store_beside(
        clustered.filter((F.col("copies") > 1) | F.col("group").isNotNull()).select(
            *columns
        )
    )
    representatives = matched.store_beside(
        matched.rows.groupBy("group").agg(F.min("first").alias("leader"))
    )
    return lookup_join(
        lookup_join(summaries.rows.drop("tokens"), matched, ["digest"], "left"),
        representatives,
        ["group"],
        "left",
    )
