"""Assign shingle sets to cells (blocking), so that any two similar sets share a cell.

Similar sets have a known minimum token overlap. Order all tokens globally, rarest first, and drop the last
(minimum overlap - 1) tokens of each set: the rarest token shared by two similar sets remains in both prefixes
(the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A token's cell is identified by the first set that
contains it, so the many tokens of a near-duplicate cluster produce only a few cells. Most sets have no shared
token in their prefix and are not assigned to any cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.llm.arrays import lengths_to_offsets, segment_positions
from shelfmeter.llm.batches import as_lists, derive_columns, pack_binary
from shelfmeter.llm.jaccard.similarity import Similarity
from shelfmeter.llm.rows import ROW_KEY_COLUMNS, row_key
from shelfmeter.llm.tables import MaterializedTable, lookup_join, store

# A minimum weight per set bounds the number of sets in a tree as well as the number of shingles.
_MIN_WEIGHT = 128

# Fraction of sets sampled to detect hot tokens. This affects how a token is shuffled, never the result.
_SAMPLE_FRACTION = 1 / 32
_MIN_SAMPLE_COUNT = 4
_MAX_HOT_TOKENS = 400_000

_FIRST_ROW_KEY_COLUMNS = [f"first.{name}" for name in ROW_KEY_COLUMNS]


def summarize_shingle_sets(
    docs: DataFrame, similarity: Similarity
) -> MaterializedTable:
    """Assign a `row` id and replace the text with the `size`, `digest` and prefix `tokens` of its shingle set.

    The prefix holds the smallest hashes, just enough to guarantee that similar sets share `needed` of them.
    Requiring more than one prevents a short, widely quoted passage from making documents candidates on its own.
    """

    def get_prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(sizes) // 16)

    def summarize_batch(texts: pa.Array) -> tuple:
        hashes, offsets = similarity.shingle_sets(texts)
        sizes = np.diff(offsets)
        min_overlap = similarity.least_overlap(sizes)
        prefix_lengths = sizes - min_overlap + get_prefix_extension(sizes)
        tokens = as_lists(
            hashes[segment_positions(offsets) < np.repeat(prefix_lengths, sizes)].view(
                np.int64
            ),
            lengths_to_offsets(prefix_lengths),
        )
        return (
            sizes,
            list(map(xxhash.xxh3_128_digest, pack_binary(hashes, offsets).to_pylist())),
            tokens,
            get_prefix_extension(min_overlap),
        )

    schema_ddl = "size bigint, digest binary, tokens array<bigint>, needed bigint"
    summaries_df = derive_columns(
        docs.select("doc_id", *row_key(), "text"), ["text"], schema_ddl, summarize_batch
    )
    return _store_with_token_count(
        summaries_df.withColumn("row", F.monotonically_increasing_id())
    )


def distinct_sets(summaries: MaterializedTable) -> DataFrame:
    """Deduplicate by `digest`, adding a unique hash as the `set` id, the number of `copies` and the `first` copy."""
    by_digest = summaries.rows.filter("size > 0").groupBy("digest")
    min_aggs = [F.min(name).alias(name) for name in ("row", "size", "needed")]
    distinct_df = by_digest.agg(
        *min_aggs, F.min(dedup_sort_key()).alias("first"), F.count("*").alias("copies")
    )
    return summaries.store_beside(distinct_df.withColumn("set", F.xxhash64("row"))).rows


def dedup_sort_key() -> Column:
    """Return a sort key that orders summary rows by id, nulls last, and then by text hash."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY_COLUMNS)


def assign_sets_to_cells(
    docs: DataFrame,
    summaries: MaterializedTable,
    sets_df: DataFrame,
    similarity: Similarity,
    capacity: int,
) -> MaterializedTable:
    """Return one row per `cell` and `set`, with the set's row key, `copies`, `weight` and `earlier` cells.

    Sets in cells whose total weight exceeds `capacity` are reassigned using all their shingles, which separates
    sets that share only boilerplate. At least one set in every similar pair is flagged with `leads`, and
    `centrality` is highest for the set that overlaps most with others.
    """
    coarse_members = summaries.store_beside(
        _memberships(summaries, sets_df.withColumn("needed_to_lead", F.col("needed")))
    )
    cell_loads_df = coarse_members.rows.groupBy("cell").agg(
        F.sum("weight").alias("load")
    )
    oversized_cells = coarse_members.store_beside(
        cell_loads_df.filter(F.col("load") > capacity)
    )
    members_df = lookup_join(
        coarse_members.rows, oversized_cells, ["cell"], "left_anti"
    )
    if oversized_cells.count:
        sets_to_refine_df = sets_df.drop("needed").join(
            lookup_join(coarse_members.rows, oversized_cells, ["cell"], "left_semi"),
            "set",
            "left_semi",
        )
        full_sets = _load_full_sets(
            docs,
            coarse_members.store_beside(
                sets_to_refine_df.select("*", *_FIRST_ROW_KEY_COLUMNS)
            ),
            similarity,
        )
        refined_members_df = _memberships(
            full_sets, full_sets.rows.drop("tokens", *ROW_KEY_COLUMNS)
        )
        members_df = members_df.unionByName(
            refined_members_df.withColumn("cell", F.bitwise_not("cell"))
        )
    preceding_cells_window = (
        Window.partitionBy("set")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coarse_members.store_beside(
        members_df.withColumn(
            "earlier", F.collect_list("cell").over(preceding_cells_window)
        )
    )


def _store_with_token_count(df: DataFrame) -> MaterializedTable:
    return store(df, tokens=F.zeroifnull(F.sum(F.size("tokens"))))


def _load_full_sets(
    docs: DataFrame, selected_sets: MaterializedTable, similarity: Similarity
) -> MaterializedTable:
    def shingle_batch(texts: pa.Array) -> tuple:
        hashes, offsets = similarity.shingle_sets(texts)
        sizes = np.diff(offsets)
        tokens = as_lists(hashes.view(np.int64), offsets)
        return (
            tokens,
            similarity.least_overlap(sizes),
            similarity.least_overlap_with_larger(sizes),
        )

    texts_df = lookup_join(
        docs.select(*row_key(), "text"), selected_sets, ROW_KEY_COLUMNS
    ).dropDuplicates(["row"])
    schema_ddl = "tokens array<bigint>, needed bigint, needed_to_lead bigint"
    return _store_with_token_count(
        derive_columns(texts_df, ["text"], schema_ddl, shingle_batch)
    )


def _memberships(token_table: MaterializedTable, sets_df: DataFrame) -> DataFrame:
    frequency_bucket = F.ceil(F.log2("holders")).alias("level")
    token_counts = _shared_tokens(token_table).groupBy("row", frequency_bucket, "cell")
    token_counts = token_counts.agg(
        F.count("*").alias("tokens"), F.sum("holders").alias("company")
    ).join(sets_df, "row")
    row_window = Window.partitionBy("row")
    set_attributes = {
        "leads": F.sum("tokens").over(row_window) >= F.col("needed_to_lead"),
        "centrality": F.sum("company").over(row_window) / F.col("size"),
        "weight": F.greatest("size", F.lit(_MIN_WEIGHT)),
    }
    suffix_token_count = F.sum("tokens").over(
        row_window.orderBy(F.desc("level"), F.desc("cell"))
    )
    prefix_df = token_counts.withColumns(
        {**set_attributes, "from_the_end": suffix_token_count}
    ).filter("from_the_end >= needed")
    return (
        prefix_df.select(
            "row", "cell", "set", *_FIRST_ROW_KEY_COLUMNS, "copies", *set_attributes
        )
        .distinct()
        .drop("row")
    )


def _shared_tokens(token_table: MaterializedTable) -> DataFrame:
    """Return the approximate document frequency (`holders`) and `cell` of each token a `row` shares with another.

    For hot tokens, both values come from a sample, which avoids the skew of shuffling all their rows to one task.
    """

    def explode_tokens(df: DataFrame) -> DataFrame:
        return df.select("row", F.explode("tokens").alias("token"))

    hot_threshold = max(
        _MIN_SAMPLE_COUNT / _SAMPLE_FRACTION,
        token_table.figures["tokens"] / _MAX_HOT_TOKENS,
    )
    sample_by_token = explode_tokens(
        token_table.rows.sample(_SAMPLE_FRACTION, seed=0)
    ).groupBy("token")
    estimates_df = sample_by_token.agg(
        F.ceil(F.count("*") / _SAMPLE_FRACTION).alias("holders"),
        F.min("row").alias("cell"),
    )
    estimate = F.struct("holders", "cell").alias("estimate")
    hot_tokens = token_table.store_beside(
        estimates_df.filter(F.col("holders") >= hot_threshold).select("token", estimate)
    )

    salted_token_window = Window.partitionBy(
        "token", F.when(F.col("estimate").isNotNull(), F.col("row"))
    )
    doc_frequency = F.coalesce(
        "estimate.holders", F.count("*").over(salted_token_window)
    ).alias("holders")
    cell = F.coalesce("estimate.cell", F.min("row").over(salted_token_window)).alias(
        "cell"
    )
    return (
        lookup_join(explode_tokens(token_table.rows), hot_tokens, ["token"], "left")
        .select("row", doc_frequency, cell)
        .filter("holders > 1")
    )
