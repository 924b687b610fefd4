"""Compute exact top-k item co-occurrences across baskets, even when basket sizes are heavily skewed.

Items are hashed into blocks, and each pair of blocks forms a tile. Each basket sends a tile only its items from
those two blocks. Pairs are generated, counted and pruned to the top k within the tile's task, so raw pairs are
never shuffled and a large basket's pairs are spread across all tiles. Three lossless optimizations skip most pairs:

* A pair needs at least two shared baskets, so items that appear in only one basket are dropped.
* For the same reason, an item's largest basket is never expanded. It is only checked for pairs found elsewhere.
* Items with identical basket sets are grouped (`twins`). One representative is queried for the whole group, and
  only the first k + 1 members can appear in any ranking.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.frames import value_range
from shelfmeter.operators.ordering import top_k
from shelfmeter.workspace import snapshot

MIN_COOCCURRENCES = 2

_TILES_PER_TASK = 4
_MAX_ITEMS_PER_BLOCK = 10_000


def top_companions(basket_items: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `other` items per `item` by `shared` basket count, given (`basket`, `item`) rows.

    Ties are broken by ascending `other`. `similarity` is the cosine similarity of the two items' basket sets.
    Baskets and items may be structs.
    """
    basket_items = snapshot(basket_items.select("basket", "item").distinct())
    sizes = snapshot(basket_items.groupBy("basket").agg(F.count("*").alias("size")))
    items = _frequent_items(basket_items.join(sizes, "basket"))
    # Keep k + 1 rows, because an item may appear in its own group's top matches.
    candidates = top_k(items, ["twins"], ["id"], k + 1).withColumn(
        "asks", F.col("position") == 1
    )
    num_tasks = int(basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = math.ceil(
        max(
            math.sqrt(_TILES_PER_TASK * num_tasks),
            value_range(sizes, "size")[1] / _MAX_ITEMS_PER_BLOCK,
        )
    )
    pairs = _shared_baskets(
        _build_tiles(basket_items.join(candidates, "item"), num_blocks).repartition(
            num_tasks, "tile"
        )
    )
    top_pairs = snapshot(
        top_k(pairs, ["asker"], [F.desc("shared"), "other_id"], k + 1).drop("position")
    )

    representatives = items.groupBy("twins").agg(F.min("id").alias("asker"))
    matches = items.join(
        snapshot(representatives.join(top_pairs, "asker")), "twins"
    ).filter(F.col("id") != F.col("other_id"))
    other_items = items.select("id", "item", "reach").toDF(
        "other_id", "other", "other_reach"
    )
    top_matches = top_k(matches, ["id"], [F.desc("shared"), "other_id"], k).join(
        other_items, "other_id"
    )
    similarity = F.col("shared") / F.sqrt(
        F.col("reach").cast("double") * F.col("other_reach")
    )
    return top_matches.select(
        "item", "position", "other", "shared", similarity.alias("similarity")
    )


def _frequent_items(basket_items: DataFrame) -> DataFrame:
    """Return frequent items with basket count (`reach`), `largest` basket, basket-set hash (`twins`) and ordered `id`."""
    signature = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(salt), "basket")).alias(salt)
            for salt in ("high", "low")
        )
    )
    largest = F.max(F.struct("size", "basket"))["basket"]
    items = basket_items.groupBy("item").agg(
        F.count("*").alias("reach"), largest.alias("largest"), signature.alias("twins")
    )
    sorted_items = items.filter(F.col("reach") >= MIN_COOCCURRENCES).orderBy("item")
    return snapshot(sorted_items.withColumn("id", F.monotonically_increasing_id()))


def _build_tiles(basket_items: DataFrame, num_blocks: int) -> DataFrame:
    """Pair one block's query items (`askers`) with another block's candidates (`others`), per basket and `tile`.

    In their largest basket, query items collapse into a single entry with a null id.
    """
    query_item = F.struct(
        F.when(F.col("largest") != F.col("basket"), F.col("id")).alias("asker"),
        "largest",
    )
    aggs = F.collect_set(F.when(F.col("asks"), query_item)).alias(
        "askers"
    ), F.collect_list("id").alias("others")
    blocks = snapshot(
        basket_items.groupBy(
            "basket", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("block")
        ).agg(*aggs)
    )
    nonempty_blocks = blocks.groupBy("basket").agg(
        F.collect_list("block").alias("filled")
    )
    pairs = blocks.join(nonempty_blocks, "basket").withColumn(
        "facing", F.explode("filled")
    )
    block = F.col("block")
    other_block = F.col("facing")
    queries = pairs.filter(F.size("askers") > 0).select(
        "basket", (block * num_blocks + other_block).alias("tile"), "askers"
    )
    return queries.join(
        pairs.select(
            "basket", (other_block * num_blocks + block).alias("tile"), "others"
        ),
        ["basket", "tile"],
    )


def _shared_baskets(tiles: DataFrame) -> DataFrame:
    """Count `shared` baskets per (`asker`, `other_id`) pair. Every key includes the tile, which avoids a shuffle."""
    pairs = tiles.select("tile", "others", F.inline("askers")).withColumn(
        "other_id", F.explode("others")
    )
    pair_counts = pairs.groupBy("tile", "other_id", "largest", "asker").count()
    in_largest = F.bool_or(F.col("asker").isNull()).over(
        Window.partitionBy("other_id", "tile", "largest")
    )
    shared = pair_counts.select(
        "asker", "other_id", (F.col("count") + in_largest.cast("int")).alias("shared")
    )
    return shared.filter(
        F.col("asker").isNotNull() & (F.col("shared") >= MIN_COOCCURRENCES)
    )
