"""Pre-filter rows, without shuffling them, against a lookup table that is too large to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the broadcast filter. Five million keys give a false positive rate of about 1%.
_WORDS = 1 << 20
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split `df` into rows whose `key` is definitely not in `lookup`, and possible matches.

    Only the possible matches need an exact join. The key must have the same type on both sides.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_WORDS))
    bit_positions = (
        F.pmod(F.hash(key, F.lit(seed)), F.lit(64)) for seed in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.filter(~might_match).drop(*bloom_filter.columns), joined.filter(
        might_match
    ).drop(*bloom_filter.columns)
