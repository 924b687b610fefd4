"""A blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key lie in one cache line."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.arrays import mix64
from shelfmeter.llm.batches import map_batches

_WORDS = [f"word{index}" for index in range(8)]
_BLOCK_BYTES = 64


def build_bloom_filter(
    hashes_df: DataFrame, *, bits_per_key: int = 12, max_bytes: int = 64 << 20
) -> np.ndarray:
    """Build a Bloom filter from the 64-bit `hash` column, returned as one row of eight words per block.

    The size is capped at `max_bytes`. Exceeding its capacity raises the false positive rate, but never causes
    false negatives.
    """
    num_blocks = max(
        1,
        min(
            math.ceil(hashes_df.count() * bits_per_key / 8 / _BLOCK_BYTES),
            max_bytes // _BLOCK_BYTES,
        ),
    )

    def compute_mask_columns(batch_hashes: np.ndarray) -> tuple:
        block_indices, masks = _block_and_bit_masks(batch_hashes, num_blocks)
        return block_indices, *masks.view(np.int64).T

    schema_ddl = ", ".join(f"{name} bigint" for name in ["block", *_WORDS])
    masks_df = map_batches(
        hashes_df,
        schema_ddl,
        lambda batches: (
            compute_mask_columns(batch["hash"].to_numpy()) for batch in batches
        ),
    )
    merged_blocks = (
        masks_df.groupBy("block")
        .agg(*(F.bit_or(word).alias(word) for word in _WORDS))
        .toArrow()
    )
    bits = np.zeros((num_blocks, len(_WORDS)), np.int64)
    for word_index, word in enumerate(_WORDS):
        bits[merged_blocks["block"].to_numpy(), word_index] = merged_blocks[
            word
        ].to_numpy()
    return bits.view(np.uint64)


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False means it is definitely not in the filter."""
    block_indices, masks = _block_and_bit_masks(hashes, len(bits))
    return (bits[block_indices] & masks).all(axis=1)


def _block_and_bit_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and a single-bit mask for each word in that block."""
    keys = hashes.view(np.uint64)
    shifts = mix64(keys)[:, None] >> 6 * np.arange(len(_WORDS), dtype=np.uint64) & 63
    return (keys % num_blocks).view(np.int64), np.uint64(1) << shifts
