"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmeter.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    occurrence_counts,
    segment_ids,
    segment_positions,
    run_starts,
    mix64,
    segment_sums,
)
from shelfmeter.llm.batches import as_bytes, unpack_binary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into words matching `WORD_PATTERN`. A null text has no words.

    `data` holds the concatenated bytes, with each text padded by trailing spaces; `in_word` masks the word bytes.
    Word `i` spans bytes `starts[i]:ends[i]`, and text `t` spans words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, *, fold_case: bool = False) -> None:
        empty, padding = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b" " * 8)
        )
        self.data, self.byte_bounds = unpack_binary(
            pc.binary_join_element_wise(as_bytes(texts), empty, padding)
        )
        if fold_case:
            self.data = self.data | (self.data - ord("A") < 26).view(np.uint8) * 0x20
        self.in_word = (self.data != 0x20) & (self.data - 0x09 > 4)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self._hashes: np.ndarray | None = None
        self._window_counts: dict[int, np.ndarray] = {}

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return segment_sums(mask, self.byte_bounds)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return segment_sums(mask, self.bounds)

    def code_points(self) -> np.ndarray:
        """Count the code points in each text's words."""
        return self.count_bytes(self.in_word & (self.data & 0xC0 != 0x80))

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(characters.encode("ascii"))] = True
        return lookup_table[self.data]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over 8-byte chunks."""
        if self._hashes is None:
            chunk_counts = (self.ends - self.starts + 7) >> 3
            chunk_offsets = lengths_to_offsets(chunk_counts)
            offsets_in_word = segment_positions(chunk_offsets) << 3
            chunk_starts = np.repeat(self.starts, chunk_counts) + offsets_in_word
            chunk_sizes = np.minimum(
                np.repeat(self.ends, chunk_counts) - chunk_starts, 8
            )
            uint64_view = np.ndarray(
                max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
            )
            chunk_hashes = mix64(
                mix64(uint64_view[chunk_starts] & _LOW_BYTE_MASKS[chunk_sizes])
                + (offsets_in_word + chunk_sizes).view(np.uint64)
            )
            self._hashes = np.add.reduceat(chunk_hashes, chunk_offsets[:-1])
        return self._hashes

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and a mask of the n-grams that are complete."""
        text_ids = segment_ids(self.bounds)
        word_indices = np.arange(len(text_ids))
        padded_indices = word_indices + text_ids * (n - 1)
        padded_length = len(text_ids) + len(self.counts) * (n - 1)
        padded_hashes = np.zeros(padded_length + n, np.uint64)
        padded_hashes[padded_indices] = self.hashes()
        ngram_hashes = np.zeros(padded_length, np.uint64)
        for shift in range(n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded_hashes[shift : shift + padded_length]
        return (
            mix64(ngram_hashes[padded_indices]),
            self.bounds[1:][text_ids] - word_indices >= n,
        )

    def window_counts(self, n: int) -> np.ndarray:
        """Count how often the n-gram starting at each word occurs in its text. Incomplete n-grams count as 1."""
        if n not in self._window_counts:
            hashes, _ = self.windows(n)
            self._window_counts[n] = occurrence_counts(
                hashes + segment_ids(self.bounds).view(np.uint64) * GOLDEN_GAMMA
            )
        return self._window_counts[n]

    def in_repeated_window(self, n: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
        is_repeat_start = self.window_counts(n) > 1
        covered = is_repeat_start.copy()
        for shift in range(1, n):
            covered[shift:] |= is_repeat_start[:-shift]
        return covered

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's `n`-word shingles, and the per-text offsets.

        A non-empty text with fewer than `n` words yields a single shingle of all its words.
        """
        hashes, is_shingle = self.windows(n)
        is_shingle[self.bounds[:-1][self.counts > 0]] = True
        hashes = hashes[is_shingle]
        offsets = lengths_to_offsets(self.count_words(is_shingle))
        sort_segments(hashes, offsets)
        is_first_occurrence = run_starts(hashes)
        is_first_occurrence[offsets[:-1][self.counts > 0]] = True
        return hashes[is_first_occurrence], lengths_to_offsets(
            segment_sums(is_first_occurrence, offsets)
        )


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each text's segment of `values` in place."""
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
