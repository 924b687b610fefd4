"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's paragraph
digests. Subtracting two cancels all that they share, however long the texts are, and peeling recovers the rest.
A paragraph is a line without the ASCII white space at its ends; blank ones, order and repeats do not count.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfmeter.llm.arrays import lengths_to_offsets, segment_ids, mix64
from shelfmeter.llm.batches import as_bytes, as_lists, derive_columns

DEFAULT_CELLS = 32

# A digest goes into one cell of each band. A cell has two sums: of its digests, and of their tallies.
_BANDS = 4
_GROWTH_FACTOR = 4
_COUNT_MASK = 2**32 - 1

_DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>"


def fingerprint(docs: DataFrame, *, cells: int = DEFAULT_CELLS) -> DataFrame:
    """Replace `text` by its `fingerprint`: `cells` cells of 16 bytes, in Base64. Equal texts get equal ones.

    A null text counts as empty. Texts of any length are taken whole. Rows are independent, so repeated rows
    repeat and an empty table stays empty. Other columns pass through, unless they have the name of an added one.
    """
    width = _band_width(cells)
    return derive_columns(
        docs,
        ["text"],
        "fingerprint string",
        lambda texts: [_serialize_tables(_ParagraphDigests(texts).tables(width))],
    )


def compare_fingerprints(
    rows: DataFrame, old: str, new: str, *, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Replace two columns of fingerprints with `cells` cells by their difference, without any text at hand.

    `removed` and `added` list the digests of the paragraphs that only the old and only the new version has, and
    `likeness` is the share of all paragraphs that both have, or 1 if there are none. All three are null where the
    versions differ in too many paragraphs: from about half as many as there are cells. Null stands for the
    fingerprint of an empty text. Other rows and columns fare as in `fingerprint`.
    """
    width = _band_width(cells)

    def compare(*versions: pa.Array) -> list:
        before, after = (_read(fingerprints, width) for fingerprints in versions)
        solved, found = _peel(before - after)
        counts = (before[:, 0, :, 1].sum(axis=1) & _COUNT_MASK).view(np.int64)
        where_solved = pa.array(np.arange(len(solved)), mask=~solved)
        return [column.take(where_solved) for column in found.columns(counts)]

    return derive_columns(rows, [old, new], _DIFF_SCHEMA, compare)


def compare_versions(
    docs: DataFrame, versions: Sequence[str], *, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Replace `text` by its `fingerprint`, and each column of other `versions` by how it differs from the text.

    That is a struct of the version's own `fingerprint`, the fields of `compare_fingerprints`, and the number of
    `cells` that it took. Where peeling gets stuck, both tables are built again four times as large, so every
    difference is recovered whole. Nulls, long texts, and other rows and columns fare as in `fingerprint`.
    """
    width = _band_width(cells)

    def compare(texts: pa.Array, *others: pa.Array) -> list:
        old = _ParagraphDigests(texts)
        tables = old.tables(width)
        return [
            _serialize_tables(tables),
            *(
                _diff_versions(old, tables, _ParagraphDigests(other))
                for other in others
            ),
        ]

    structs = [
        f"`{name}` struct<fingerprint string, {_DIFF_SCHEMA}, cells bigint>"
        for name in versions
    ]
    return derive_columns(
        docs, ["text", *versions], ", ".join(["fingerprint string", *structs]), compare
    )


def paragraph_digest(paragraph: str) -> int:
    """The number under which a paragraph is listed as removed or added."""
    return int.from_bytes(
        xxhash.xxh3_64_digest(paragraph.encode().strip()), signed=True
    )


def _band_width(cells: int) -> int:
    if cells < _BANDS or cells % _BANDS:
        raise ValueError(f"the number of cells must be a positive multiple of {_BANDS}")
    return cells // _BANDS


class _ParagraphDigests:
    """The distinct paragraph digests of a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        sets = [
            set(map(bytes.strip, text.split(b"\n"))) - {b""}
            for text in as_bytes(texts).to_pylist()
        ]
        self.counts = np.array([len(paragraphs) for paragraphs in sets])
        self._digests = np.array(
            [xxhash.xxh3_64_intdigest(one) for each in sets for one in each], np.uint64
        )

    def tables(self, width: int, chosen: np.ndarray | None = None) -> np.ndarray:
        """The tables of all texts or of the `chosen`, indexed by text, band, cell and sum."""
        chosen = np.ones(len(self.counts), bool) if chosen is None else chosen
        tables = np.zeros((np.count_nonzero(chosen), _BANDS, width, 2), np.uint64)
        digests = self._digests[np.repeat(chosen, self.counts)]
        _update_cells(
            tables,
            segment_ids(lengths_to_offsets(self.counts[chosen])),
            digests,
            np.stack([digests, _checksum_and_count(digests)], axis=1),
        )
        return tables


@dataclass(frozen=True)
class _RecoveredDigests:
    """Digests, each with the number of its table and whether only the new version has it."""

    owners: np.ndarray
    digests: np.ndarray
    added: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[_RecoveredDigests]) -> _RecoveredDigests:
        return cls(
            *map(
                np.concatenate,
                zip(*((part.owners, part.digests, part.added) for part in parts)),
            )
        )

    def columns(self, old_counts: np.ndarray) -> list[pa.Array]:
        """The columns of `_DIFFERENCE`, given how many paragraphs each old version has."""
        lists, lengths = [], []
        for side in (~self.added, self.added):
            owners = self.owners[side]
            digests = self.digests[side].view(np.int64)
            lengths.append(np.bincount(owners, minlength=len(old_counts)))
            lists.append(
                as_lists(
                    digests[np.lexsort((digests, owners))],
                    lengths_to_offsets(lengths[-1]),
                )
            )
        shared = old_counts - lengths[0]
        union = old_counts + lengths[1]
        return [
            pa.array(
                np.divide(shared, union, out=np.ones(len(union)), where=union > 0)
            ),
            *lists,
        ]


def _diff_versions(
    old: _ParagraphDigests, old_tables: np.ndarray, new: _ParagraphDigests
) -> pa.StructArray:
    width = old_tables.shape[2]
    new_tables = new.tables(width)
    cells = np.zeros(len(old.counts), np.int64)
    parts = []
    pending = np.ones(len(cells), bool)
    remainder = old_tables - new_tables
    while pending.any():
        numbers = np.flatnonzero(pending)
        solved, found = _peel(remainder)
        parts.append(
            _RecoveredDigests(numbers[found.owners], found.digests, found.added)
        )
        cells[numbers], pending[numbers] = _BANDS * width, ~solved
        width *= _GROWTH_FACTOR
        remainder = old.tables(width, pending) - new.tables(width, pending)
    columns = [
        pa.array(_serialize_tables(new_tables)),
        *_RecoveredDigests.joined(parts).columns(old.counts),
        pa.array(cells),
    ]
    return pa.StructArray.from_arrays(
        columns, ["fingerprint", "likeness", "removed", "added", "cells"]
    )


def _peel(tables: np.ndarray) -> tuple[np.ndarray, _RecoveredDigests]:
    """Take digests that are alone in a cell out of `tables` until none is.

    Returns which tables that empties, and their digests. Within one band no digest can be found twice.
    """
    parts, active = [], np.arange(len(tables))
    while len(active):
        changed = np.zeros(len(tables), bool)
        for band in range(_BANDS):
            cells = tables[active, band]
            rows, places = np.nonzero(cells[..., 1])
            owners, sums = active[rows], cells[rows, places]
            added = sums[:, 1] & _COUNT_MASK == _COUNT_MASK
            digests, tallies = np.where(added[:, None], -sums, sums).T
            alone = (tallies == _checksum_and_count(digests)) & (
                _cell_index(digests, band, tables.shape[2]) == places
            )
            parts.append(_RecoveredDigests(owners[alone], digests[alone], added[alone]))
            _update_cells(tables, owners[alone], digests[alone], -sums[alone])
            changed[owners[alone]] = True
        active = np.flatnonzero(changed)
    solved = ~tables.any(axis=(1, 2, 3))
    found = _RecoveredDigests.joined(parts)
    wanted = solved[found.owners]
    return solved, _RecoveredDigests(
        found.owners[wanted], found.digests[wanted], found.added[wanted]
    )


def _update_cells(
    tables: np.ndarray, owners: np.ndarray, digests: np.ndarray, amounts: np.ndarray
) -> None:
    width = tables.shape[2]
    for band in range(_BANDS):
        cells = (owners * _BANDS + band) * width + _cell_index(digests, band, width)
        np.add.at(
            tables.reshape(-1), (2 * cells[:, None] + [0, 1]).ravel(), amounts.ravel()
        )


def _cell_index(digests: np.ndarray, band: int, width: int) -> np.ndarray:
    return (mix64(digests, _BANDS * width + band) % width).view(np.int64)


def _checksum_and_count(digests: np.ndarray) -> np.ndarray:
    """A checksum in the upper half, and a count of 1 in the lower."""
    return mix64(digests) << 32 | 1


def _serialize_tables(tables: np.ndarray) -> list[str]:
    return [
        base64.b64encode(table.tobytes()).decode()
        for table in tables.astype("<u8", copy=False)
    ]


def _read(fingerprints: pa.Array, width: int) -> np.ndarray:
    size = 16 * _BANDS * width
    tables = [
        bytes(size) if text is None else base64.b64decode(text)
        for text in fingerprints.to_pylist()
    ]
    if any(len(table) != size for table in tables):
        raise ValueError(f"a fingerprint does not have {_BANDS * width} cells")
    return np.frombuffer(b"".join(tables), "<u8").reshape(-1, _BANDS, width, 2)
