"""Cross-document line deduplication, using a sharded minimal perfect hash instead of a join on lines.

Only 128-bit line hashes are shuffled for counting. Each index shard is a perfect hash over distinct line hashes,
whose slots index three arrays: the fingerprint, the document count and the id of the document that retains the
line. This takes about 20 bytes per line. Lines found in only one document are never dropped, so they are not
indexed; the fingerprint check rejects them when they hash to another line's slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from shelfmeter.llm.batches import (
    parse_arrow_schema,
    as_bytes,
    as_lists,
    derive_columns,
    map_batches,
    slice_batches,
)
from shelfmeter.llm.perfect_hash import PerfectHash
from shelfmeter.llm.rows import ROW_KEY_COLUMNS, row_key, unnest_columns, nest_columns
from shelfmeter.llm.tables import lookup_join, store
from shelfmeter.workspace import snapshot

_RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"
_SHARD_SCHEMA = "shard int, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, keepers binary"
_BYTES_PER_LINE = 21
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of the line keys of at least `min_chars` code points that occur in multiple documents."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines of `text` across `docs`, and add `n_lines` (before deduplication) and `n_dropped`.

    Text is split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a
    key has at least `min_chars` code points and occurs in at least `min_documents` documents, the document with
    the largest `doc_id` retains every occurrence and the line is dropped from all others.

    A null text is treated as one empty line. Texts are never truncated. Rows with the same id count as one
    document, but each is returned. Rows with a null id are excluded from the counts and retain no duplicate
    lines. Empty input returns no rows. Other columns pass through unless an added column has the same name.
    """
    return drop_indexed_lines(
        docs, build_line_index(docs, min_chars=min_chars), min_documents=min_documents
    )


def build_line_index(
    docs: DataFrame, *, min_chars: int = 20, lines_per_shard: int = 1 << 18
) -> LineIndex:
    """Count distinct documents per line key and write the index to the shared directory."""
    line_hashes = _hash_lines(
        docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text"), min_chars
    )
    aggregates = F.count_distinct("doc_id").alias("documents"), F.max("doc_id").cast(
        "bigint"
    ).alias("keeper")
    duplicates = store(
        line_hashes.groupBy("high", "low").agg(*aggregates).filter("documents > 1")
    )
    n_shards = max(1, math.ceil(duplicates.count / lines_per_shard))
    schema = parse_arrow_schema(_SHARD_SCHEMA)
    by_shard = duplicates.rows.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
    shards = by_shard.applyInArrow(
        lambda lines: pa.Table.from_pylist([_IndexShard.build(lines)], schema),
        _SHARD_SCHEMA,
    )
    return LineIndex(
        snapshot(shards.coalesce(n_shards)), n_shards, duplicates.count, min_chars
    )


def drop_indexed_lines(
    docs: DataFrame,
    index: LineIndex,
    *,
    min_documents: int = 3,
    broadcast_bytes: int = 64 << 20,
    probes_per_task: int = 1 << 20,
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, using a prebuilt index that supports any `min_documents` >= 2.

    An index of up to `broadcast_bytes` is broadcast, so documents are cleaned without a shuffle. For a larger
    index, the probes are shuffled to its shards instead. Both strategies return the same rows.
    """
    if min_documents < 2:
        raise ValueError("a line must be in at least 2 documents to recur")
    if index.n_lines * _BYTES_PER_LINE <= broadcast_bytes:
        return _probe_with_broadcast(docs, index, min_documents)
    return _probe_with_shuffle(docs, index, min_documents, probes_per_task)


class _Lines:
    """The lines of a batch of texts. `keyed` returns the indices and hash halves of those meeting `min_chars`."""

    def __init__(self, texts: pa.Array) -> None:
        split = pc.split_pattern(as_bytes(texts), b"\n")
        self.lines = split.flatten()
        self.bounds = lengths_to_offsets(split.value_lengths().to_numpy())
        self.owners = segment_ids(self.bounds)

    def keyed(self, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = [line.strip().lower() for line in self.lines.to_pylist()]
        is_eligible = (
            pc.utf8_length(
                pa.array(keys, pa.large_binary()).view(pa.large_string())
            ).to_numpy()
            >= min_chars
        )
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8"
        ).reshape(-1, 2)[is_eligible]
        return np.flatnonzero(is_eligible), hashes[:, 0].copy(), hashes[:, 1].copy()

    def without(self, drop_indices: np.ndarray) -> tuple:
        """Return the `_RESULT_SCHEMA` columns with the lines at `drop_indices` removed."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[drop_indices] = False
        n_lines = np.diff(self.bounds)
        n_kept = segment_sums(keep_mask, self.bounds)
        line_feed = pa.scalar(b"\n", pa.large_binary())
        texts = pc.binary_join(
            as_lists(self.lines.filter(keep_mask), lengths_to_offsets(n_kept)),
            line_feed,
        )
        return texts.view(pa.large_string()), n_lines, n_lines - n_kept


class _IndexShard:
    """One row of the index, deserialized for lookups."""

    def __init__(self, row: Mapping) -> None:
        self._hash = PerfectHash(row["level_sizes"], np.frombuffer(row["bits"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._keepers = np.frombuffer(row["keepers"], "<i8")

    @staticmethod
    def build(lines: pa.Table) -> dict:
        high, low = (lines[half].to_numpy().view(np.uint64) for half in ("high", "low"))
        perfect_hash = PerfectHash.build(high, low)
        slot_order = np.argsort(perfect_hash.slots(high, low))
        return {
            "shard": lines["shard"][0].as_py(),
            "level_sizes": perfect_hash.level_sizes,
            "bits": perfect_hash.bits.tobytes(),
            "fingerprints": low[slot_order].astype("<u8").tobytes(),
            "counts": np.minimum(lines["documents"].to_numpy(), _MAX_COUNT)[slot_order]
            .astype("<u4")
            .tobytes(),
            "keepers": lines["keeper"].to_numpy()[slot_order].astype("<i8").tobytes(),
        }

    def drops(
        self, high: np.ndarray, low: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop from their corresponding documents in `doc_ids`."""
        slots = self._hash.slots(high.view(np.uint64), low.view(np.uint64))
        is_duplicate = (
            (slots >= 0)
            & (self._fingerprints[slots] == low)
            & (self._counts[slots] >= min_documents)
        )
        return is_duplicate & pc.not_equal(doc_ids, self._keepers[slots]).fill_null(
            True
        ).to_numpy(zero_copy_only=False)


def _shard_id(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards)).cast("int")


def _hash_lines(df: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per eligible line, with its document's non-text columns, its `position` and its hash."""
    passthrough_schema = df.drop("text").schema

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, ["text"]):
            lines = _Lines(batch["text"])
            line_idx, high, low = lines.keyed(min_chars)
            doc_idx = lines.owners[line_idx]
            yield *batch.select(passthrough_schema.names).take(
                doc_idx
            ).columns, line_idx - lines.bounds[doc_idx], high, low

    return map_batches(
        df,
        f"{passthrough_schema.toNullable().toDDL()}, position int, high bigint, low bigint",
        hash_lines,
    )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    def drop_lines(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        lines = _Lines(texts)
        line_idx, high, low = lines.keyed(min_chars)
        shard_ids = high % n_shards
        drop_mask = np.zeros(len(line_idx), bool)
        for row in broadcast_shards.value:
            probe_idx = np.flatnonzero(shard_ids == row["shard"])
            probe_doc_ids = doc_ids.take(lines.owners[line_idx[probe_idx]])
            drop_mask[probe_idx] = _IndexShard(row).drops(
                high[probe_idx], low[probe_idx], probe_doc_ids, min_documents
            )
        return lines.without(line_idx[drop_mask])

    return derive_columns(
        docs, ["text", "doc_id"], _RESULT_SCHEMA, drop_lines, keep_sources=True
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    line_hashes = _hash_lines(
        docs.select("doc_id", *row_key(), "text"), index.min_chars
    )
    probes = snapshot(line_hashes.withColumn("shard", _shard_id(index.n_shards)))

    # Salt skewed shards (e.g. one with a line found in a third of all documents) to spread them over several tasks.
    task_counts = store(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / probes_per_task).alias("tasks")
        )
    )
    salt = F.xxhash64("locator", "position", "_metadata.row_index").alias("draw")
    salted_probes = lookup_join(
        probes.select("*", salt), task_counts, ["shard"]
    ).withColumn("task", F.pmod("draw", "tasks"))
    task_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tasks") - 1))
    replicas = lookup_join(index.shards, task_counts, ["shard"]).withColumn(
        "task", task_ids
    )

    def probe_shard(shard_probes: pa.Table, shards: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(shard_probes), bool)
        for row in shards.to_pylist():
            high = shard_probes["high"].to_numpy()
            low = shard_probes["low"].to_numpy()
            drop_mask = _IndexShard(row).drops(
                high, low, shard_probes["doc_id"].combine_chunks(), min_documents
            )
        return shard_probes.select([*ROW_KEY_COLUMNS, "position"]).filter(drop_mask)

    probe_groups, shard_groups = (
        df.drop("tasks", "draw").groupBy("shard", "task")
        for df in (salted_probes, replicas)
    )
    lines_to_drop = probe_groups.cogroup(shard_groups).applyInArrow(
        probe_shard, "id bigint, locator bigint, position int"
    )
    positions_agg = F.array_join(
        F.collect_set("position").cast("array<string>"), " "
    ).alias("positions")
    drop_positions = store(lines_to_drop.groupBy(*ROW_KEY_COLUMNS).agg(positions_agg))

    def drop_lines(texts: pa.Array, positions: pa.Array) -> tuple:
        lines = _Lines(texts)
        position_lists = pc.split_pattern(positions, " ")
        doc_offsets = lines.bounds[position_lists.value_parent_indices().to_numpy()]
        return lines.without(
            doc_offsets + position_lists.flatten().cast(pa.int64()).to_numpy()
        )

    # Alias the positions as `n_dropped`, which the result overwrites, to avoid colliding with an input column.
    joined = lookup_join(
        nest_columns(docs.drop("n_dropped"), *row_key()),
        drop_positions,
        ROW_KEY_COLUMNS,
        "left",
    )
    return derive_columns(
        unnest_columns(joined, F.col("positions").alias("n_dropped")),
        ["text", "n_dropped"],
        _RESULT_SCHEMA,
        drop_lines,
    )
