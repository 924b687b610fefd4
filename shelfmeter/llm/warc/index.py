"""The capture index: sorted URL keys in compressed blocks, with a sparse block index.

Each shard is a file covering one key range. It contains blocks of `key file offset length` lines, followed by a
block index with the first key, last key and byte range of each block. A small manifest table lists the shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.batches import map_batches
from shelfmeter.llm.urls import canonical_host, canonical_resource
from shelfmeter.llm.warc.files import MemberReader, MemberWriter
from shelfmeter.workspace import snapshot

# These limits on shard count and key length keep the shard manifest below 20 MB.
_MAX_SHARDS = 20_000
_KEY_CHARS = 160

_COMPRESSION_LEVEL = 6
_ROWS_PER_BATCH = 10_000
_RANGE_COLUMNS = "file string, offset bigint, length bigint"


def capture_key(url: Column) -> Column:
    """Build a SURT-style key, e.g. `org,example)/page`: the canonical URL with its host reversed to sort by domain.

    The port, if any, follows the host. Keys longer than `_KEY_CHARS` are truncated and suffixed with a hash of
    the full key. All URLs without a host share one key.
    """
    reversed_labels = F.array_join(F.reverse(F.split(canonical_host(url), r"\.")), ",")
    host = F.regexp_replace(reversed_labels, r"(?s)\A([^,:]*)(:[0-9]+)(,.*)", "$1$3$2")
    full_key = F.regexp_replace(
        F.concat(host, F.lit(")"), canonical_resource(url)), r"[\x00-\x20]", "%20"
    )

    def truncate_key(key: Column) -> Column:
        hashed_key = F.concat(
            F.left(key, F.lit(_KEY_CHARS)), F.lit("#"), F.sha2(key, 256)
        )
        return F.when(F.length(key) > _KEY_CHARS, hashed_key).otherwise(key)

    # Binding the full key to a lambda argument evaluates it once instead of once per reference.
    return F.transform(F.array(F.make_valid_utf8(full_key)), truncate_key)[0]


def write_index(captures: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Index the `file`, `offset` and `length` of each `key`. The captures of one key may span many shards."""

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        writer, block_index = None, []
        for block in _iter_chunks(_iter_rows(batches), lines_per_block):
            writer = writer or MemberWriter(f"{index_dir}/blocks", _COMPRESSION_LEVEL)
            block_index.append(
                (block[0][0], block[-1][0], *writer.add(_serialize_entries(block)))
            )
        if writer:
            index_range = writer.add(_serialize_entries(block_index))
            yield [
                [value]
                for value in (
                    block_index[0][0],
                    block_index[-1][1],
                    writer.publish(".cdx.gz"),
                    *index_range,
                )
            ]

    sort_keys = ["key", "file", "offset"]
    n_shards = min(
        int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARDS
    )
    sorted_captures = (
        captures.select(*sort_keys, "length")
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = map_batches(
        sorted_captures,
        f"first_key string, last_key string, {_RANGE_COLUMNS}",
        write_shard,
    )
    manifest.repartition(1).write.parquet(f"{index_dir}/shards")


def find_captures(key_ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return the `file`, `offset` and `length` of the captures in each key range, from `low` to `high` inclusive.

    Blocks are located by binary search of the shard manifest and then the block indexes. Lookups are then
    repartitioned by block, so each block is read once and a hot key is spread across many tasks.
    """
    spark = key_ranges.sparkSession
    manifest = spark.read.parquet(f"{index_dir}/shards").select(
        "first_key", "last_key", "file", "offset", "length"
    )
    shards = spark.sparkContext.broadcast(sorted(map(tuple, manifest.collect())))

    def find_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        current_file, block_index = None, []
        with MemberReader(f"{index_dir}/blocks") as reader:
            for low, high in _iter_rows(batches):
                for _, _, shard_file, offset, length in _find_overlapping(
                    shards.value, low, high
                ):
                    if shard_file != current_file:
                        current_file, block_index = shard_file, _parse_entries(
                            reader.read(shard_file, offset, length)
                        )
                    yield from (
                        (shard_file, *block[2:], low, high)
                        for block in _find_overlapping(block_index, low, high)
                    )

    def search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        with MemberReader(f"{index_dir}/blocks") as reader:
            for block, lookups in groupby(_iter_rows(batches), itemgetter(0, 1, 2)):
                entries = _parse_entries(reader.read(*block))
                keys = [entry[0] for entry in entries]
                for *_, low, high in lookups:
                    yield from (
                        entry[1:]
                        for entry in entries[
                            bisect_left(keys, low) : bisect_right(keys, high)
                        ]
                    )

    sorted_ranges = (
        snapshot(key_ranges.select("low", "high").distinct())
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    block_lookups = map_batches(
        sorted_ranges,
        f"{_RANGE_COLUMNS}, low string, high string",
        lambda b: _iter_column_batches(find_blocks(b)),
    )
    lookups_by_block = block_lookups.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_batches(
        lookups_by_block,
        _RANGE_COLUMNS,
        lambda batches: _iter_column_batches(search_blocks(batches)),
    )


def _find_overlapping(entries: Sequence[tuple], low: str, high: str) -> Sequence[tuple]:
    """Return the entries overlapping [`low`, `high`]. Expects sorted `(first_key, last_key, ...)` tuples."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def _serialize_entries(entries: Iterable[tuple]) -> bytes:
    return "".join(
        f"{key} {file_or_last_key} {offset} {length}\n"
        for key, file_or_last_key, offset, length in entries
    ).encode()


def _parse_entries(content: bytes) -> list[tuple]:
    fields = (line.split(" ") for line in content.decode().split("\n")[:-1])
    return [
        (key, file_or_last_key, int(offset), int(length))
        for key, file_or_last_key, offset, length in fields
    ]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )


def _iter_column_batches(rows: Iterator[tuple]) -> Iterator[Sequence]:
    return (list(zip(*chunk)) for chunk in _iter_chunks(rows, _ROWS_PER_BATCH))


def _iter_chunks(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    while chunk := list(islice(rows, size)):
        yield chunk
