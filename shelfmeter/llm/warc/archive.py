"""Write pages to WARC files and read them back through the capture index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.filesystem import HadoopPath
from shelfmeter.llm.batches import SLICE_BYTES, map_batches, slice_batches
from shelfmeter.llm.tables import lookup_join, store
from shelfmeter.llm.warc.files import MemberReader, MemberWriter
from shelfmeter.llm.warc.index import capture_key, find_captures, write_index
from shelfmeter.llm.warc.records import (
    RECORD_COLUMNS,
    Page,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from shelfmeter.workspace import snapshot

_RECORDS_PER_FILE = 200_000

# Records in the same split of a file are read by a single task, in offset order.
_READ_SPLIT_BYTES_LOG2 = 20


@dataclass(frozen=True)
class WebArchive:
    """A folder with WARC files in `records` and their capture index in `index`.

    Reads return one row per record: `page_id`, `url`, `record_type`, the `payload_bytes` and `payload_digest`
    (Base32 SHA-1) of the full payload, and either the `payload` or, for revisit records, the original page in
    `refers_to` and `refers_to_url`.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        lines_per_block: int = 1000,
        compression_level: int = 3,
    ) -> None:
        """Write and index one record per row of `pages` (`page_id`, `url`, `html`). The archive must not exist yet.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id gets a response
        record and the others get revisit records that refer to it. Each record is a gzip member, timestamped with
        `captured_at` (default: now). The archive becomes readable once the index is complete, and the index only
        references files from successful tasks.

        Null `html` is written as an empty payload, and payloads are never truncated. Null URLs and ids are read
        back as null; spaces and control characters in URLs are read back percent-encoded. A page with a null id
        is a response only if no page with an id has the same payload. Rows that tie for the smallest id are all
        responses. Empty input produces an empty archive. Other columns are ignored.
        """
        if (HadoopPath(self.spark, self.folder) / "index").exists():
            raise FileExistsError(f"{self.folder} already holds an archive")
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records_df = _with_originals(pages, min_revisit_bytes)
        captures_df = _write_records(
            records_df, self._uri("records"), warc_date, file_bytes, compression_level
        )
        write_index(snapshot(captures_df), self._uri("index"), lines_per_block)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return all records that share a `capture_key` with any input `url`. Each record is returned once."""
        keys_df = urls.select(capture_key(F.col("url")).alias("low"))
        return self._read(keys_df.withColumn("high", F.col("low")))

    def fetch_domain(self, domain: str) -> DataFrame:
        """Return all records for a host and its subdomains."""
        host_key = F.substring_index(capture_key(F.lit(f"http://{domain}")), ")", 1)
        prefixes_df = self.spark.range(1).select(
            F.explode(F.array(*(F.concat(host_key, F.lit(sep)) for sep in "),:")))
        )
        return self._read(
            prefixes_df.toDF("low").withColumn(
                "high", F.concat("low", F.lit("\U0010ffff"))
            )
        )

    def read_all(self) -> DataFrame:
        return self._read(
            self.spark.range(1).select(
                F.lit("").alias("low"), F.lit("\U0010ffff" * 999).alias("high")
            )
        )

    def _read(self, key_ranges: DataFrame) -> DataFrame:
        return _read_records(
            find_captures(key_ranges, self._uri("index")), self._uri("records")
        )

    def _uri(self, subfolder: str) -> str:
        return (HadoopPath(self.spark, self.folder) / subfolder).uri()


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Link each page with a duplicate payload to its `original`. Finding duplicates shuffles digests, not payloads."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        # SHA-1 collisions can be crafted, so require a second hash to match as well.
        F.xxhash64(payload).alias("check"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    original = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("original")
    payload_groups = hashed_df.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "check", "sha1"
    )
    duplicates = store(
        payload_groups.agg(original, F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    output_columns = {
        "original": F.when(is_revisit, F.col("original")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        "key": capture_key(F.col("url")),
    }
    return (
        lookup_join(hashed_df, duplicates, ["check", "sha1"], "left")
        .withColumns(output_columns)
        .drop("check")
    )


def _write_records(
    records_df: DataFrame, folder: str, warc_date: str, file_bytes: int, level: int
) -> DataFrame:
    """Write the WARC files and return the `key`, `file`, `offset` and `length` of each record."""

    def commit_file(writer: MemberWriter, captures: list[tuple]) -> Sequence:
        keys, offsets, lengths = zip(*captures)
        return keys, [writer.publish(".warc.gz")] * len(keys), offsets, lengths

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        writer, captures = None, []
        for batch_slice in slice_batches(batches, ["payload"]):
            for row in batch_slice.to_pylist():
                page = Page(row["page_id"], row["url"])
                original = row["original"] and Page(**row["original"])
                if writer is None:
                    writer = MemberWriter(folder, level)
                    writer.add(build_warcinfo_record(page, warc_date))
                record = build_page_record(
                    page, row["sha1"], row["size"], row["payload"], original, warc_date
                )
                captures.append((row["key"], *writer.add(record)))
                if writer.size >= file_bytes or len(captures) >= _RECORDS_PER_FILE:
                    yield commit_file(writer, captures)
                    writer, captures = None, []
        if writer:
            yield commit_file(writer, captures)

    return map_batches(
        records_df,
        "key string, file string, offset bigint, length bigint",
        write_partition,
    )


def _read_records(locations_df: DataFrame, folder: str) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        rows, buffered_bytes = [], 0
        with MemberReader(folder) as reader:
            for batch in batches:
                for location in zip(*(column.to_pylist() for column in batch.columns)):
                    record = reader.read(*location)
                    rows.append(parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    # Set the partition count explicitly, or Spark would size tasks by the small location rows, not the records.
    n_partitions = int(
        locations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = locations_df.repartition(
        n_partitions, "file", F.shiftright("offset", _READ_SPLIT_BYTES_LOG2)
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("file", "offset"),
        RECORD_COLUMNS,
        read_partition,
    )
