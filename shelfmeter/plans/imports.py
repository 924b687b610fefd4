"""Jobs that process text files: tracking requests, SQL dumps and identifier maps."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, sum_columns, warn_each
from shelfmeter.operators.dumps import parse_dump_records
from shelfmeter.operators.identifiers import parse_map_entries, validate_map_files
from shelfmeter.operators.requests import DEFAULT_BATCH_SIZE, batch_requests
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.endpoint import (
    RECEIPTS,
    Endpoint,
    build_keyed_payloads,
    send_payloads,
)
from shelfmeter.sources.text_files import (
    read_lines,
    read_mapping,
    read_payloads,
    write_mapping,
    write_payloads,
)
from shelfmeter.workspace import checkpoint, staged

log = logging.getLogger(__name__)


def pack_requests(
    spark: SparkSession,
    paths: Sequence[str],
    output_path: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Write requests from plain or gzip files as bulk payloads. Returns the batches read back from the output."""
    batches = batch_requests(read_lines(spark, paths), batch_size)
    observation = Observation()
    request_count = F.size("requests")
    metrics = [
        F.zeroifnull(F.sum(request_count)).alias("lines"),
        F.count("*").alias("batches"),
    ]
    write_payloads(batches.observe(observation, *metrics), output_path)
    log.info("Packed %(lines)d lines into %(batches)d batches", observation.get)
    written = read_payloads(spark, output_path)
    return written.select(
        "file_name", "batch_no", request_count.alias("request_count"), "requests"
    )


def deliver_requests(
    batches: DataFrame, endpoint: Endpoint, receipts_path: str, connections: int = 4
) -> DataFrame:
    """Send the batches not yet recorded as delivered. Returns the totals per file across all runs.

    A file is aborted after three consecutive failures. Rerunning with the same `receipts_path` retries
    only failed or skipped batches. Delivery is at-least-once: see `send_payloads`.
    """
    spark = batches.sparkSession
    receipts = Dataset(spark, receipts_path, RECEIPTS).create()
    delivered = receipts.read().filter(F.col("status") == "delivered")
    with staged(
        spark, build_keyed_payloads(batches).join(delivered, "key", "left_anti")
    ) as pending:
        # Write receipts from the sending tasks. With a shuffle in between, losing an executor would make Spark
        # recompute those tasks and resend their batches.
        send_payloads(pending, endpoint, connections).write.mode("append").parquet(
            receipts_path
        )

    totals = checkpoint(_delivery_totals(receipts.read()))
    tracked, invalid = totals.agg(*sum_columns(["tracked", "invalid"])).first()
    log.info(
        "The tracker took %d requests and found %d invalid", tracked or 0, invalid or 0
    )
    incomplete = totals.filter(F.col("delivered") < F.col("batches"))
    warn_each(
        log,
        incomplete,
        "{file_name}: {failed} batches failed and {skipped} were not sent",
    )
    return totals


def _delivery_totals(receipts: DataFrame) -> DataFrame:
    # Statuses sort alphabetically from best to worst, so min() picks each batch's best status across attempts.
    statuses = ["delivered", "failed", "skipped"]
    batches = receipts.groupBy("file_name", "key", "requests").agg(
        F.min("status").alias("status"), *sum_columns(["tracked", "invalid"])
    )
    return batches.groupBy("file_name").agg(
        F.count("*").alias("batches"),
        *(F.count_if(F.col("status") == status).alias(status) for status in statuses),
        *sum_columns(["requests", "tracked", "invalid"]),
    )


def convert_dumps(
    spark: SparkSession, paths: Sequence[str], output_path: str
) -> DataFrame:
    """Export the identifier-to-record mapping from SQL dumps to CSV. Returns it as read back from the output."""
    write_mapping(parse_dump_records(read_lines(spark, paths)), output_path)
    return read_mapping(spark, output_path)


def load_map_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all identifier map entries in `folder` with a `file_ok` flag. Warns for each file with malformed lines."""
    lines = read_lines(spark, [folder], base=folder)
    validation = checkpoint(validate_map_files(lines))
    message = "{file_name} has {malformed_lines} malformed lines, the first at line {first_malformed_line}"
    warn_each(log, validation.filter(~F.col("file_ok")), message)
    return parse_map_entries(lines).join(
        broadcast_if_small(validation.select("file_name", "file_ok")), "file_name"
    )
