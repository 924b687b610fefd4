"""Queries over files of tracking requests pending import."""

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.frames import ensure_min_partitions
from shelfmeter.operators.requests import (
    decode_requests,
    request_lines,
    aggregate_request_usage,
    sessionize_requests,
    extract_visitor_requests,
)
from shelfmeter.plans.imports import pack_requests
from shelfmeter.sources.tables import Tables
from shelfmeter.workspace import create_scratch_folder


def request_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each non-blank request line into typed fields, including the item from its custom variables."""
    lines = ensure_min_partitions(Tables(spark, folder).read("request_lines"))
    return decode_requests(request_lines(lines)).drop("line")


def request_import_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the plain text and gzip request files into bulk payloads of 100 requests."""
    requests_path = Tables(spark, folder).as_text_files("request_lines")
    return pack_requests(
        spark, [requests_path], f"{create_scratch_folder(spark, 'payloads')}/json"
    )


def requests_to_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the requests into visits as the tracker would."""
    return sessionize_requests(
        extract_visitor_requests(Tables(spark, folder).read("request_lines"))
    )


def requests_to_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly usage per item directly from the requests, for when importing them would take too long."""
    tables = Tables(spark, folder)
    return aggregate_request_usage(
        extract_visitor_requests(tables.read("request_lines")), tables.sites()
    )
