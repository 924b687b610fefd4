"""Streaming ingestion jobs: extraction, deduplication, joins and request decoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfmeter.frames import broadcast_if_small, sum_columns, union_all
from shelfmeter.functions.text import strip
from shelfmeter.functions.times import time_bucket
from shelfmeter.operators.compaction import unique_events
from shelfmeter.operators.extract import enrich_events
from shelfmeter.operators.requests import DECODED_REQUESTS, decode_requests
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.operators.skew import salted_join
from shelfmeter.schemas import (
    BIGINT,
    BOOLEAN,
    LINES,
    STORED_EVENTS,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
)
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.datasets import Dataset
from shelfmeter.streaming.runner import append_to, foreach_update_batch

_SALTS, _SALT_SECONDS = 256, 900
_LINE_OUTCOMES = ["blank", "tracked", "invalid"]


def extract_stream(
    events: DataFrame, actions: Dataset, output: Dataset
) -> DataStreamWriter:
    """Enrich incoming log events and append each exactly once to the partition for its event date."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append_once(enrich_events(batch_df, actions.read()), f"batch-{batch_id}")

    return foreach_update_batch(events, output, append_batch)


def deduplicated_events_table(spark: SparkSession, path: str) -> Dataset:
    """Return the dataset of deduplicated events, partitioned by month and ingestion `batch`."""
    return Dataset(
        spark,
        path,
        schema(STORED_EVENTS, batch=BIGINT),
        ("year", "month", "batch"),
        ("idlink_va",),
    )


def dedupe_stream(events: DataFrame, output: Dataset) -> DataStreamWriter:
    """Deduplicate stored events into the `deduplicated_events_table`, however late the duplicates arrive.

    Each batch is anti-joined against the output, so no streaming state accumulates. Duplicates are identical
    in all columns, so a batch only needs to scan its own id range within each month that it contains.
    """

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        id_ranges = (
            batch_df.groupBy("year", "month")
            .agg(F.min("idlink_va"), F.max("idlink_va"))
            .collect()
        )
        scans = [
            output.read([month]).filter(F.col("idlink_va").between(low, high))
            for *month, low, high in id_ranges
        ]
        existing = union_all([output.read([]), *scans]).filter(
            F.col("batch") < batch_id
        )
        new_events = unique_events(
            salted_join(
                batch_df, existing.select("idlink_va"), ["idlink_va"], "left_anti"
            )
        )
        output.overwrite_partitions(new_events.withColumn("batch", F.lit(batch_id)))

    return foreach_update_batch(events, output, append_new_events)


def joined_events_table(spark: SparkSession, path: str) -> Dataset:
    """Return the dataset of events enriched with the visitor's country and `is_human` flag."""
    event_schema = schema(
        idlink_va=BIGINT, idvisit=BIGINT, idsite=BIGINT, server_time=TIMESTAMP_NTZ
    )
    return Dataset(
        spark, path, schema(event_schema, visitor_country=TEXT, is_human=BOOLEAN)
    )


def join_streams(
    events: DataFrame,
    visits: DataFrame,
    output: Dataset,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Append events within their visit's time range to the `joined_events_table`, whichever side arrives first.

    The join is salted by time slot to spread the skew from long-running bot visits across tasks. A visit
    is replicated only for the salts of the slots it spans, usually one or two.
    """
    start = "visit_first_action_time"
    end = "visit_last_action_time"
    start_slot, end_slot, event_slot = (
        time_bucket(column, _SALT_SECONDS) for column in (start, end, "server_time")
    )
    salts = F.transform(
        F.sequence(start_slot, F.least(end_slot, start_slot + _SALTS - 1)), _salt
    )
    salted = with_human_flag(
        visits.filter(F.col(start) <= F.col(end)), settings
    ).withColumn("salt", F.explode(salts))
    joined = events.withColumn("salt", _salt(event_slot)).join(
        salted, ["idvisit", "idsite", "salt"]
    )
    in_range = joined.filter(F.col("server_time").between(F.col(start), F.col(end)))
    enriched = in_range.withColumnRenamed("location_country", "visitor_country")
    return append_to(enriched.select(output.schema.names), output)


def _salt(slot: Column) -> Column:
    return F.pmod(slot, F.lit(_SALTS))


@dataclass(frozen=True)
class RequestStore:
    """Datasets for decoded requests, quarantined lines and per-file line counts, each partitioned by `batch`."""

    tracked: Dataset
    quarantine: Dataset
    tallies: Dataset

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> RequestStore:
        count_fields = dict.fromkeys(["lines", *_LINE_OUTCOMES], BIGINT)
        schemas = {
            "tracked": schema(schema(file_name=TEXT, line_no=BIGINT), DECODED_REQUESTS),
            "quarantine": LINES,
            "tallies": schema(
                file_name=TEXT, **count_fields, last_request_time=TIMESTAMP_NTZ
            ),
        }
        return cls(
            **{
                name: Dataset(
                    spark, f"{folder}/{name}", schema(columns, batch=BIGINT), ("batch",)
                ).create()
                for name, columns in schemas.items()
            }
        )

    def summary(self) -> DataFrame:
        """Return each file's total, blank, tracked and invalid line counts and its latest tracked request time."""
        latest_time = F.max("last_request_time").alias("last_request_time")
        return (
            self.tallies.read()
            .groupBy("file_name")
            .agg(*sum_columns(["lines", *_LINE_OUTCOMES]), latest_time)
        )


def ingest_requests(
    lines: DataFrame, sites: DataFrame, store: RequestStore
) -> DataStreamWriter:
    """Decode request lines, store valid requests for registered sites and quarantine other non-blank lines."""
    registry = broadcast_if_small(
        sites.select("idsite", F.lit(True).alias("registered"))
    )
    outcome = F.when(F.col("line") == "", "blank").when(
        F.col("valid") & F.col("registered"), "tracked"
    )
    decoded = decode_requests(lines.withColumn("line", strip("line")))
    classified = decoded.join(registry, "idsite", "left").withColumn(
        "outcome", outcome.otherwise("invalid")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        conditions = {name: F.col("outcome") == name for name in _LINE_OUTCOMES}
        line_counts = batch_df.groupBy("file_name").agg(
            F.count("*").alias("lines"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.max(F.when(conditions["tracked"], F.col("request_time"))).alias(
                "last_request_time"
            ),
        )
        outputs = [
            (store.tracked, batch_df.filter(conditions["tracked"])),
            (store.quarantine, batch_df.filter(conditions["invalid"])),
            (store.tallies, line_counts),
        ]
        for dataset, df in outputs:
            dataset.overwrite_partitions(
                df.withColumn("batch", F.lit(batch_id)).select(dataset.schema.names)
            )

    return foreach_update_batch(classified, store.tallies, write_batch)
