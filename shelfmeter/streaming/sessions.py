"""Incremental sessionization of the event stream, per visitor and across sites.

Spark's session windows close by watermark and would drop late events. Here the sessions table is the state:
each batch merges its events with overlapping or adjacent stored sessions, regardless of their age.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from shelfmeter.frames import filter_to_range_of
from shelfmeter.functions.times import date_of
from shelfmeter.operators.sessions import (
    VISIT_TIMEOUT_SECONDS,
    bucket_into_spans,
    merge_spans,
)
from shelfmeter.operators.skew import salted_join
from shelfmeter.schemas import BIGINT, DATE, TEXT, TIMESTAMP_NTZ, schema
from shelfmeter.sources.datasets import Dataset
from shelfmeter.streaming.change_log import ChangeLog
from shelfmeter.streaming.runner import foreach_update_batch
from shelfmeter.workspace import staged

_KEY = ["idvisitor", "first_time", "last_time", "end_date"]


def session_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the sessions table, partitioned by end date so a batch can prune sessions that predate its events."""
    base_schema = schema(
        idvisitor=TEXT, first_time=TIMESTAMP_NTZ, last_time=TIMESTAMP_NTZ, events=BIGINT
    )
    table_schema = schema(
        base_schema, site_ids=ArrayType(BIGINT), end_date=DATE, batch=BIGINT
    )
    return ChangeLog(
        Dataset(spark, path, table_schema, ("end_date",)), _KEY, deleted_if="events = 0"
    )


def track_sessions(
    events: DataFrame,
    visits: Dataset,
    table: ChangeLog,
    gap_seconds: int = VISIT_TIMEOUT_SECONDS,
) -> DataStreamWriter:
    """Upsert visitor sessions, including open ones, into the `session_table`. `visits` supplies the visitor ids."""

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        visitors = filter_to_range_of(visits.read(), batch_df, "idvisit").select(
            "idvisit", "idvisitor"
        )
        with (
            staged(
                visits.spark,
                salted_join(batch_df, visitors, ["idvisit"]).drop("idvisit"),
            ) as hits,
            staged(
                visits.spark,
                _find_candidate_sessions(hits, table, gap_seconds).drop("batch"),
            ) as existing,
            staged(
                visits.spark, _merge_sessions(hits, existing, gap_seconds)
            ) as merged,
        ):
            tombstones = existing.join(merged, _KEY, "left_anti").withColumn(
                "events", F.lit(0)
            )
            table.upsert(
                merged.join(existing, [*_KEY, "events"], "left_anti").unionByName(
                    tombstones
                ),
                batch_id,
            )

    return foreach_update_batch(
        events.select("idvisit", "idsite", "server_time"),
        table.dataset,
        upsert_sessions,
    )


def _find_candidate_sessions(
    hits: DataFrame, table: ChangeLog, gap_seconds: int
) -> DataFrame:
    min_date, max_date = hits.agg(
        F.min(date_of("server_time")), F.max(date_of("server_time"))
    ).first()
    if min_date is None:
        return table.read([])
    margin = timedelta(days=timedelta(seconds=gap_seconds).days + 1)
    end_dates = (
        name.removeprefix("end_date=") for name in table.dataset.location.children()
    )
    recent = table.read(
        (end_date,) for end_date in end_dates if end_date >= str(min_date - margin)
    )
    candidates = recent.filter(date_of("first_time") <= max_date + margin)
    return candidates.join(
        hits.select("idvisitor").distinct(), "idvisitor", "left_semi"
    )


def _merge_sessions(
    hits: DataFrame, existing: DataFrame, gap_seconds: int
) -> DataFrame:
    spans = bucket_into_spans(
        hits,
        ["idvisitor"],
        "server_time",
        gap_seconds,
        F.collect_set("idsite").alias("site_ids"),
    )
    site_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("site_ids")))
    ).alias("site_ids")
    sessions = merge_spans(
        spans.unionByName(existing.drop("end_date")),
        ["idvisitor"],
        gap_seconds,
        site_ids,
    )
    return sessions.drop("session_no").withColumn("end_date", date_of("last_time"))
