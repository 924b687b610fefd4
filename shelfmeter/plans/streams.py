"""Streaming jobs that read from a landing directory (`inbox`) with one subdirectory of Parquet files per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.deployment import Deployment
from shelfmeter.sources.tables import TABLE_SCHEMAS, Tables
from shelfmeter.streaming import counts, ingest, sessions
from shelfmeter.streaming.runner import parquet_stream

STREAM_JOBS = (
    "extract",
    "dedupe",
    "join",
    "requests",
    "hourly",
    "usage",
    "verdicts",
    "ranking",
    "sessions",
)


@dataclass(frozen=True)
class StreamJobs:
    """Provides one method per job in `STREAM_JOBS`. Each job reads from `inbox` and writes to `target`.

    Lookup tables come from the deployment's archive, registry and log exports.
    """

    home: Deployment
    inbox: str
    target: str

    def extract(self) -> DataStreamWriter:
        events = Archive.under(self.home.spark, self.target).events
        return ingest.extract_stream(
            self._arriving("log_events"), self._exported("log_actions"), events
        )

    def dedupe(self) -> DataStreamWriter:
        table = ingest.deduplicated_events_table(self.home.spark, self.target)
        return ingest.dedupe_stream(self._arriving("stored_events"), table)

    def join(self) -> DataStreamWriter:
        events = self._arriving("log_events")
        visits = self._arriving("log_visits")
        table = ingest.joined_events_table(self.home.spark, self.target)
        return ingest.join_streams(events, visits, table, self.home.settings)

    def requests(self) -> DataStreamWriter:
        store = ingest.RequestStore.under(self.home.spark, self.target)
        return ingest.ingest_requests(
            self._arriving("request_lines"), self.home.sites, store
        )

    def hourly(self) -> DataStreamWriter:
        return counts.count_hourly(
            self._arriving("log_events"),
            counts.hourly_counts_table(self.home.spark, self.target),
        )

    def usage(self) -> DataStreamWriter:
        events = self._arriving("stored_events")
        visits = self.home.archive.visits
        table = counts.usage_table(self.home.spark, self.target, self.home.settings)
        return counts.count_usage(
            events, visits, self.home.sites, table, self.home.settings
        )

    def verdicts(self) -> DataStreamWriter:
        table = counts.verdict_table(self.home.spark, self.target)
        return counts.classify_visits(
            self._arriving("log_events"), table, self.home.settings
        )

    def ranking(self) -> DataStreamWriter:
        return counts.rank_downloads(
            self._arriving("log_events"),
            self._exported("log_actions"),
            self.home.sites,
            counts.ranking_table(self.home.spark, self.target),
            settings=self.home.settings,
        )

    def sessions(self) -> DataStreamWriter:
        table = sessions.session_table(self.home.spark, self.target)
        return sessions.track_sessions(
            self._arriving("log_events"), self._exported("log_visits"), table
        )

    def _arriving(self, table_name: str) -> DataFrame:
        """Read a table as a stream, using its declared schema plus any extra columns in the existing files."""
        dataset = Dataset(
            self.home.spark, f"{self.inbox}/{table_name}", TABLE_SCHEMAS[table_name]
        )
        return parquet_stream(
            self.home.spark, dataset.path, dataset.read(all_columns=True).schema
        )

    def _exported(self, table_name: str) -> Dataset:
        return Tables(self.home.spark, self.home.path("LOGS")).dataset(table_name)
