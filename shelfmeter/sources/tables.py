"""Access input tables stored as Parquet under a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmeter import schemas
from shelfmeter.periods import Grain
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.text_files import write_line_files
from shelfmeter.traffic import Logs, Traffic
from shelfmeter.workspace import create_scratch_folder

TABLE_SCHEMAS = {
    "log_visits": schemas.LOG_VISITS,
    "log_events": schemas.LOG_EVENTS,
    "log_actions": schemas.LOG_ACTIONS,
    "stored_visits": schemas.STORED_VISITS,
    "stored_events": schemas.STORED_EVENTS,
    "visit_labels": schemas.VISIT_LABELS,
    "site_sources": schemas.SITES,
    "batch_runs": schemas.BATCH_RUNS,
    "request_lines": schemas.LINES,
    "map_lines": schemas.LINES,
    "dump_lines": schemas.LINES,
}


@dataclass(frozen=True)
class Tables:
    """The tables in `TABLE_SCHEMAS`, each stored as a file or folder named `<table>.parquet` inside `folder`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def dataset(self, table: str) -> Dataset:
        return Dataset(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def read(self, table: str, *, all_columns: bool = False) -> DataFrame:
        return self.dataset(table).read(all_columns=all_columns)

    def as_text_files(self, table: str) -> str:
        """Write a table of lines as text files and return the scratch folder that holds them."""
        folder = create_scratch_folder(self.spark, table)
        write_line_files(self.read(table), folder)
        return folder

    def sites(self) -> DataFrame:
        return self.read("site_sources")

    def logs(self) -> Logs:
        """Read the tracker's tables. Visits and events keep undeclared columns, which the extract passes through."""
        visits, events = (
            self.read(table, all_columns=True) for table in ("log_visits", "log_events")
        )
        return Logs(visits, events, self.read("log_actions"))

    def archive(self) -> Archive:
        return Archive.at(
            self.spark, self.path("stored_visits"), self.path("stored_events")
        )

    def partitioned_archive(self, layout: Grain) -> Archive:
        """Copy the stored tables to a scratch archive partitioned by site and period."""
        scratch_archive = Archive.under(
            self.spark, create_scratch_folder(self.spark, "archive"), layout
        )
        for name, dataset in self.archive().datasets.items():
            scratch_archive.datasets[name].append(dataset.read(all_columns=True))
        return scratch_archive

    def traffic(self) -> Traffic:
        return self.archive().traffic(self.sites())
