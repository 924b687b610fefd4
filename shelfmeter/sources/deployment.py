"""The sources and sinks configured in a settings file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from shelfmeter import schemas
from shelfmeter.filesystem import HadoopPath
from shelfmeter.frames import local_frame
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.periods import DAY, MONTH, Grain, Selection
from shelfmeter.settings import SettingsFile
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.database import TrackerDatabase, read_registry
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.index import DocumentIndex
from shelfmeter.sources.search import SearchCluster, http_transport
from shelfmeter.sources.swaps import finish_swap
from shelfmeter.sources.tables import Tables
from shelfmeter.sources.text_files import read_map_files
from shelfmeter.traffic import Logs


class Deployment:
    """Opens sources and sinks lazily. The counting rules are validated eagerly, before any job writes."""

    def __init__(self, spark: SparkSession, settings_path: str | PathLike) -> None:
        self.spark = spark
        self._file = SettingsFile(settings_path)
        self.settings = self._file.settings()
        with_human_flag(local_frame(spark, [], schemas.STORED_VISITS), self.settings)

    def path(self, name: str) -> str:
        return self._file.required("PATHS", name)

    def optional_path(self, name: str) -> str | None:
        return self._file.optional("PATHS", name)

    @cached_property
    def tracker(self) -> Logs | TrackerDatabase:
        logs_path = self.optional_path("LOGS")
        return (
            Tables(self.spark, logs_path).logs()
            if logs_path
            else TrackerDatabase.from_settings(self._file)
        )

    @cached_property
    def archive(self) -> Archive:
        return Archive.at(self.spark, self.path("VISITS"), self.path("EVENTS"))

    @cached_property
    def sites(self) -> DataFrame:
        if url := self._file.optional("REGISTRY_DB", "URL"):
            table = self._file.required("REGISTRY_DB", "TABLE")
            return read_registry(self.spark, url, table, *self._login("REGISTRY_DB"))
        return Dataset(self.spark, self.path("SITES"), schemas.SITES).read()

    def rules(self, sites: Sequence[int] | None = None) -> IdentifierRules:
        """Load the identifier rules for `sites` (all sites if None), reading only those sites' map files."""
        registry = self.sites.filter(Selection(sites).has_site())
        return IdentifierRules.load(
            registry, read_map_files(registry, self.optional_path("MAP_FILES"))
        )

    def index(self, grain: Grain) -> DocumentIndex:
        name, grain = ("DAY_INDEX", DAY) if grain == DAY else ("MONTH_INDEX", MONTH)
        return DocumentIndex(self.spark, self.path(name), self.settings, grain)

    def recover(self) -> None:
        """Complete any interrupted writes to the configured datasets."""
        for path in filter(
            None,
            map(
                self.optional_path,
                ["VISITS", "EVENTS", "MONTH_INDEX", "DAY_INDEX", "VOLUME"],
            ),
        ):
            finish_swap(HadoopPath(self.spark, path))

    def search_cluster(self, connections: int) -> SearchCluster:
        transport = http_transport(
            self._file.required("OUTPUT", "ELASTIC_URL"), *self._login("OUTPUT")
        )
        return SearchCluster(transport, self.settings, connections)

    def _login(self, section: str) -> tuple[str | None, str | None]:
        return self._file.optional(section, "USERNAME"), self._file.optional(
            section, "PASSWORD"
        )
