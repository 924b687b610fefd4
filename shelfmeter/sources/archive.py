"""The archive of extracted visits and events."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter import schemas
from shelfmeter.frames import site_frame, union_all
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, Grain, Selection
from shelfmeter.sources.datasets import Dataset, StagedWrite, PartitionPrefix
from shelfmeter.traffic import Traffic

# Keep each visit's rows contiguous within a file, so readers can partially aggregate them before a shuffle.
_FILE_SORT_COLUMNS = ("day", "idvisit")

# Columns that are not required to build documents.
_OPTIONAL_VISIT_COLUMNS = (
    "idvisitor",
    "referer_type",
    "config_device_type",
    "config_browser_name",
)
_OPTIONAL_EVENT_COLUMNS = ("idaction_url", "action_url_prefix")


@dataclass(frozen=True)
class Archive:
    """The visits and events datasets, partitioned by site and period."""

    visits: Dataset
    events: Dataset

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        visits_path: str,
        events_path: str,
        layout: Grain = DAY,
    ) -> Archive:
        """Open the archive at the given paths. `layout` sets the write partitioning; reads use the stored layout.

        Daily partitions allow individual days to be replaced. Monthly partitions produce far fewer files.
        """
        return cls(
            Dataset(
                spark,
                visits_path,
                schemas.STORED_VISITS,
                layout,
                _FILE_SORT_COLUMNS,
                _OPTIONAL_VISIT_COLUMNS,
            ),
            Dataset(
                spark,
                events_path,
                schemas.STORED_EVENTS,
                layout,
                _FILE_SORT_COLUMNS,
                _OPTIONAL_EVENT_COLUMNS,
            ),
        )

    @classmethod
    def under(cls, spark: SparkSession, base_path: str, layout: Grain = DAY) -> Archive:
        """Open the archive in the `visits` and `events` subdirectories of `base_path`."""
        return cls.at(spark, f"{base_path}/visits", f"{base_path}/events", layout)

    @property
    def datasets(self) -> dict[str, Dataset]:
        return {"visits": self.visits, "events": self.events}

    @contextmanager
    def drafts(self, dfs: Mapping[str, DataFrame]) -> Iterator[dict[str, StagedWrite]]:
        """Stage a write for each dataset, so neither is modified until both are staged."""
        with ExitStack() as stack:
            yield {
                name: stack.enter_context(dataset.draft(dfs[name]))
                for name, dataset in self.datasets.items()
            }

    def site_ids(self) -> DataFrame:
        """Return each `idsite` that has events. Uses partition directory names where possible to avoid a scan."""
        names = self.events.location.children()
        if names and all(name.startswith("idsite=") for name in names):
            return site_frame(
                self.events.spark, (int(name.removeprefix("idsite=")) for name in names)
            )
        return self.events.read().select("idsite").distinct()

    def rows(self) -> DataFrame:
        """Union both datasets for reporting, adding each row's source `dataset` name and `row_id`."""
        id_columns = {"visits": "idvisit", "events": "idlink_va"}
        return union_all(
            dataset.read().withColumns(
                {"dataset": F.lit(name), "row_id": F.col(id_columns[name])}
            )
            for name, dataset in self.datasets.items()
        )

    def traffic(self, sites: DataFrame, selection: Selection = SELECT_ALL) -> Traffic:
        """Read the traffic stored under `selection`, scanning only the matching partitions."""
        return self.traffic_under(sites, selection.prefixes()).narrowed(
            lambda df: df.filter(selection.has_filed())
        )

    def traffic_under(
        self, sites: DataFrame, prefixes: Iterable[PartitionPrefix]
    ) -> Traffic:
        """Read the partitions matching `prefixes`. The result may include extra rows; see `Dataset.read`."""
        prefixes = list(prefixes)
        return Traffic(self.visits.read(prefixes), self.events.read(prefixes), sites)


def read_mixed_depths(dataset: Dataset) -> DataFrame:
    """Read all rows and columns, adding the depth of each row's monthly or daily partition as `source_depth`."""
    in_day_partition = F.substring_index(F.input_file_name(), "/", -2).startswith(
        "day="
    )
    depth = F.when(in_day_partition, len(DAY)).otherwise(len(MONTH))
    return dataset.read(all_columns=True).withColumn("source_depth", depth)
