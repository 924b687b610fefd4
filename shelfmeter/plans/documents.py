"""Publish usage documents from the archive to an index."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import site_frame, warn_each
from shelfmeter.operators.documents import (
    DocumentOptions,
    build_documents,
    diff_documents,
)
from shelfmeter.operators.grid import build_calendar, filter_to_periods
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, Grain, Selection
from shelfmeter.plans.extract import extract
from shelfmeter.session import configured
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.database import TrackerDatabase
from shelfmeter.sources.datasets import PartitionPrefix
from shelfmeter.sources.index import DocumentIndex
from shelfmeter.sources.search import SearchCluster, require_accepted
from shelfmeter.traffic import Logs, Traffic
from shelfmeter.workspace import snapshot

log = logging.getLogger(__name__)

# Rebuilt documents are already partitioned by period and identifier, so the diff does not need to reshuffle them.
_REUSE_PARTITIONING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Publisher:
    """Builds and publishes documents from an archive using a set of identifier rules.

    Unknown sites and sites with an invalid identifier rule are logged and skipped without failing the job.
    For any `sites` argument, None selects all sites.
    """

    archive: Archive
    rules: IdentifierRules
    settings: Settings = DEFAULT_SETTINGS
    options: DocumentOptions = DocumentOptions()

    def documents(
        self, grain: Grain = MONTH, selection: Selection = SELECT_ALL
    ) -> DataFrame:
        """Build the monthly or daily documents for `selection` without writing them."""
        if len(grain) < len(selection.grain):
            raise ValueError("monthly documents cannot be built from one day")
        traffic = self.archive.traffic(self.rules.sites, selection)
        self._report_skipped_sites(selection)
        return self._build(traffic, grain)

    def publish(
        self,
        index: DocumentIndex,
        grain: Grain = MONTH,
        selection: Selection = SELECT_ALL,
    ) -> int:
        """Upsert the result of `documents` into the index by id. Returns the number of documents written."""
        totals = index.upsert(self.documents(grain, selection))
        written_count = sum(row.documents for row in totals.collect())
        log.info("Wrote %d documents to %s", written_count, index.path)
        return written_count

    def publish_month(
        self, index: DocumentIndex, sites: Sequence[int] | None, year: int, month: int
    ) -> int:
        """Run `publish` for a single month. Requires a valid year and month."""
        return self.publish(
            index, MONTH, Selection(sites, year, month).require("year", "month")
        )

    def publish_day(
        self,
        index: DocumentIndex,
        sites: Sequence[int] | None,
        year: int,
        month: int,
        day: int,
    ) -> int:
        """Run `publish` for a single day. Requires a valid date."""
        return self.publish(
            index,
            DAY,
            Selection(sites, year, month, day).require("year", "month", "day"),
        )

    def publish_year(
        self, index: DocumentIndex, sites: Sequence[int] | None, year: int
    ) -> DataFrame:
        """Publish all twelve months of a year in one pass. Returns each month's outcome and its site's `level`."""
        selection = Selection(sites, year).require("year")
        totals = index.upsert(self.documents(MONTH, selection))
        requested_sites = (
            self.rules.sites
            if sites is None
            else site_frame(index.spark, selection.sites)
        )
        months = build_calendar(requested_sites, *map(F.lit, selection.dates()), MONTH)
        levels = self.rules.sites.select(
            "idsite", F.coalesce(F.lit(self.options.level), "type").alias("level")
        )
        return self._outcomes(months.join(levels, "idsite", "left"), totals, MONTH)

    def publish_periods(
        self, index: DocumentIndex, periods: DataFrame, grain: Grain
    ) -> DataFrame:
        """Publish the given site-months or site-days in one pass. Returns each period's outcome."""
        documents = self._build_periods(
            periods, periods.select(*grain).collect(), grain
        )
        return self._outcomes(periods, index.upsert(documents), grain)

    def publish_logs(
        self,
        source: Logs | TrackerDatabase,
        index: DocumentIndex,
        selection: Selection = SELECT_ALL,
    ) -> int:
        """Extract `selection` from the logs into the archive, then publish its documents."""
        grain = DAY if selection.grain == DAY else MONTH
        extract(source, self.archive, grain, selection, settings=self.settings)
        return self.publish(index, grain, selection)

    def synchronize(
        self,
        index: DocumentIndex,
        grain: Grain = MONTH,
        selection: Selection = SELECT_ALL,
        cluster: SearchCluster | None = None,
    ) -> DataFrame:
        """Rebuild the documents and sync the index to match, e.g. after a rule change. Returns the diff.

        Unlike `publish`, this deletes stale documents, except those of skipped sites. If `cluster` is given, the
        diff is applied there first, so a retry after a cluster failure computes the same diff.
        """
        return self._replace(
            index,
            index.create().read(selection),
            self.documents(grain, selection),
            cluster,
        )

    def synchronize_periods(
        self,
        index: DocumentIndex,
        periods: DataFrame,
        grain: Grain,
        cluster: SearchCluster | None = None,
    ) -> DataFrame:
        """Like `synchronize`, but for the given site-months or site-days."""
        prefixes = periods.select(*grain).collect()
        self._warn_of_skipped(self.rules.statuses(periods.select("idsite").distinct()))
        published = filter_to_periods(
            index.create().read_under(prefixes), periods, grain
        )
        return self._replace(
            index, published, self._build_periods(periods, prefixes, grain), cluster
        )

    def _replace(
        self,
        index: DocumentIndex,
        published: DataFrame,
        rebuilt: DataFrame,
        cluster: SearchCluster | None,
    ) -> DataFrame:
        published = filter_to_periods(published, self.rules.usable_sites, ("idsite",))
        with configured(index.spark, _REUSE_PARTITIONING_CONF):
            diff = snapshot(diff_documents(published, rebuilt))
        if cluster:
            require_accepted(cluster.apply(diff))
        index.apply(diff)
        return diff

    def _build_periods(
        self, periods: DataFrame, prefixes: Sequence[PartitionPrefix], grain: Grain
    ) -> DataFrame:
        traffic = self.archive.traffic_under(self.rules.sites, prefixes)
        return self._build(
            traffic.narrowed(lambda df: filter_to_periods(df, periods, grain)), grain
        )

    def _build(self, traffic: Traffic, grain: Grain) -> DataFrame:
        return build_documents(traffic, self.rules, self.settings, grain, self.options)

    def _report_skipped_sites(self, selection: Selection) -> None:
        if selection.sites is None:
            statuses = self.rules.statuses(self.archive.site_ids(), "full")
        else:
            statuses = self.rules.statuses(
                site_frame(self.archive.events.spark, selection.sites)
            )
        self._warn_of_skipped(statuses)

    @staticmethod
    def _warn_of_skipped(statuses: DataFrame) -> None:
        warn_each(
            log,
            statuses.filter(F.col("status") != "ok"),
            "Skipping site {idsite}: {status}",
        )

    def _outcomes(
        self, periods: DataFrame, totals: DataFrame, grain: Grain
    ) -> DataFrame:
        """Return each period's `status` ('failed', 'empty' or 'loaded'), `documents` count and metric totals."""
        count_cols = ["documents", *self.settings.metric_names]
        joined = self.rules.statuses(periods).join(
            totals.select(*grain, *count_cols), list(grain), "left"
        )
        status = F.when(F.col("status") != "ok", "failed").when(
            F.col("documents").isNull(), "empty"
        )
        return joined.select(
            *periods.columns, status.otherwise("loaded").alias("status"), *count_cols
        ).fillna(0, count_cols)
