"""Incremental jobs that reprocess only the periods with new tracker events since the last run.

Event ids increase in arrival order, so a job's only state is the highest id seen (the high-water mark) and the months
it could not publish. This checkpoint is committed last, so a run that fails earlier can simply be retried.

Periods that start before a job's `open_from` date are left unchanged. The tracker's logs must be complete from that
date on, or a late event would overwrite a period whose other rows the tracker no longer retains.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.filesystem import HadoopPath
from shelfmeter.frames import (
    broadcast_if_small,
    materialize_in_memory,
    local_frame,
    warn_each,
    filter_to_range_of,
)
from shelfmeter.functions.times import partition_date, partition_month
from shelfmeter.operators.extract import extract_events, visits_by_month
from shelfmeter.operators.grid import filter_to_periods
from shelfmeter.periods import DAY, MONTH, Selection, in_date_range
from shelfmeter.plans.documents import Publisher
from shelfmeter.sources.datasets import Dataset, PartitionPrefix
from shelfmeter.sources.index import DocumentIndex
from shelfmeter.sources.search import SearchCluster
from shelfmeter.traffic import Logs
from shelfmeter.workspace import snapshot

log = logging.getLogger(__name__)


class _IncrementalLogs:
    """Views of the logs up to the latest event id: all events (`known`) and those since the last checkpoint (`new`)."""

    def __init__(self, logs: Logs, checkpoint_dir: HadoopPath) -> None:
        checkpoint_dir.make_folder()
        versions = (
            name.removesuffix(".json")
            for name in checkpoint_dir.children()
            if name.endswith(".json")
        )
        version = max(map(int, versions), default=0)
        self._last = (
            json.loads((checkpoint_dir / f"{version}.json").read_text())
            if version
            else {"seen": None, "skipped": []}
        )
        self._next = checkpoint_dir / f"{version + 1}.json"
        event_id = F.col("idlink_va")
        high_water_mark = self._last["seen"]
        new_events = (
            logs.events
            if high_water_mark is None
            else logs.events.filter(event_id > high_water_mark)
        )
        self._newest = new_events.agg(
            F.coalesce(F.max(event_id), F.lit(high_water_mark))
        ).first()[0]
        self.known = replace(logs, events=logs.events.filter(event_id <= self._newest))
        self.new = replace(logs, events=new_events.filter(event_id <= self._newest))
        self.skipped: list[PartitionPrefix] = self._last["skipped"]

    def mark_seen(self, skipped: Sequence[PartitionPrefix] = ()) -> None:
        state = {"seen": self._newest, "skipped": sorted(map(list, skipped))}
        if state != self._last:
            self._next.write_text(json.dumps(state))


def load_new_events(logs: Logs, events: Dataset, *, open_from: date) -> int:
    """Reload only the site-days with new events since the last run. Returns the number of site-days reloaded."""
    incremental = _IncrementalLogs(logs, events.location / "_marks")
    days = _filter_open_periods(
        extract_events(incremental.new).select(*DAY), partition_date(), open_from
    )
    if count := len(days.collect()):
        reloaded = extract_events(
            *_prune_logs_to_periods(
                incremental.known, days, partition_date(), partition_date()
            )
        )
        events.replace(filter_to_periods(reloaded, days, DAY), days)
    incremental.mark_seen()
    log.info("Loaded %d site-days", count)
    return count


def refresh_months(
    logs: Logs,
    publisher: Publisher,
    index: DocumentIndex,
    *,
    open_from: date,
    cluster: SearchCluster | None = None,
) -> DataFrame:
    """Reload and republish only the site-months affected by new events. Returns the document diff.

    A new event affects its own month and all other months of its visit, since it may reclassify the visit as robot
    traffic. A skipped site's months are published by the first run after its identifier rule is fixed.
    """
    incremental = _IncrementalLogs(logs, HadoopPath(index.spark, index.path) / "_marks")
    archive = publisher.archive
    affected = _months_of_updated_visits(incremental, open_from).union(
        extract_events(incremental.new).select(*MONTH)
    )
    months = _filter_open_periods(affected, partition_month(), open_from)
    for dataset in archive.datasets.values():
        dataset.create()
    if not months.isEmpty():
        extract_args = _prune_logs_to_periods(
            incremental.known, months, partition_month(), F.last_day(partition_month())
        )
        dfs = {
            "visits": visits_by_month(*extract_args),
            "events": extract_events(*extract_args),
        }
        with archive.drafts(
            {name: filter_to_periods(df, months, MONTH) for name, df in dfs.items()}
        ) as staged_writes:
            for staged_write in staged_writes.values():
                staged_write.replace(months)

    pending_months = sorted(
        {*map(tuple, months.collect()), *map(tuple, incremental.skipped)}
    )
    diff = publisher.synchronize_periods(
        index, local_frame(index.spark, pending_months, months.schema), MONTH, cluster
    )
    usable_site_ids = {site.idsite for site in publisher.rules.usable_sites.collect()}
    incremental.mark_seen(
        [month for month in pending_months if month[0] not in usable_site_ids]
    )
    log.info("Refreshed %d site-months", len(pending_months))
    return diff


def _months_of_updated_visits(
    incremental: _IncrementalLogs, open_from: date
) -> DataFrame:
    updated_ids = snapshot(incremental.new.events.select("idvisit").distinct())

    def filter_to_updated(df: DataFrame) -> DataFrame:
        return filter_to_range_of(df, updated_ids, "idvisit").join(
            broadcast_if_small(updated_ids), "idvisit", "left_semi"
        )

    logs = incremental.known
    events = logs.events.filter(
        F.col("server_time") >= F.lit(str(open_from)).cast("timestamp_ntz")
    )
    return visits_by_month(
        replace(
            logs,
            visits=filter_to_updated(logs.visits),
            events=filter_to_updated(events),
        )
    ).select(*MONTH)


def _filter_open_periods(
    periods: DataFrame, start: Column, open_from: date
) -> DataFrame:
    periods = materialize_in_memory(periods.distinct())
    is_open = start >= F.lit(str(open_from)).cast("date")
    closed_periods = periods.filter(~is_open).select("idsite", start.alias("start"))
    warn_each(
        log,
        closed_periods,
        "Site {idsite} has new events in the closed period from {start}; they are left out",
    )
    return periods.filter(is_open)


def _prune_logs_to_periods(
    logs: Logs, periods: DataFrame, start: Column, end: Column
) -> tuple[Logs, Selection]:
    """Return the logs with events from the earliest `start` to the latest `end`, and a selection of the periods' sites."""
    sites, min_date, max_date = periods.agg(
        F.collect_set("idsite"), F.min(start), F.max(end)
    ).first()
    return replace(
        logs,
        events=logs.events.filter(in_date_range("server_time", min_date, max_date)),
    ), Selection(sites)
