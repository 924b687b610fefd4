"""Load the tracker's logs into the archive."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import materialize_in_memory, site_frame, union_all, warn_each
from shelfmeter.functions.times import date_of, partition_date, partition_month
from shelfmeter.operators.extract import (
    extract_events,
    visits_by_event_day,
    visits_by_last_action,
    visits_by_month,
)
from shelfmeter.operators.grid import build_calendar
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, Grain, Selection
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.database import TrackerDatabase
from shelfmeter.traffic import Logs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractOptions:
    """Options for loading logs into the archive.

    dry_run: report row counts without writing.
    append: append to the stored periods instead of overwriting them. Rerunning a load then double-counts.
    ignore_case: match thumbnail suffixes case-insensitively when filtering them out.
    visits_by_events: in daily loads, write a visit to every day partition in which it has events.
    """

    dry_run: bool = False
    append: bool = False
    ignore_case: bool = False
    visits_by_events: bool = False


def extract_period(
    source: Logs | TrackerDatabase,
    archive: Archive,
    sites: Sequence[int] | None,
    year: int,
    month: int,
    day: int | None = None,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    options: ExtractOptions = ExtractOptions(),
) -> DataFrame:
    """Load a single month or day for `sites` (None for all). Returns the report from `extract`."""
    selection = Selection(sites, year, month, day).require("year", "month")
    return extract(
        source, archive, selection.grain, selection, settings=settings, options=options
    )


def extract(
    source: Logs | TrackerDatabase,
    archive: Archive,
    grain: Grain,
    selection: Selection = SELECT_ALL,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    options: ExtractOptions = ExtractOptions(),
) -> DataFrame:
    """Load every month or day in `selection` with one join and one write per dataset.

    Periods present in the tracker are overwritten in both datasets. Other periods are left unchanged,
    because the tracker does not retain old rows. Returns the `row_count` per dataset and period.
    """
    if grain not in (MONTH, DAY) or len(grain) < len(selection.grain):
        raise ValueError("a load covers whole months or whole days")
    logs = source
    if isinstance(source, TrackerDatabase):
        logs = source.read_logs(
            archive.events.spark,
            selection.sites,
            selection.dates(),
            settings.chunk_size,
        )
    dfs = _extract_rows(logs, grain, selection, options)
    counts = (
        _count_rows(dfs, grain)
        if options.dry_run
        else _load(dfs, logs, archive, grain, selection, options)
    )
    sites_with_data = counts.select("idsite").distinct()
    start = partition_date() if grain == DAY else partition_month()
    sites = (
        sites_with_data
        if selection.sites is None
        else site_frame(counts.sparkSession, selection.sites)
    )
    return _build_report(
        counts,
        _build_periods(sites, selection.dates() or _date_range(counts, start), grain),
        settings,
    )


def preview_months(
    logs: Logs, sites: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a dry-run load report for `sites`, covering every month in the logs."""
    counts = _count_rows(
        _extract_rows(logs, MONTH, SELECT_ALL, ExtractOptions()), MONTH
    )
    return _build_report(
        counts,
        _build_periods(sites, _date_range(logs.events, date_of("server_time")), MONTH),
        settings,
    )


def warn_of_month_loads(archive: Archive, days: DataFrame) -> None:
    """Warn for each month in `days` that was written by a monthly load, which stores all visits under day 1."""
    first_days = {(*month, 1) for month in days.select(*MONTH).collect()}
    later_visits = (
        archive.visits.create()
        .recover()
        .read(first_days)
        .filter(date_of("visit_first_action_time") > partition_date())
    )
    message = (
        "Site {idsite} was loaded for all of {year}-{month:02}. Loading day 1 removes the visits of its other days, "
        "and loading another day files that day's twice. Load the whole month again instead."
    )
    warn_each(log, later_visits.select(*MONTH).distinct(), message)


def _load(
    dfs: dict[str, DataFrame],
    logs: Logs,
    archive: Archive,
    grain: Grain,
    selection: Selection,
    options: ExtractOptions,
) -> DataFrame:
    with archive.drafts(dfs) as staged_writes:
        counts = _count_rows(
            {name: staged_write.read() for name, staged_write in staged_writes.items()},
            grain,
        )
        if grain == DAY:
            warn_of_month_loads(archive, counts)
        # A monthly load yields no rows for visits without events, but must still clear any that daily loads wrote.
        source_periods = counts.select(*grain).union(
            visits_by_last_action(logs, selection).select(*grain)
        )
        for staged_write in staged_writes.values():
            if options.append:
                staged_write.append()
            else:
                staged_write.replace(source_periods)
    return counts


def _extract_rows(
    logs: Logs, grain: Grain, selection: Selection, options: ExtractOptions
) -> dict[str, DataFrame]:
    visits_by_day = (
        visits_by_event_day if options.visits_by_events else visits_by_last_action
    )
    return {
        "visits": (visits_by_month if grain == MONTH else visits_by_day)(
            logs, selection
        ),
        "events": extract_events(logs, selection, ignore_case=options.ignore_case),
    }


def _count_rows(dfs: dict[str, DataFrame], grain: Grain) -> DataFrame:
    combined = union_all(
        df.select(F.lit(name).alias("dataset"), *grain) for name, df in dfs.items()
    )
    return materialize_in_memory(
        combined.groupBy("dataset", *grain).agg(F.count("*").alias("row_count"))
    )


def _date_range(df: DataFrame, date_col: Column) -> tuple[date | None, date | None]:
    return df.agg(F.min(date_col), F.max(date_col)).first()


def _build_periods(
    sites: DataFrame, dates: tuple[date | None, date | None], grain: Grain
) -> DataFrame:
    return build_calendar(sites, *(F.lit(day).cast("date") for day in dates), grain)


def _build_report(
    counts: DataFrame, periods: DataFrame, settings: Settings
) -> DataFrame:
    """Return row and chunk counts per dataset and requested period. Logs totals and warns about empty periods."""
    join_keys = ["dataset", *periods.columns]
    row_count = F.col("row_count")
    requested_periods = periods.withColumn(
        "dataset", F.explode(F.lit(["visits", "events"]))
    )
    report = requested_periods.join(counts, join_keys, "left").fillna({"row_count": 0})
    report = report.withColumns(
        {"chunks": F.ceil(row_count / settings.chunk_size), "no_data": row_count == 0}
    )

    collected_counts = counts.collect()
    for dataset in ("visits", "events"):
        log.info(
            "%s: %d rows",
            dataset,
            sum(row.row_count for row in collected_counts if row.dataset == dataset),
        )
    period_label = F.format_string(
        "-".join(["%02d"] * len(join_keys[2:])), *join_keys[2:]
    )
    period_list = F.array_join(F.sort_array(F.collect_list(period_label)), ", ").alias(
        "periods"
    )
    empty_periods = (
        report.filter("no_data").groupBy("dataset", "idsite").agg(period_list)
    )
    warn_each(log, empty_periods, "No {dataset} for site {idsite} in {periods}")
    return report
