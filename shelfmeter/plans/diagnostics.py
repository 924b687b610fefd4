"""Archive diagnostics: single-item statistics, raw event volume, and row counts per period."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.frames import (
    join_null_safe,
    site_frame,
    sum_columns,
    union_all,
    warn_each,
)
from shelfmeter.functions.times import date_parts
from shelfmeter.operators.cleaning import (
    DEFAULT_FILTERS,
    clean,
    identify_items,
    make_item_filter,
    make_remapped_item_filter,
)
from shelfmeter.operators.grid import join_rows_to_tasks
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.operators.usage import usage_counts
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, YEAR, Grain, Selection
from shelfmeter.schemas import BIGINT, INT, schema
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import checkpoint, snapshot

log = logging.getLogger(__name__)

# Number of event columns the documents job reads. Multiplied by the row count, it is a proxy for memory usage.
EVENT_COLUMNS_READ = 8

# Join key placeholder for the month in yearly rollups and the day in monthly and yearly rollups.
_ROLLUP_SENTINEL = 0


def item_statistics(
    archive: Archive,
    sites: DataFrame,
    identifier: str,
    selection: Selection = SELECT_ALL,
    *,
    grains: Sequence[Grain] | None = None,
    rules: IdentifierRules | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute one item's metrics per site and period at each of `grains`, defaulting to the selection's grain.

    `identifier` is matched exactly against raw identifiers. With `rules` it is a remapped identifier instead, and
    metrics are summed over all raw identifiers that map to it. Logs a warning if the item has no statistics.
    """
    item_filter = (
        make_remapped_item_filter(identifier, rules)
        if rules
        else make_item_filter(identifier)
    )
    traffic = clean(
        archive.traffic(sites, selection), settings, [item_filter, *DEFAULT_FILTERS]
    )
    keys = ("grain", *DAY)
    usage = usage_counts(
        _explode_by_grain(traffic, grains or [selection.grain]), settings, keys
    )
    totals = usage.groupBy(*keys).agg(*sum_columns(settings.metric_names))
    statistics = checkpoint(totals.replace(_ROLLUP_SENTINEL, None, ["month", "day"]))
    if statistics.isEmpty():
        log.warning("No statistics for the identifier %r", identifier)
    return statistics


def _explode_by_grain(traffic: Traffic, grains: Sequence[Grain]) -> Traffic:
    """Replicate an item's events and their visits once per `grain`, so a single aggregation covers all grains."""
    periods = [
        F.struct(
            F.lit(grain[-1]).alias("grain"),
            *(
                part if part in grain else F.lit(_ROLLUP_SENTINEL).alias(part)
                for part in ("month", "day")
            ),
        )
        for grain in grains
    ]

    def explode_periods(df: DataFrame) -> DataFrame:
        return df.select(*df.drop("month", "day").columns, F.inline(F.array(*periods)))

    visits = traffic.visits.join(
        snapshot(traffic.events.select("idvisit").distinct()), "idvisit", "left_semi"
    )
    return replace(traffic, visits=visits).narrowed(explode_periods)


def volume_table(spark: SparkSession, path: str) -> Dataset:
    """Return the dataset of monthly event counts, partitioned by site and year."""
    return Dataset(
        spark,
        path,
        schema(idsite=BIGINT, year=INT, month=INT, events=BIGINT, cells=BIGINT),
        YEAR,
    )


def event_volume(
    archive: Archive,
    sites: DataFrame,
    selection: Selection = SELECT_ALL,
    save_to: Dataset | None = None,
) -> DataFrame:
    """Count unfiltered `events` and `cells` per registered site and month. Logs a warning for unregistered sites.

    If `save_to` is given, the counts are upserted into that `volume_table` dataset.
    """
    if save_to and selection.grain == DAY:
        raise ValueError("the count of one day cannot be saved as its month's")
    events = archive.events.read(selection.prefixes()).filter(selection.has_filed())
    counts = checkpoint(
        events.withColumns(date_parts("server_time"))
        .groupBy(*MONTH)
        .agg(F.count("*").alias("events"))
    )
    requested_sites = (
        counts.select("idsite")
        if selection.sites is None
        else site_frame(sites.sparkSession, selection.sites)
    )
    warn_each(
        log,
        requested_sites.join(sites, "idsite", "left_anti").distinct(),
        "Site {idsite} is not registered",
    )

    volume = counts.join(sites, "idsite", "left_semi").withColumn(
        "cells", F.col("events") * EVENT_COLUMNS_READ
    )
    if save_to:
        save_to.upsert(volume, MONTH)
    return volume


def period_contents(
    archive: Archive, sites: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count the stored `event_rows`, `visit_rows` and distinct raw `identifiers` per year, month or day in `periods`.

    Only the partitions for those periods are read, once each, even if the periods overlap.
    """
    periods = checkpoint(periods.select(*DAY).distinct())
    traffic = archive.traffic_under(sites, periods.collect())
    items = (
        identify_items(traffic.events, sites)
        .groupBy(*DAY, "identifier")
        .agg(F.count("*").alias("event_rows"))
    )
    items = (
        join_rows_to_tasks(items, periods)
        .groupBy(*DAY, "identifier")
        .agg(*sum_columns(["event_rows"]))
    )
    visits = join_rows_to_tasks(
        traffic.visits.groupBy(*DAY).agg(F.count("*").alias("visit_rows")), periods
    )

    count_columns = ["event_rows", "visit_rows"]
    totals = (
        union_all([items, visits])
        .groupBy(*DAY)
        .agg(*sum_columns(count_columns), F.count("identifier").alias("identifiers"))
    )
    return join_null_safe(periods, totals, DAY, "left").fillna(
        0, [*count_columns, "identifiers"]
    )


def validate_sites(events: DataFrame, rules: IdentifierRules) -> DataFrame:
    """Return the `status` and number of affected `event_rows` for every site that is registered or has traffic."""
    event_counts = events.groupBy("idsite").agg(F.count("*").alias("event_rows"))
    return rules.statuses(event_counts, "full").select(
        "idsite", "status", F.zeroifnull("event_rows").alias("event_rows")
    )
