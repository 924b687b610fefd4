"""Streaming jobs that incrementally maintain aggregate tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfmeter.frames import sum_if, sum_columns, filter_to_range_of
from shelfmeter.functions.times import date_of, hour_start
from shelfmeter.functions.urls import is_asset
from shelfmeter.operators.cleaning import identify_items
from shelfmeter.operators.ordering import top_k
from shelfmeter.operators.robots import filter_human_visits, with_human_flag
from shelfmeter.periods import MONTH
from shelfmeter.schemas import BIGINT, BOOLEAN, DATE, INT, TEXT, TIMESTAMP_NTZ, schema
from shelfmeter.settings import DOWNLOAD, DEFAULT_SETTINGS, Settings
from shelfmeter.sources.datasets import Dataset
from shelfmeter.streaming.change_log import ChangeLog
from shelfmeter.streaming.runner import foreach_update_batch, upsert_into
from shelfmeter.workspace import staged

log = logging.getLogger(__name__)

# Visit ids increase over time, so partitioning verdicts by id range lets compaction rewrite only the latest shards.
_VISITS_PER_RANGE_LOG2 = 22
_VERDICT_SHARDS = 1024

_VISIT = ["idvisit", *MONTH]


def hourly_counts_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the table of event and visit counts per site and hour, partitioned by date."""
    table_schema = schema(
        idsite=BIGINT,
        hour_start=TIMESTAMP_NTZ,
        events=BIGINT,
        visits=BIGINT,
        date=DATE,
        batch=BIGINT,
    )
    return ChangeLog(
        Dataset(spark, path, table_schema, ("date",)),
        ("idsite", "hour_start", "date"),
        additive=True,
    )


def count_hourly(events: DataFrame, table: ChangeLog) -> DataStreamWriter:
    """Maintain counts of `events` and exact distinct `visits` per site and hour in the `hourly_counts_table`.

    Streaming aggregations do not support exact distinct counts, so the state holds one row per hour and visit.
    Each visit is counted in the batch that creates its state row.
    """
    hits = events.withColumns(
        {"hour_start": hour_start("server_time"), "date": date_of("server_time")}
    )
    counter = _StreamingCounter([*table.keys, "idvisit"], {"events": F.lit(True)})

    def compute_deltas(batch: DataFrame) -> DataFrame:
        before = F.col("before.events")
        after = F.col("after.events")
        by_hour = counter.progress(batch).groupBy(*table.keys)
        return by_hour.agg(
            F.sum(after - before).alias("events"),
            F.count_if(before == 0).alias("visits"),
        )

    return upsert_into(counter.track(hits), table, compute_deltas)


def usage_table(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> ChangeLog:
    """Return the table of monthly usage per item and visitor country, partitioned by year and month."""
    key_schema = schema(
        idsite=BIGINT, year=INT, month=INT, identifier=TEXT, visitor_country=TEXT
    )
    table_schema = schema(
        key_schema, **dict.fromkeys(settings.metric_names, BIGINT), batch=BIGINT
    )
    return ChangeLog(
        Dataset(spark, path, table_schema, ("year", "month"), ("idsite",)),
        key_schema.names,
        additive=True,
    )


def count_usage(
    events: DataFrame,
    visits: Dataset,
    sites: DataFrame,
    table: ChangeLog,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain the `usage_table` from a stream of stored events. Log a warning for events with no matching visit.

    The state tracks which metrics are already counted for each visit and item, so a batch adds only new ones.
    """
    metrics = settings.metric_names
    items = identify_items(events, sites)
    item_events = items.filter(
        F.col("identifier").isNotNull()
        & ~is_asset(F.col("action_url"), settings.asset_pattern)
    )
    conditions = {
        metric.name: F.col("action_type") == metric.action_type
        for metric in settings.event_metrics
    }
    counter = _StreamingCounter(
        [*_VISIT, "identifier"], {"_any": F.lit(True), **conditions}
    )

    def build_metric_flag(counts_column: str, metric: str) -> Column:
        flags = {name: F.col(counts_column)[name] > 0 for name in conditions}
        return (
            flags[metric]
            if metric in flags
            else flags["views"] & (flags["outlinks"] | flags["downloads"])
        ).cast(BIGINT)

    def compute_deltas(batch: DataFrame) -> DataFrame:
        metric_deltas = {
            name: build_metric_flag("after", name) - build_metric_flag("before", name)
            for name in metrics
        }
        deltas = counter.progress(batch).withColumns(metric_deltas)
        changes = deltas.filter(
            (F.col("before._any") == 0) | (F.greatest(F.lit(0), *metrics) > 0)
        )
        stored_visits = filter_to_range_of(
            visits.read(batch.select(*MONTH).distinct().collect()), batch, "idvisit"
        )
        if (
            unmatched_count := batch.select(*_VISIT)
            .distinct()
            .join(stored_visits, _VISIT, "left_anti")
            .count()
        ):
            log.warning(
                "The events of %d visits are not counted, since the archive lacks those visits",
                unmatched_count,
            )
        human_visits = filter_human_visits(stored_visits, settings).groupBy(
            *_VISIT, F.col("location_country").alias("visitor_country")
        )
        facts = changes.join(human_visits.agg(F.count("*").alias("copies")), _VISIT)
        return facts.groupBy(*table.keys).agg(
            *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in metrics)
        )

    return upsert_into(counter.track(item_events), table, compute_deltas)


class _StreamingCounter:
    """Counts a stream's rows by `keys` and `conditions`, and reports the counts before and after each batch.

    Spark emits only the updated totals, so the batch's input rows are unioned in and subtracted to get the prior ones.
    """

    def __init__(self, keys: Sequence[str], conditions: Mapping[str, Column]) -> None:
        self._keys, self._conditions = keys, conditions

    def track(self, df: DataFrame) -> DataFrame:
        flags = [
            condition.eqNullSafe(True).cast(BIGINT).alias(name)
            for name, condition in self._conditions.items()
        ]
        deltas = df.select(*self._keys, *flags)
        totals = deltas.groupBy(*self._keys).agg(*sum_columns(self._conditions))
        return totals.withColumn("_is_total", F.lit(True)).unionByName(
            deltas.withColumn("_is_total", F.lit(False))
        )

    def progress(self, batch: DataFrame) -> DataFrame:
        """Return the `before` and `after` counts for each key in a micro-batch of `track` output."""
        is_total = F.col("_is_total")
        after = [sum_if(is_total, name).alias(name) for name in self._conditions]
        before = [
            (sum_if(is_total, name) - sum_if(~is_total, name)).alias(name)
            for name in self._conditions
        ]
        return batch.groupBy(*self._keys).agg(
            F.struct(*before).alias("before"), F.struct(*after).alias("after")
        )


def verdict_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the table of each visit's latest human or robot classification, partitioned by visit id range."""
    visit_schema = schema(
        idsite=BIGINT,
        idvisit=BIGINT,
        actions=BIGINT,
        first_time=TIMESTAMP_NTZ,
        last_time=TIMESTAMP_NTZ,
    )
    table_schema = schema(visit_schema, is_human=BOOLEAN, shard=BIGINT, batch=BIGINT)
    return ChangeLog(
        Dataset(spark, path, table_schema, ("shard",)), ("idvisit", "idsite", "shard")
    )


def classify_visits(
    events: DataFrame, table: ChangeLog, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Upsert each visit's action count, first and last timestamps and classification into the `verdict_table`."""
    visit_keys = ["idsite", "idvisit"]
    visits = events.groupBy(*visit_keys).agg(
        F.count("*").alias("visit_total_actions"),
        F.min("server_time").alias("visit_first_action_time"),
        F.max("server_time").alias("visit_last_action_time"),
    )
    classified_visits = with_human_flag(visits, settings).select(
        *visit_keys,
        F.col("visit_total_actions").alias("actions"),
        F.col("visit_first_action_time").alias("first_time"),
        F.col("visit_last_action_time").alias("last_time"),
        "is_human",
        F.pmod(
            F.shiftright("idvisit", _VISITS_PER_RANGE_LOG2), F.lit(_VERDICT_SHARDS)
        ).alias("shard"),
    )
    return upsert_into(classified_visits, table)


def ranking_table(spark: SparkSession, path: str) -> Dataset:
    """Return the table of each site's most downloaded items, partitioned by window start."""
    table_schema = schema(
        idsite=BIGINT, window_start=DATE, position=INT, identifier=TEXT, hits=BIGINT
    )
    return Dataset(spark, path, table_schema, ("window_start",))


def rank_downloads(
    events: DataFrame,
    actions: Dataset,
    sites: DataFrame,
    table: Dataset,
    *,
    k: int = 5,
    window_days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataStreamWriter:
    """Maintain each site's top `k` downloaded items in the `ranking_table`, for sliding windows starting each midnight.

    Daily download counts are stored in an auxiliary table. Counts only increase, so reranking only needs to
    consider the previous top `k` and the items updated by the current batch.
    """
    item_keys = ["idsite", "identifier"]
    window_keys = ["idsite", "window_start"]
    url = F.col("name")
    daily_schema = schema(
        idsite=BIGINT, identifier=TEXT, hits=BIGINT, date=DATE, batch=BIGINT
    )
    daily_dataset = Dataset(
        table.spark, f"{table.path}/_daily/hits", daily_schema, ("date",)
    )
    daily_table = ChangeLog(daily_dataset, [*item_keys, "date"], additive=True)
    is_download = (
        (F.col("type") == DOWNLOAD)
        & url.isNotNull()
        & ~is_asset(url, settings.asset_pattern)
    )

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start",
            F.explode(F.sequence(F.date_sub("date", window_days - 1), "date")),
        )

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        download_actions = (
            actions.read()
            .filter(is_download)
            .select(F.col("idaction").alias("idaction_url"))
        )
        hits = (
            identify_items(batch, sites)
            .groupBy("idaction_url", *item_keys, date_of("server_time").alias("date"))
            .count()
        )
        downloads = hits.dropna().join(download_actions, "idaction_url", "left_semi")
        with staged(
            table.spark,
            downloads.groupBy(*daily_table.keys).agg(F.sum("count").alias("hits")),
        ) as deltas:
            daily_table.upsert(deltas, batch_id)
            offsets = [timedelta(days) for days in range(window_days)]
            starts = {
                date - offset
                for (date,) in deltas.select("date").distinct().collect()
                for offset in offsets
            }
            daily_hits = daily_table.read(
                {(start + offset,) for start in starts for offset in offsets}
            )
            updated_hits = explode_windows(
                daily_hits.join(deltas, item_keys, "left_semi")
            ).filter(F.col("window_start").isin(starts))
            totals = updated_hits.groupBy(*window_keys, "identifier").agg(
                *sum_columns(["hits"])
            )
            previous_top_k = table.read((start,) for start in starts).drop("position")
            candidates = (
                totals.unionByName(previous_top_k)
                .groupBy(*window_keys, "identifier")
                .agg(F.max("hits").alias("hits"))
            )
            table.overwrite_partitions(
                top_k(candidates, window_keys, [F.desc("hits"), "identifier"], k)
            )

    return foreach_update_batch(events, table, update_rankings)
