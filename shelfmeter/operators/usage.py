"""Count the visits that used each item. All functions expect traffic already processed by `clean`.

Events are pre-aggregated to one row per visit and item before the join to visits, and duplicate visit rows
are collapsed into one weighted row. Partial aggregation therefore reduces skew from popular items, crawlers
and duplicate rows before the first shuffle. Up to the item level, all aggregates are numeric so that Spark
can use hash aggregation; a single string or struct aggregate would force it to sort every event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, group_by_hashed_keys, sum_columns
from shelfmeter.functions.text import is_non_empty, pack_pair, unpack_pair
from shelfmeter.functions.times import epoch_micros
from shelfmeter.operators.cleaning import REGIONAL
from shelfmeter.operators.skew import (
    repartition_by_keys,
    salted_join,
    estimate_num_partitions,
)
from shelfmeter.periods import MONTH, Grain
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.traffic import Traffic

# Placeholder code for an unknown country.
UNKNOWN_COUNTRY = "XX"


def metric_flags(
    events: DataFrame, keys: Sequence[str], settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Group events by `keys` and compute a 0/1 flag for each metric, plus any `extra_aggs`.

    A conversion is a view together with a download or an outlink, in any order.
    """
    flag_aggs = [
        F.max(F.col("action_type").eqNullSafe(metric.action_type))
        .cast("bigint")
        .alias(metric.name)
        for metric in settings.event_metrics
    ]
    flags = events.groupBy(*keys).agg(*flag_aggs, *extra_aggs)
    if not settings.derives_conversions:
        return flags
    return flags.withColumn(
        "conversions", F.col("views") * F.greatest("outlinks", "downloads")
    )


def visit_item_flags(
    traffic: Traffic, settings: Settings = DEFAULT_SETTINGS, grain: Grain = MONTH
) -> DataFrame:
    """Return the metric flags and latest record country per visit and item, even without a matching visit row."""
    country = F.col("record_country")
    country_columns = {
        "recency": F.when(country.isNotNull(), _recency_key()),
        "packed_country": pack_pair(country),
    }
    events = traffic.events.filter(F.col("identifier").isNotNull()).withColumns(
        country_columns
    )
    return metric_flags(
        events, ["idvisit", *grain, "identifier"], settings, *_latest_record_country()
    )


def visit_totals(traffic: Traffic, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count `facts` (one per item) and sum their metric flags for each visit and month."""
    visits = visit_item_flags(traffic, settings).groupBy("idvisit", *MONTH)
    return visits.agg(F.count("*").alias("facts"), *sum_columns(settings.metric_names))


def _recency_key() -> Column:
    """Return a numeric sort key that orders events by timestamp, then by ID."""
    return epoch_micros("server_time") * F.lit(Decimal(2**64)) + F.col("idlink_va")


def repartition_by_visit(
    traffic: Traffic, grain: Grain, num_partitions: int | None
) -> Traffic:
    """Repartition events by visit so flags and facts in `item_usage` share a shuffle. Each visit must fit in one task."""
    # Timestamps and IDs compress poorly and are only needed to order events with a record country, so null the rest.
    sort_keys = {
        name: F.when(F.col("record_country").isNotNull(), F.col(name))
        for name in ("server_time", "idlink_va")
    }
    return replace(
        traffic,
        events=repartition_by_keys(
            traffic.events.withColumns(sort_keys),
            traffic.visit_key(grain),
            num_partitions,
        ),
    )


def _latest_record_country() -> list[Column]:
    return [
        F.max("recency").alias("recency"),
        F.max_by("packed_country", "recency").alias("packed_country"),
    ]


def observed_item_country() -> Column:
    """Extract the item country from the `sighting` struct, defaulting to `UNKNOWN_COUNTRY`."""
    return F.coalesce(F.col("sighting.item_country"), F.lit(UNKNOWN_COUNTRY))


def count_visit_copies(
    traffic: Traffic, grain: Grain = MONTH, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate visits by visit key, `visitor_country` and `columns`, with each group's row count in `copies`."""
    keys = dict.fromkeys([*traffic.visit_key(grain), "visitor_country", *columns])
    return traffic.visits.groupBy(*keys).agg(F.count("*").alias("copies"))


def matched_events(traffic: Traffic, grain: Grain = MONTH) -> DataFrame:
    """Return the events that have a matching visit in the same period, keeping duplicate events.

    Downstream per-visit operations reuse this join's partitioning, so the partition count scales with the events.
    """
    join_keys = traffic.visit_key(grain)
    visits = traffic.visits.select(*join_keys).distinct()
    source_events = (
        traffic.events
        if traffic.unfiltered_events is None
        else traffic.unfiltered_events
    )
    return salted_join(
        traffic.events,
        visits,
        join_keys,
        like=source_events,
        tasks=estimate_num_partitions(source_events),
    )


def filter_to_known_visits(
    df: DataFrame, traffic: Traffic, grain: Grain = MONTH
) -> DataFrame:
    """Keep rows with a matching visit, like `matched_events`, for aggregated events that are no longer skewed."""
    return df.join(
        count_visit_copies(traffic, grain), traffic.visit_key(grain), "left_semi"
    )


def visit_item_facts(
    traffic: Traffic, settings: Settings = DEFAULT_SETTINGS, grain: Grain = MONTH
) -> DataFrame:
    """Return one row of metric flags per visit row and item. Duplicate visit rows produce duplicate facts."""
    join_keys = traffic.visit_key(grain)
    facts = visit_item_flags(traffic, settings, grain).join(
        traffic.visits.select(*join_keys, "visitor_country"), join_keys
    )
    return facts.select(
        *grain, "idvisit", "identifier", "visitor_country", *settings.metric_names
    )


def weighted_facts(
    traffic: Traffic,
    settings: Settings = DEFAULT_SETTINGS,
    grain: Grain = MONTH,
    visit_columns: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated `visit_item_facts`, with each metric flag weighted by the visit row's `copies`."""
    flags = visit_item_flags(traffic, settings, grain)
    facts = flags.join(
        count_visit_copies(traffic, grain, visit_columns), traffic.visit_key(grain)
    )
    return facts.withColumns(
        {name: F.col(name) * F.col("copies") for name in settings.metric_names}
    )


def used_item_facts(
    traffic: Traffic,
    settings: Settings = DEFAULT_SETTINGS,
    visit_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the weighted facts with a non-empty identifier and at least one positive metric."""
    facts = weighted_facts(traffic, settings, visit_columns=visit_columns)
    return facts.filter(
        is_non_empty("identifier") & (F.greatest(F.lit(0), *settings.metric_names) > 0)
    )


def item_usage_aggregates(settings: Settings) -> list[Column]:
    """Return the aggregate expressions for rolling up `item_usage` rows."""
    return [
        *sum_columns(settings.metric_names),
        F.min("first_visit").alias("first_visit"),
        F.max("sighting").alias("sighting"),
    ]


def item_usage(
    traffic: Traffic,
    settings: Settings = DEFAULT_SETTINGS,
    grain: Grain = MONTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `usage_counts` plus each row's `first_visit` and the item's latest observed country (`sighting`).

    Only events from regional portals carry the item country. For other sites it comes from the site registry.
    """
    keys = [*grain, "identifier", *by]
    metrics = settings.metric_names
    facts = weighted_facts(traffic, settings, grain, by)
    items = facts.groupBy(*keys).agg(
        *sum_columns(metrics),
        F.min("idvisit").alias("first_visit"),
        *_latest_record_country(),
    )
    site_country = F.when(
        ~F.col("type").eqNullSafe(REGIONAL) & is_non_empty("country_iso"),
        F.col("country_iso"),
    )
    registry = broadcast_if_small(
        traffic.sites.select("idsite", site_country.alias("site_country"))
    )
    country = F.coalesce(unpack_pair(F.col("packed_country")), "site_country")
    observation = F.when(
        country.isNotNull(), F.struct("recency", country.alias("item_country"))
    )
    return items.join(registry, "idsite").select(
        *keys, *metrics, "first_visit", observation.alias("sighting")
    )


def usage_counts(
    traffic: Traffic,
    settings: Settings = DEFAULT_SETTINGS,
    grain: Grain = MONTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the metrics by period, raw identifier and the visit columns in `by`, keeping all-zero rows."""
    facts = weighted_facts(traffic, settings, grain, by)
    return facts.groupBy(*grain, "identifier", *by).agg(
        *sum_columns(settings.metric_names)
    )


def item_countries(traffic: Traffic, grain: Grain = MONTH) -> DataFrame:
    """Return each item's latest non-empty `country` and its distinct country count (`countries_seen`)."""
    events = matched_events(traffic, grain).filter(
        F.col("identifier").isNotNull() & is_non_empty("item_country")
    )
    item_keys = [*grain, "identifier"]
    recency = F.when(F.col("record_country").isNotNull(), _recency_key())
    countries = events.groupBy(*item_keys, "item_country").agg(
        F.max(recency).alias("recency")
    )
    latest_country = F.max(F.struct("recency", "item_country"))["item_country"]
    return group_by_hashed_keys(
        countries,
        item_keys,
        latest_country.alias("country"),
        F.count("*").alias("countries_seen"),
    )
