"""Resolve each event's item identifier and filter out traffic that should not be counted."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small
from shelfmeter.functions.urls import is_asset
from shelfmeter.operators.compaction import latest_visits
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.operators.robots import filter_human_visits
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import snapshot

# Site type codes used in the registry.
REPOSITORY, NATIONAL, REGIONAL = "R", "N", "L"

Filter = Callable[[Traffic, Settings], Traffic]


def identify_items(
    events: DataFrame, sites: DataFrame, *, keep_unregistered: bool = False
) -> DataFrame:
    """Add each event's raw `identifier` and `item_country`, and whether its site is `registered`.

    Repositories send the identifier in the first custom variable, portals in the sixth. Regional portals serve
    items from many countries and prefix the record info with the item's country code (`record_country`).
    For other site types, the item's country is the site's country.
    """
    registry = sites.select("idsite", F.struct("type", "country_iso").alias("_site"))
    site_type = F.col("_site.type")
    record_info = F.col("custom_var_v2")
    record_country = F.when(
        (site_type == REGIONAL) & (F.length(record_info) > 2),
        F.substring(record_info, 1, 2),
    )
    joined = events.join(
        broadcast_if_small(registry), "idsite", "left" if keep_unregistered else "inner"
    )
    columns = {
        "identifier": F.when(site_type == REPOSITORY, F.col("custom_var_v1")).otherwise(
            F.col("custom_var_v6")
        ),
        "record_country": record_country,
        "item_country": F.when(site_type == REGIONAL, record_country).otherwise(
            F.col("_site.country_iso")
        ),
        "registered": F.col("_site").isNotNull(),
    }
    return joined.withColumns(columns).drop("_site")


def drop_robots(traffic: Traffic, settings: Settings) -> Traffic:
    """Keep only human visits. Robot events then have no visit to join to and are not counted."""
    return replace(traffic, visits=filter_human_visits(traffic.visits, settings))


def drop_assets(traffic: Traffic, settings: Settings) -> Traffic:
    """Drop events for previews and other assets that a page loads automatically."""
    return replace(
        traffic,
        events=traffic.events.filter(
            ~is_asset(F.col("action_url"), settings.asset_pattern)
        ),
    )


def drop_repeated_visits(traffic: Traffic, settings: Settings) -> Traffic:
    """Deduplicate to one row per visit and month, so that repeated loads are not double-counted."""
    return replace(traffic, visits=latest_visits(traffic.visits))


def make_item_filter(identifier: str) -> Filter:
    """Return a filter that keeps only events with the given raw identifier."""

    def filter_item(traffic: Traffic, settings: Settings) -> Traffic:
        # This predicate is implied by the `identifier` check, but unlike that check it can be pushed down to the scan.
        pushdown_predicate = (F.col("custom_var_v1") == identifier) | (
            F.col("custom_var_v6") == identifier
        )
        return replace(
            traffic,
            events=traffic.events.filter(
                pushdown_predicate & (F.col("identifier") == identifier)
            ),
        )

    return filter_item


def make_remapped_item_filter(new_identifier: str, rules: IdentifierRules) -> Filter:
    """Return a filter that keeps only events whose raw identifier is mapped to `new_identifier` by `rules`."""

    def filter_remapped_item(traffic: Traffic, settings: Settings) -> Traffic:
        join_keys = ["idsite", "identifier"]
        remapped = rules.apply(traffic.events.select(*join_keys).distinct())
        raw_identifiers = snapshot(
            remapped.filter(F.col("new_identifier") == new_identifier).select(
                *join_keys
            )
        )
        return replace(
            traffic,
            events=traffic.events.join(
                broadcast_if_small(raw_identifiers), join_keys, "left_semi"
            ),
        )

    return filter_remapped_item


FILTERS: dict[str, Filter] = {
    "robots": drop_robots,
    "assets": drop_assets,
    "repeats": drop_repeated_visits,
}
DEFAULT_FILTERS: tuple[Filter, ...] = (drop_robots, drop_assets)


def clean(
    traffic: Traffic,
    settings: Settings = DEFAULT_SETTINGS,
    filters: Sequence[Filter] = DEFAULT_FILTERS,
) -> Traffic:
    """Prepare the traffic of registered sites for aggregation, applying `filters` in order.

    Adds `identifier` and `item_country` to events, and `visitor_country` to visits.
    """
    events = identify_items(traffic.events, traffic.sites)
    visits = traffic.visits.withColumn("visitor_country", F.col("location_country"))
    traffic = replace(traffic, visits=visits, events=events, unfiltered_events=events)
    for filter_fn in filters:
        traffic = filter_fn(traffic, settings)
    return traffic
