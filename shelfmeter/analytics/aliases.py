"""Resolve item identifier aliases from map files and harvester dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, sum_columns
from shelfmeter.functions.text import is_non_empty
from shelfmeter.operators.dumps import HARVESTED_PREFIX, latest_records
from shelfmeter.operators.graphs import connected_components, resolve_chains
from shelfmeter.operators.identifiers import MAP_FILE_RULE, IdentifierRules
from shelfmeter.operators.skew import salted_join
from shelfmeter.periods import YEAR
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.workspace import snapshot


def _rename_edges(entries: DataFrame) -> DataFrame:
    return entries.select(
        "file_name",
        F.col("old_identifier").alias("source"),
        F.col("new_identifier").alias("target"),
    )


def resolve_renames(entries: DataFrame) -> DataFrame:
    """Resolve each `parse_map_entries` row to its `final_identifier` within its file, or flag it as `cyclic`."""
    resolved = resolve_chains(_rename_edges(entries), ["file_name"])
    return resolved.withColumnsRenamed(
        {"source": "old_identifier", "target": "final_identifier"}
    )


def alias_groups(entries: DataFrame, records: DataFrame) -> DataFrame:
    """Group identifiers linked by `parse_map_entries` or `parse_dump_records` rows into connected components.

    The smallest identifier in each component is its `group_id`.
    """
    edges = (
        _rename_edges(entries)
        .select("source", "target")
        .union(records.select("identifier", "record"))
    )
    components = connected_components(
        edges.filter(is_non_empty("source") & is_non_empty("target"))
    )
    members = snapshot(components.toDF("identifier", "group_id"))
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"]).select(
        "identifier", "group_id", "group_size"
    )


def aggregate_usage_by_record(
    usage: DataFrame, records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate yearly usage of harvested items by `parse_dump_records` record, falling back to the identifier."""
    harvested = usage.filter(F.col("identifier").startswith(HARVESTED_PREFIX))
    by_record = harvested.join(latest_records(records), "identifier", "left").groupBy(
        *YEAR,
        F.coalesce("record", "identifier").alias("record"),
        F.col("record").isNotNull().alias("mapped"),
    )
    return by_record.agg(
        F.count_distinct("identifier").alias("identifiers"),
        *sum_columns(settings.metric_names),
    )


def find_missing_map_entries(
    usage: DataFrame, rules: IdentifierRules, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find raw identifiers in `usage` missing from their site's map file, with the affected `months` and usage."""
    map_sites = rules.usable_sites.filter(F.col("identifier_map_type") == MAP_FILE_RULE)
    map_files = broadcast_if_small(
        map_sites.select("idsite", F.col("identifier_map_filename").alias("file_name"))
    )
    by_item = usage.join(map_files, "idsite").groupBy(
        "file_name", "idsite", "identifier"
    )
    totals = by_item.agg(
        F.count("*").alias("months"), *sum_columns(settings.metric_names)
    )
    return rules.apply(totals).filter(F.col("method") != "file").select(totals.columns)
