"""Queries for map files, identifier remapping and its side effects, and item aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.analytics.aliases import (
    alias_groups,
    find_missing_map_entries,
    resolve_renames,
    aggregate_usage_by_record,
)
from shelfmeter.operators.cleaning import identify_items
from shelfmeter.operators.collisions import (
    count_remapping,
    list_collisions,
    sum_collisions,
)
from shelfmeter.operators.dumps import parse_dump_records
from shelfmeter.operators.identifiers import parse_map_entries
from shelfmeter.operators.usage import item_usage
from shelfmeter.plans.diagnostics import validate_sites
from shelfmeter.plans.imports import convert_dumps, load_map_files
from shelfmeter.queries.inputs import clean_traffic, identifier_rules
from shelfmeter.queries.usage import usage_by_item
from shelfmeter.sources.tables import Tables
from shelfmeter.workspace import create_scratch_folder


def identifier_map_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the map entries from text files, along with each file's validation status."""
    return load_map_files(spark, Tables(spark, folder).as_text_files("map_lines"))


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate sites before a run, reporting which would be skipped, why, and how many stored events are affected."""
    return validate_sites(
        Tables(spark, folder).read("stored_events"), identifier_rules(spark, folder)
    )


def identifier_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each site's remapping rule to the distinct raw identifiers in its stored events."""
    rules = identifier_rules(spark, folder)
    events = identify_items(
        Tables(spark, folder).read("stored_events"), rules.usable_sites
    )
    return rules.apply(
        events.filter(F.col("identifier").isNotNull())
        .select("idsite", "identifier")
        .distinct()
    )


def identifier_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """List raw identifiers that collide after remapping. Documents keep the counts of only one per collision."""
    return list_collisions(
        identifier_rules(spark, folder).apply(item_usage(clean_traffic(spark, folder)))
    )


def usage_remapped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly usage per remapped identifier, summing colliding items and preserving their country."""
    return sum_collisions(
        identifier_rules(spark, folder).apply(item_usage(clean_traffic(spark, folder)))
    )


def remap_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the identifiers that remapping changed, merged and found in the map file, per site and month."""
    rules = identifier_rules(spark, folder)
    return count_remapping(rules.apply(item_usage(clean_traffic(spark, folder))), rules)


def map_file_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List identifiers that have usage but are missing from the site's map file, for its maintainer to add."""
    return find_missing_map_entries(
        usage_by_item(spark, folder), identifier_rules(spark, folder)
    )


def identifier_chain_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each map entry's rename chain to its final identifier and flag cycles."""
    return resolve_renames(parse_map_entries(Tables(spark, folder).read("map_lines")))


def identifier_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all identifiers in the map files and dumps by the item they refer to."""
    tables = Tables(spark, folder)
    return alias_groups(
        parse_map_entries(tables.read("map_lines")),
        parse_dump_records(tables.read("dump_lines")),
    )


def dump_to_mapping_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the harvester's SQL dump files to an identifier-to-record mapping CSV."""
    dumps_path = Tables(spark, folder).as_text_files("dump_lines")
    return convert_dumps(
        spark, [dumps_path], f"{create_scratch_folder(spark, 'mapping')}/csv"
    )


def usage_by_dump_record(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute the yearly usage of harvested items to the repository records listed in the dumps."""
    return aggregate_usage_by_record(
        usage_by_item(spark, folder),
        parse_dump_records(Tables(spark, folder).read("dump_lines")),
    )
