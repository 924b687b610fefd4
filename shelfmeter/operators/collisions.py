"""Detect and merge raw identifiers that collide after remapping.

All functions operate on the output of `item_usage` after `IdentifierRules.apply`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import group_by_hashed_keys
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.operators.skew import salted_join
from shelfmeter.operators.usage import item_usage_aggregates, observed_item_country
from shelfmeter.periods import MONTH, Grain
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.workspace import snapshot


def collision_precedence() -> Column:
    """Return the sort key for resolving collisions; the identifier with the highest key is kept.

    Renamed identifiers take precedence over unchanged ones. Ties go to the one with the latest `first_visit`.
    """
    is_renamed = F.col("identifier") != F.col("new_identifier")
    return F.struct(is_renamed.alias("renamed"), "first_visit", "identifier")


def list_collisions(
    remapped: DataFrame, settings: Settings = DEFAULT_SETTINGS, grain: Grain = MONTH
) -> DataFrame:
    """List the raw identifiers that share a new identifier, each with its `group_size` and a `wins` flag."""
    group_keys = [*grain, "new_identifier"]
    identifiers = snapshot(
        remapped.select(
            *group_keys, "identifier", "first_visit", *settings.metric_names
        )
    )
    groups = group_by_hashed_keys(
        identifiers,
        group_keys,
        F.count("*").alias("group_size"),
        F.max(collision_precedence()).alias("winner"),
    )
    is_winner = (F.col("identifier") == F.col("winner.identifier")).alias("wins")
    return salted_join(
        identifiers, groups.filter(F.col("group_size") > 1), group_keys
    ).select(
        *grain,
        "identifier",
        "new_identifier",
        "group_size",
        "first_visit",
        is_winner,
        *settings.metric_names
    )


def sum_collisions(
    remapped: DataFrame, settings: Settings = DEFAULT_SETTINGS, grain: Grain = MONTH
) -> DataFrame:
    """Aggregate by period and new `identifier`: summed metrics, latest country and a `raw_identifiers` count."""
    group_keys = [*grain, "identifier"]
    renamed = remapped.withColumn("identifier", F.col("new_identifier"))
    merged = group_by_hashed_keys(
        renamed,
        group_keys,
        F.count("*").alias("raw_identifiers"),
        *item_usage_aggregates(settings)
    )
    return merged.select(
        *group_keys,
        "raw_identifiers",
        observed_item_country().alias("country"),
        *settings.metric_names
    )


def count_remapping(
    remapped: DataFrame, rules: IdentifierRules, grain: Grain = MONTH
) -> DataFrame:
    """Count identifiers per period before and after remapping, plus map size and hits for sites with a map."""
    counts = remapped.groupBy(*grain).agg(
        F.count("*").alias("identifiers_before"),
        F.count_distinct("new_identifier").alias("identifiers_after"),
        F.count_if(F.col("identifier") != F.col("new_identifier")).alias("changed"),
        F.count_if(F.col("method") == "file").alias("hits"),
    )
    map_hits = F.when(F.col("map_size").isNotNull(), F.col("hits"))
    return (
        counts.join(rules.map_sizes(), "idsite", "left")
        .withColumn("map_hits", map_hits)
        .drop("hits")
    )
