"""Build one nested usage document per site, period and item."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfmeter.frames import broadcast_if_small, group_by_hashed_keys, is_small
from shelfmeter.functions.hashing import xxh64_hex
from shelfmeter.functions.times import partition_date
from shelfmeter.operators.cleaning import DEFAULT_FILTERS, Filter, clean
from shelfmeter.operators.collisions import collision_precedence
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.operators.skew import (
    ROWS_PER_TASK,
    is_sampled,
    has_oversized_key,
    repartition_by_keys,
    estimate_num_partitions,
)
from shelfmeter.operators.usage import (
    item_usage_aggregates,
    item_usage,
    repartition_by_visit,
    observed_item_country,
)
from shelfmeter.periods import DAY, MONTH, Grain
from shelfmeter.schemas import BIGINT, DATE, TEXT, schema
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.traffic import Traffic

DOCUMENT_KEY = ["id", "idsite", "year", "month", "day", "identifier"]


@dataclass(frozen=True)
class DocumentOptions:
    """Options for building documents. The defaults reproduce the historically published metrics.

    sum_collisions: sum the counts of raw identifiers that map to the same new identifier, instead of keeping one.
    carry_country: derive an item's country from all its raw identifiers. Otherwise only a raw identifier
        equal to the new one is used, so most renamed items have an unknown country.
    level: override for the `level` of every document, which defaults to its site's type.
    filters: filters applied to the traffic before aggregation.
    """

    sum_collisions: bool = False
    carry_country: bool = False
    level: str | None = None
    filters: Sequence[Filter] = DEFAULT_FILTERS


def document_schema(settings: Settings = DEFAULT_SETTINGS) -> StructType:
    """Return the document schema. The top-level country is the item's; the nested countries are the visitors'."""
    stats_schema = schema(
        **{settings.labels.country: TEXT},
        **dict.fromkeys(settings.metric_names, BIGINT),
    )
    base_schema = schema(
        id=TEXT,
        identifier=TEXT,
        idsite=BIGINT,
        date=DATE,
        year=BIGINT,
        month=BIGINT,
        day=BIGINT,
        level=TEXT,
    )
    return schema(
        base_schema,
        stats_schema,
        **{settings.labels.stats_by_country: ArrayType(stats_schema)},
    )


def build_documents(
    traffic: Traffic,
    rules: IdentifierRules,
    settings: Settings = DEFAULT_SETTINGS,
    grain: Grain = MONTH,
    options: DocumentOptions = DocumentOptions(),
) -> DataFrame:
    """Clean, aggregate, remap and nest `traffic`. Sites without a valid identifier rule get no documents."""
    if grain not in (MONTH, DAY):
        raise ValueError("documents cover a month or a day")
    cleaned = clean(
        replace(traffic, sites=rules.usable_sites), settings, options.filters
    )
    shuffle_plan = _plan_shuffles(cleaned, rules, grain)
    if shuffle_plan.by_visit:
        cleaned = repartition_by_visit(cleaned, grain, shuffle_plan.tasks)
    by_country = item_usage(cleaned, settings, grain, by=["visitor_country"])
    if options.sum_collisions:
        items = _resolve_collisions_by_sum(
            by_country, rules, settings, grain, options.carry_country
        )
    else:
        items = _resolve_collisions_by_precedence(
            by_country, rules, settings, grain, options.carry_country, shuffle_plan
        )

    level = F.col("type") if options.level is None else F.lit(options.level)
    items = items.join(
        broadcast_if_small(rules.usable_sites.select("idsite", level.alias("level"))),
        "idsite",
    )
    if grain == MONTH:
        items = items.withColumn("day", F.lit(1))
    fields = {
        "id": xxh64_hex(
            F.concat_ws("-", "idsite", "identifier", "year", "month", "day")
        ),
        "date": partition_date(),
        settings.labels.country: observed_item_country(),
        settings.labels.stats_by_country: F.col("countries"),
    }
    return items.withColumns(fields).select(
        *(F.col(field.name).cast(field.dataType) for field in document_schema(settings))
    )


@dataclass(frozen=True)
class _ShufflePlan:
    """Whether the per-visit and per-new-identifier steps each share one shuffle, and its partition count (`tasks`).

    If a key has too many rows for one task, each step shuffles separately to benefit from partial aggregation.
    """

    by_visit: bool = True
    by_identifier: bool = True
    tasks: int | None = None


def _plan_shuffles(
    traffic: Traffic, rules: IdentifierRules, grain: Grain
) -> _ShufflePlan:
    """Choose a shuffle plan by sampling for hot keys. This only affects partitioning, never the result."""
    events = (
        traffic.events
        if traffic.unfiltered_events is None
        else traffic.unfiltered_events
    )
    if is_small(events, ROWS_PER_TASK):
        return _ShufflePlan()
    items = rules.apply(
        events.filter(is_sampled("identifier")).select(*grain, "identifier").distinct()
    )
    return _ShufflePlan(
        by_visit=not has_oversized_key(
            events.filter(is_sampled("idlink_va")), traffic.visit_key(grain)
        ),
        by_identifier=not has_oversized_key(items, [*grain, "new_identifier"]),
        tasks=estimate_num_partitions(events),
    )


def _nest_countries(
    by_country: DataFrame, settings: Settings, keys: Sequence[str]
) -> DataFrame:
    entries = F.sort_array(
        F.collect_list(F.struct("visitor_country", *settings.metric_names))
    )
    return group_by_hashed_keys(
        by_country,
        [*keys, "identifier"],
        *item_usage_aggregates(settings),
        entries.alias("countries"),
    )


def _resolve_collisions_by_precedence(
    by_country: DataFrame,
    rules: IdentifierRules,
    settings: Settings,
    grain: Grain,
    carry_country: bool,
    shuffle_plan: _ShufflePlan,
) -> DataFrame:
    """For each new identifier, keep the counts of the raw identifier with the highest `collision_precedence`.

    An item's counts are keyed by its new identifier, but its country by its raw identifier. Emitting a row
    for each key into a single aggregation avoids a self-join.
    """
    target_id = F.col("recipient")
    target_ids = F.explode(F.array_distinct(F.array("new_identifier", "identifier")))
    has_counts = target_id == F.col("new_identifier")
    candidates = rules.apply(by_country).withColumn("recipient", target_ids)
    # Null out values the target does not need or can derive from its own identifier. Cast the period columns to
    # their final type here, since a cast after the shuffle would stop later joins from reusing the partitioning.
    candidates = candidates.select(
        *(F.col(name).cast(BIGINT).alias(name) for name in grain),
        target_id,
        F.nullif("identifier", target_id).alias("identifier"),
        has_counts.alias("has_counts"),
        "sighting",
        *(
            F.when(has_counts, F.col(name)).alias(name)
            for name in ("visitor_country", *settings.metric_names, "first_visit")
        ),
    )
    if shuffle_plan.by_identifier:
        candidates = repartition_by_keys(
            candidates, [*grain, "recipient"], shuffle_plan.tasks
        )
    candidates = _nest_countries(
        candidates, settings, [*grain, "recipient", "has_counts"]
    ).withColumns(
        {
            "identifier": F.coalesce("identifier", target_id),
            "new_identifier": F.when(F.col("has_counts"), target_id),
        }
    )
    is_country_source = (
        has_counts if carry_country else F.col("recipient") == F.col("identifier")
    )
    counts = F.struct(*settings.metric_names, "countries")
    resolved = group_by_hashed_keys(
        candidates,
        [*grain, "recipient"],
        F.max_by(counts, F.when(has_counts, collision_precedence())).alias("counts"),
        F.max(F.when(is_country_source, F.col("sighting"))).alias("sighting"),
    )
    identifier = F.col("recipient").alias("identifier")
    return resolved.filter(F.col("counts").isNotNull()).select(
        *grain, identifier, "sighting", "counts.*"
    )


def _resolve_collisions_by_sum(
    by_country: DataFrame,
    rules: IdentifierRules,
    settings: Settings,
    grain: Grain,
    carry_country: bool,
) -> DataFrame:
    """For each new identifier, sum the counts of all raw identifiers that map to it."""
    remapped = rules.apply(by_country).withColumn("identifier", F.col("new_identifier"))
    merged = remapped.groupBy(*grain, "identifier", "visitor_country").agg(
        *item_usage_aggregates(settings)
    )
    items = _nest_countries(merged, settings, grain)
    if carry_country:
        return items
    raw_countries = by_country.groupBy(*grain, "identifier").agg(
        F.max("sighting").alias("sighting")
    )
    return items.drop("sighting").join(raw_countries, [*grain, "identifier"], "left")


def diff_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed document's key, both versions, and the `operation` that turns `old` into `new`."""

    def nest_with_key(documents: DataFrame, name: str) -> DataFrame:
        return documents.select(*DOCUMENT_KEY, F.struct(*new.columns).alias(name))

    joined = nest_with_key(old, "old").join(
        nest_with_key(new, "new"), DOCUMENT_KEY, "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "operation", _diff_operation()
    )


def changed_documents(diff: DataFrame) -> DataFrame:
    """Flatten `diff_documents` output into documents with their `operation`. Deletes use the old version."""
    return diff.select(F.coalesce("new", "old").alias("document"), "operation").select(
        "document.*", "operation"
    )


def _diff_operation() -> Column:
    return (
        F.when(F.col("old").isNull(), "add")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
