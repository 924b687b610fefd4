"""Audience reports: usage by country and traffic source, rollups, and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.frames import (
    broadcast_if_small,
    group_by_hashed_keys,
    sum_columns,
    union_all,
)
from shelfmeter.functions.text import is_non_empty
from shelfmeter.functions.times import date_of
from shelfmeter.operators.usage import (
    UNKNOWN_COUNTRY,
    item_usage,
    observed_item_country,
    weighted_facts,
)
from shelfmeter.periods import MONTH, YEAR
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import snapshot


def usage_by_country_pair(
    traffic: Traffic, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate yearly usage in cleaned traffic by item country and visitor country, both uppercased."""
    usage = item_usage(traffic, settings, by=["visitor_country"])
    usage = usage.withColumn(
        "sighting", F.max("sighting").over(Window.partitionBy(*MONTH, "identifier"))
    )
    visitor_country = F.when(
        is_non_empty("visitor_country"), F.upper("visitor_country")
    ).otherwise(UNKNOWN_COUNTRY)
    pair_totals = usage.groupBy(
        "year",
        F.upper(observed_item_country()).alias("item_country"),
        visitor_country.alias("visitor_country"),
    ).agg(*sum_columns(settings.metric_names))

    origin = F.col("item_country")
    destination = F.col("visitor_country")
    return pair_totals.withColumns(
        {
            "download_share": F.try_divide(
                "downloads", F.sum("downloads").over(Window.partitionBy("year", origin))
            ),
            "domestic": F.when(
                (origin != UNKNOWN_COUNTRY) & (destination != UNKNOWN_COUNTRY),
                origin == destination,
            ),
        }
    )


def quarterly_usage_by_country(
    documents: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute usage and the most downloaded item per site, quarter and visitor country from published documents."""
    keys = [*YEAR, "quarter", "visitor_country"]
    metrics = sum_columns(settings.metric_names)
    country_stats = documents.select(
        *YEAR,
        F.quarter("date").alias("quarter"),
        "identifier",
        F.inline(settings.labels.stats_by_country),
    ).withColumnRenamed(settings.labels.country, "visitor_country")
    sort_key = F.when(
        F.col("downloads") > 0, F.struct(-F.col("downloads"), "identifier")
    )
    item_totals = country_stats.groupBy(*keys, "identifier").agg(*metrics)
    return item_totals.groupBy(*keys).agg(
        F.count("*").alias("items"),
        *metrics,
        F.min_by("identifier", sort_key).alias("top_identifier"),
    )


def usage_by_source(
    traffic: Traffic, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute yearly visits, usage and `conversion_rate` in cleaned traffic by referrer type and device type."""
    source_cols = ["referer_type", "config_device_type"]
    by_source = weighted_facts(traffic, settings, visit_columns=source_cols).groupBy(
        *YEAR, *source_cols
    )
    totals = by_source.agg(
        F.count_distinct("idvisit").alias("visits"), *sum_columns(settings.metric_names)
    )
    return totals.withColumn("conversion_rate", F.try_divide("conversions", "views"))


def rollup_usage(traffic: Traffic, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Roll up usage in cleaned traffic by every `scope` and `span`, with exact distinct `visits` and `items`.

    The groups a visit or item contributes to depend only on the set of site-month cells it appears in. Visits and
    items are therefore pre-aggregated by cell set, and only the distinct sets are exploded into the nine groupings.
    """
    metrics = settings.metric_names
    cell = F.struct("level", *MONTH)
    site_levels = broadcast_if_small(
        traffic.sites.select("idsite", F.col("type").alias("level"))
    )
    facts = weighted_facts(traffic, settings).join(site_levels, "idsite")
    facts = snapshot(facts.select("level", *MONTH, "idvisit", "identifier", *metrics))

    def count_by_cell_set(id_col: str, count_col: str) -> DataFrame:
        id_cells = facts.select(id_col, "level", *MONTH).distinct()
        cell_sets = group_by_hashed_keys(
            id_cells, [id_col], F.sort_array(F.collect_list(cell)).alias("cells")
        )
        return cell_sets.groupBy("cells").agg(F.count("*").alias(count_col))

    usage = (
        facts.groupBy("level", *MONTH)
        .agg(*sum_columns(metrics))
        .select(F.array(cell).alias("cells"), *metrics)
    )
    scope, span = F.col("scope"), F.col("span")
    is_key = {
        "level": scope != "network",
        "idsite": scope == "site",
        "year": span != "all",
        "month": span == "month",
    }
    group_keys = F.transform(
        "cells",
        lambda x: F.struct(*(F.when(is_key[dim], x[dim]).alias(dim) for dim in is_key)),
    )
    return (
        union_all(
            [
                count_by_cell_set("idvisit", "visits"),
                count_by_cell_set("identifier", "items"),
                usage,
            ]
        )
        .withColumn("scope", F.explode(F.lit(["network", "level", "site"])))
        .withColumn("span", F.explode(F.lit(["all", "year", "month"])))
        .select("*", F.inline(F.array_distinct(group_keys)))
        .groupBy("scope", "span", *is_key)
        .agg(*sum_columns(["visits", "items", *metrics]))
    )


def cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute active visitors and retention by `months_later` for each site's monthly cohorts of new visitors."""
    month = F.trunc(date_of("visit_first_action_time"), "month").alias("active_month")
    active = visits.select("idsite", "idvisitor", month).distinct()
    members = active.withColumn(
        "cohort_month",
        F.min("active_month").over(Window.partitionBy("idsite", "idvisitor")),
    )
    month_offset = (
        F.months_between("active_month", "cohort_month")
        .cast("int")
        .alias("months_later")
    )
    cohorts = members.groupBy("idsite", "cohort_month", month_offset).agg(
        F.count("*").alias("visitors")
    )
    # Every member is active in the cohort's first month, so the maximum visitor count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size",
        F.max("visitors").over(Window.partitionBy("idsite", "cohort_month")),
    )
    return with_size.withColumn("retention", F.col("visitors") / F.col("cohort_size"))
