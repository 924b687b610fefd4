"""Queries for the pipeline stages from stored traffic to usage counts per item."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.functions.times import partition_date
from shelfmeter.operators.cleaning import clean, drop_assets, drop_robots
from shelfmeter.operators.extract import extract_events
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.operators.usage import (
    item_countries,
    matched_events,
    usage_counts,
    visit_item_facts,
)
from shelfmeter.periods import DAY, MONTH, YEAR
from shelfmeter.plans.diagnostics import event_volume, item_statistics, volume_table
from shelfmeter.queries.inputs import clean_traffic
from shelfmeter.settings import DEFAULT_SETTINGS, SettingsFile
from shelfmeter.sources.tables import Tables
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import create_scratch_folder


def visit_robot_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored visit row with its duration, average time per action and rule-based `is_human` flag."""
    flagged_visits = with_human_flag(Tables(spark, folder).read("stored_visits"))
    return flagged_visits.select(
        *DAY,
        "idvisit",
        "visit_total_actions",
        "total_time",
        "avg_action_time",
        "is_human"
    )


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored events eligible for counting: non-asset events from human visits to registered sites."""
    events = matched_events(clean_traffic(spark, folder))
    return events.select(
        *MONTH,
        "idlink_va",
        "idvisit",
        "server_time",
        "action_type",
        "identifier",
        "item_country"
    )


def visit_item_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return metric flags per human visit and item. All published counts are sums of these rows."""
    return visit_item_facts(clean_traffic(spark, folder))


def usage_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Count human visits with views, outlinks, downloads and conversions per site, month and raw identifier."""
    return usage_counts(clean_traffic(spark, folder))


def usage_by_item_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return `usage_by_item` broken down by visitor country."""
    return usage_counts(clean_traffic(spark, folder), by=["visitor_country"])


def item_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's country per site and month, with the number of distinct countries in its events."""
    return item_countries(clean_traffic(spark, folder))


def usage_custom_settings(spark: SparkSession, folder: str) -> DataFrame:
    """`usage_by_item` under `strict_settings.ini`: harsher filters, a further metric and another label."""
    with resources.as_file(
        resources.files(__package__) / "strict_settings.ini"
    ) as path:
        settings = SettingsFile(path).settings()
    traffic = clean(
        Tables(spark, folder).traffic(), settings, filters=[drop_assets, drop_robots]
    )
    return settings.labels.apply(usage_counts(traffic, settings))


def usage_daily_by_event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily usage directly from the logs. A visit that spans midnight counts on each day it was active."""
    tables = Tables(spark, folder)
    logs = tables.logs()
    usage = usage_counts(
        clean(Traffic(logs.visits, extract_events(logs), tables.sites())), grain=DAY
    )
    return usage.select(
        "idsite",
        partition_date().alias("event_date"),
        "identifier",
        *DEFAULT_SETTINGS.metric_names
    )


def item_report(
    spark: SparkSession, folder: str, identifier: str = "oai:acervo07.example:7007/42"
) -> DataFrame:
    """Return one raw identifier's counts by year, month and day, for auditing a reported metric."""
    tables = Tables(spark, folder)
    return item_statistics(
        tables.archive(), tables.sites(), identifier, grains=[YEAR, MONTH, DAY]
    )


def volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return unfiltered counts of stored events per site and month, partitioned by site and year."""
    tables = Tables(spark, folder)
    output_table = volume_table(spark, create_scratch_folder(spark, "volume"))
    event_volume(tables.archive(), tables.sites(), save_to=output_table)
    return output_table.read()
