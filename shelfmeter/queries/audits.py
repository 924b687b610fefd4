"""Data quality checks for the logs, the archive and the filters."""

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.analytics import audits, suspicious
from shelfmeter.queries.inputs import clean_traffic
from shelfmeter.sources.tables import Tables


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored events removed by each filter, and those remaining, per site and month."""
    return audits.event_funnel(Tables(spark, folder).traffic())


def extract_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the logged events dropped by the extract or separated from their visit by a daily load, by reason."""
    return audits.extract_losses(Tables(spark, folder).logs())


def repeated_load_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate visit rows from repeated loads inflate each site's monthly counts."""
    return audits.duplicate_visit_inflation(clean_traffic(spark, folder))


def orphaned_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monthly usage lost to missing visit rows, which a reload could recover."""
    return audits.usage_without_visit(Tables(spark, folder).traffic())


def day_month_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find items in the logs whose daily counts would not sum to their monthly counts."""
    tables = Tables(spark, folder)
    return audits.reconcile_day_and_month_loads(tables.logs(), tables.sites())


def load_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find each site's date ranges with no stored events, as candidates for a backfill."""
    tables = Tables(spark, folder)
    return audits.find_load_gaps(
        tables.read("stored_events"), tables.read("stored_visits")
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each site's event arrival delay in days, to help decide how long to wait before closing a month."""
    return audits.arrival_delays(Tables(spark, folder).read("log_events"))


def visit_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged visits whose summary row, which the robot rule relies on, is inconsistent with their events."""
    tables = Tables(spark, folder)
    return audits.find_visit_inconsistencies(
        tables.read("log_visits"), tables.read("log_events")
    )


def asset_suffix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which downloaded file types the asset filter removes and which it retains."""
    return audits.download_suffixes(Tables(spark, folder).read("stored_events"))


def robot_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's totals under 27 variants of the robot rule to measure threshold sensitivity."""
    return suspicious.sweep_robot_thresholds(Tables(spark, folder).traffic())


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a site's traffic spiked or dropped sharply compared with the previous four weeks."""
    return suspicious.detect_volume_anomalies(
        Tables(spark, folder).read("stored_events")
    )


def inflated_download_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find items where most of a year's downloads come from a single visitor not flagged by the robot rule."""
    return suspicious.detect_inflated_items(clean_traffic(spark, folder))
