"""Queries for loading the logs into an archive and for archive maintenance."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.frames import value_range
from shelfmeter.operators.grid import build_task_grid
from shelfmeter.periods import DAY, MONTH, Grain
from shelfmeter.plans.batch import plan_batch_tasks, extract_batch
from shelfmeter.plans.diagnostics import period_contents
from shelfmeter.plans.extract import extract, extract_period, preview_months
from shelfmeter.plans.incremental import load_new_events
from shelfmeter.plans.maintenance import compact_archive
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.tables import Tables
from shelfmeter.workspace import checkpoint, create_scratch_folder


def _create_temp_archive(spark: SparkSession, layout: Grain = DAY) -> Archive:
    return Archive.under(spark, create_scratch_folder(spark, "archive"), layout)


def _load_and_read_rows(spark: SparkSession, folder: str, grain: Grain) -> DataFrame:
    archive = _create_temp_archive(spark)
    extract(Tables(spark, folder).logs(), archive, grain)
    return archive.rows().select(
        "dataset",
        *DAY,
        "row_id",
        "idvisit",
        "action_type",
        "action_url",
        "action_url_prefix",
    )


def extract_month_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logs for every site and month and return the archived rows."""
    return _load_and_read_rows(spark, folder, MONTH)


def extract_day_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the logs for every site and day and return the archived rows."""
    return _load_and_read_rows(spark, folder, DAY)


def extract_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows and chunks that monthly loads would write for each registered site, without writing any."""
    tables = Tables(spark, folder)
    return preview_months(tables.logs(), tables.sites())


def month_load_over_day_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run all daily loads, reload the earliest month with a monthly load, and summarize the archive's partitions."""
    logs = Tables(spark, folder).logs()
    archive = _create_temp_archive(spark)
    extract(logs, archive, DAY)
    if min_event_time := logs.events.agg(F.min("server_time")).first()[0]:
        extract_period(
            logs,
            archive,
            sites=None,
            year=min_event_time.year,
            month=min_event_time.month,
        )
    by_partition = archive.rows().groupBy("dataset", *DAY)
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.min("row_id").alias("min_id"),
        F.max("row_id").alias("max_id"),
    )


def extract_reload_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lower half of the event id range, then report the next incremental load's outcome per site-day."""
    logs = Tables(spark, folder).logs()
    events_table = _create_temp_archive(spark).events
    initial_events = logs.events.filter(
        F.col("idlink_va") <= sum(value_range(logs.events, "idlink_va")) // 2
    )
    load_new_events(
        replace(logs, events=initial_events), events_table, open_from=date.min
    )
    counts_before = checkpoint(
        events_table.read().groupBy(*DAY).agg(F.count("*").alias("rows_before"))
    )
    load_new_events(logs, events_table, open_from=date.min)
    counts_after = (
        events_table.read().groupBy(*DAY).agg(F.count("*").alias("rows_after"))
    )

    daily_counts = counts_before.join(counts_after, list(DAY), "right").fillna(
        {"rows_before": 0}
    )
    outcome = F.when(F.col("rows_before") == 0, "new").when(
        F.col("rows_before") == F.col("rows_after"), "untouched"
    )
    return daily_counts.withColumn("outcome", outcome.otherwise("reloaded"))


def period_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each batch run's arguments into tasks per site and period."""
    tables = Tables(spark, folder)
    return plan_batch_tasks(tables.read("batch_runs"), tables.sites())


def batch_extract_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the data selected by the batch runs and report each task's status and row counts."""
    tables = Tables(spark, folder)
    return extract_batch(
        tables.logs(),
        _create_temp_archive(spark),
        tables.read("batch_runs"),
        tables.sites(),
    )


def period_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data in each batch run period, using a copy of the archive partitioned by site and day."""
    tables = Tables(spark, folder)
    periods = build_task_grid(tables.read("batch_runs"), tables.sites())
    return period_contents(tables.partitioned_archive(DAY), tables.sites(), periods)


def stored_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and compact the archive into site and month partitions, then compare monthly row counts."""
    source = Tables(spark, folder).archive()
    compacted = _create_temp_archive(spark, MONTH)
    key_columns = ["dataset", *MONTH]
    compact_archive(source, compacted)
    total_actions = F.sum(
        F.when(F.col("dataset") == "visits", F.zeroifnull("visit_total_actions"))
    )
    counts_before = (
        source.rows().groupBy(*key_columns).agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        compacted.rows()
        .groupBy(*key_columns)
        .agg(F.count("*").alias("rows_after"), total_actions.alias("kept_actions"))
    )
    return counts_before.join(counts_after, key_columns, "full")
