"""Building, indexing and exporting usage documents."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.analytics.audience import quarterly_usage_by_country
from shelfmeter.frames import sum_columns, union_all, value_range
from shelfmeter.functions.times import partition_date
from shelfmeter.operators.cleaning import DEFAULT_FILTERS, drop_repeated_visits
from shelfmeter.operators.documents import DocumentOptions, build_documents
from shelfmeter.periods import DAY, MONTH, Grain
from shelfmeter.plans.batch import plan_document_tasks, publish_batch, open_task_ledger
from shelfmeter.plans.documents import Publisher
from shelfmeter.plans.incremental import refresh_months
from shelfmeter.plans.purge import purge_robots
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.settings import DEFAULT_SETTINGS
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.index import (
    DocumentIndex,
    read_json_documents,
    write_json_documents,
)
from shelfmeter.sources.search import export_bulk_requests, read_bulk_requests
from shelfmeter.sources.tables import Tables
from shelfmeter.workspace import checkpoint, create_scratch_folder, snapshot


def _create_publisher(spark: SparkSession, folder: str) -> Publisher:
    return Publisher(Tables(spark, folder).archive(), identifier_rules(spark, folder))


def _create_temp_index(spark: SparkSession, grain: Grain = MONTH) -> DocumentIndex:
    return DocumentIndex(spark, create_scratch_folder(spark, "index"), grain=grain)


def _publish_and_read(
    spark: SparkSession, publisher: Publisher, grain: Grain
) -> DataFrame:
    index = _create_temp_index(spark, grain)
    publisher.publish(index, grain)
    return index.read()


def usage_documents_month(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: publish one nested document per site, month and item, then read the index back."""
    return _publish_and_read(spark, _create_publisher(spark, folder), MONTH)


def usage_documents_day(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one document per site, day and item. Events only join to visits in the same day partition."""
    return _publish_and_read(spark, _create_publisher(spark, folder), DAY)


def usage_documents_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly documents with their known data quality issues corrected.

    Visits are deduplicated, counts of colliding identifiers are summed, and remapped items keep their country.
    """
    filters = (drop_repeated_visits, *DEFAULT_FILTERS)
    options = DocumentOptions(sum_collisions=True, carry_country=True, filters=filters)
    return _publish_and_read(
        spark, replace(_create_publisher(spark, folder), options=options), MONTH
    )


def logs_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tracker logs into a new archive and publish monthly documents from it in a single run."""
    archive = Archive.under(spark, create_scratch_folder(spark, "archive"))
    index = _create_temp_index(spark)
    Publisher(archive, identifier_rules(spark, folder)).publish_logs(
        Tables(spark, folder).logs(), index
    )
    return index.read()


def documents_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build `logs_to_documents` in two incremental runs: up to the midpoint of the event ids, then to the end.

    The second run reprocesses only the months that changed. `operation` is the change it applied to a
    document, or null if there was none.
    """
    logs = Tables(spark, folder).logs()
    index = _create_temp_index(spark)
    archive = Archive.under(spark, create_scratch_folder(spark, "archive"), MONTH)
    publisher = Publisher(archive, identifier_rules(spark, folder))
    initial_events = logs.events.filter(
        F.col("idlink_va") <= sum(value_range(logs.events, "idlink_va")) // 2
    )
    refresh_months(
        replace(logs, events=initial_events), publisher, index, open_from=date.min
    )
    operations = refresh_months(logs, publisher, index, open_from=date.min).select(
        "idsite", "id", "operation"
    )
    published = index.read()
    return published.join(operations, ["idsite", "id"], "left").select(
        *published.columns, "operation"
    )


def year_load(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Publish all twelve months of a year for every registered site and return the status of each site-month."""
    return _create_publisher(spark, folder).publish_year(
        _create_temp_index(spark), sites=None, year=year
    )


def batch_documents_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a document batch halfway through its tasks, resume it, and return the task ledger."""
    tables = Tables(spark, folder)
    publisher = _create_publisher(spark, folder)
    tasks = checkpoint(plan_document_tasks(tables.read("batch_runs"), tables.sites()))
    monthly_index = _create_temp_index(spark, MONTH)
    daily_index = _create_temp_index(spark, DAY)
    ledger = open_task_ledger(spark, create_scratch_folder(spark, "ledger"))
    publish_batch(
        publisher,
        tasks,
        monthly_index,
        daily_index,
        ledger,
        stop_after=tasks.count() // 2,
    )
    publish_batch(publisher, tasks, monthly_index, daily_index, ledger)
    return ledger.read()


def documents_upsert(
    spark: SparkSession, folder: str, first_run: date = date(2024, 10, 16)
) -> DataFrame:
    """Return the index after an upsert on the date `first_run` and a later one that reprocesses that month.

    `outcome` indicates whether the later run 'kept', 'replaced' or 'inserted' each document.
    """
    traffic = Tables(spark, folder).traffic()
    rules = identifier_rules(spark, folder)
    index = _create_temp_index(spark)

    def run_upsert(flag_column: str, predicate: Column) -> DataFrame:
        documents = snapshot(
            build_documents(traffic.narrowed(lambda df: df.filter(predicate)), rules)
        )
        index.upsert(documents)
        return documents.select("idsite", "id", F.lit(True).alias(flag_column))

    first_keys = run_upsert("first", partition_date() < first_run)
    second_keys = run_upsert("second", partition_date() >= first_run.replace(day=1))
    outcome = (
        F.when(F.col("second").isNull(), "kept")
        .when(F.col("first"), "replaced")
        .otherwise("inserted")
    )
    outcomes = first_keys.join(second_keys, ["idsite", "id"], "full").withColumn(
        "outcome", outcome
    )
    published = index.read()
    return published.join(outcomes, ["idsite", "id"]).select(
        *published.columns, "outcome"
    )


def documents_remap_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync an index that was built without the map files."""
    publisher = _create_publisher(spark, folder)
    index = _create_temp_index(spark)
    replace(publisher, rules=publisher.rules.without_map_files()).publish(index)
    totals = [
        F.col(version)[metric].alias(f"{version}_{metric}")
        for metric in ("views", "downloads")
        for version in ("old", "new")
    ]
    return publisher.synchronize(index).select(
        "id", *MONTH, "identifier", "operation", *totals
    )


def robot_visitor_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge labelled robots from a copy of the archive and summarize row and document changes per site and month."""
    tables = Tables(spark, folder)
    index = _create_temp_index(spark)
    quarantine_path = create_scratch_folder(spark, "quarantine")
    publisher = Publisher(
        tables.partitioned_archive(MONTH), identifier_rules(spark, folder)
    )
    publisher.publish(index)
    changes = purge_robots(
        publisher, index, tables.read("visit_labels"), quarantine_path
    )

    def count_by_value(df: DataFrame, column: str, **values_by_alias: str) -> DataFrame:
        counts = (
            F.count_if(F.col(column) == value).alias(alias)
            for alias, value in values_by_alias.items()
        )
        return df.groupBy(*MONTH).agg(*counts)

    metrics = union_all(
        [
            count_by_value(
                Archive.under(spark, quarantine_path).rows(),
                "dataset",
                visits_removed="visits",
                events_removed="events",
            ),
            count_by_value(
                publisher.archive.rows(),
                "dataset",
                visits_kept="visits",
                events_kept="events",
            ),
            count_by_value(
                changes,
                "operation",
                documents_deleted="delete",
                documents_updated="update",
            ),
            index.read().select(
                *MONTH, F.lit(1).alias("documents"), *DEFAULT_SETTINGS.metric_names
            ),
        ]
    )
    archive_columns = ["visits_removed", "visits_kept", "events_removed", "events_kept"]
    index_columns = [
        "documents_deleted",
        "documents_updated",
        "documents",
        *DEFAULT_SETTINGS.metric_names,
    ]
    by_month = metrics.groupBy(
        "idsite",
        *(F.col(column).cast("int").alias(column) for column in ("year", "month")),
    )
    return by_month.agg(*sum_columns(archive_columns + index_columns)).fillna(0)


def documents_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the monthly documents as bulk requests for a search cluster and aggregate the output per site."""
    export_path = create_scratch_folder(spark, "bulk")
    export_bulk_requests(_create_publisher(spark, folder).documents(), export_path)
    by_site = read_bulk_requests(spark, export_path).groupBy("idsite", "index_name")
    return by_site.agg(
        F.count("*").alias("documents"),
        F.count_distinct("request_no").alias("bulk_requests"),
        F.sum(F.size("stats_by_country")).alias("country_entries"),
        *sum_columns(DEFAULT_SETTINGS.metric_names),
    )


def documents_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report quarterly usage and the top item per visitor country from a JSON export of the documents."""
    path = f"{create_scratch_folder(spark, 'documents')}/json"
    write_json_documents(_create_publisher(spark, folder).documents(), path)
    return quarterly_usage_by_country(read_json_documents(spark, path))
