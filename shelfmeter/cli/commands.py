"""CLI command handlers. If a handler returns a DataFrame, the CLI shows or saves it."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.frames import local_frame
from shelfmeter.operators.cleaning import FILTERS
from shelfmeter.operators.documents import DocumentOptions
from shelfmeter.operators.grid import find_invalid_runs
from shelfmeter.operators.requests import batch_requests
from shelfmeter.periods import DAY, MONTH, Selection
from shelfmeter.plans import (
    batch,
    diagnostics,
    extract,
    imports,
    incremental,
    maintenance,
    purge,
)
from shelfmeter.plans.documents import Publisher
from shelfmeter.plans.streams import StreamJobs
from shelfmeter.queries.catalog import QUERIES
from shelfmeter.schemas import BATCH_RUNS, VISIT_LABELS
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.deployment import Deployment
from shelfmeter.sources.endpoint import http_endpoint
from shelfmeter.sources.search import export_bulk_requests, require_accepted
from shelfmeter.sources.tables import Tables
from shelfmeter.sources.text_files import read_lines
from shelfmeter.streaming.runner import start


def run_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a month or a day from the tracker into the archive."""
    deployment = Deployment(spark, args.settings)
    options = extract.ExtractOptions(
        args.dry_run, args.append, args.ignore_case, args.visits_by_events
    )
    period = args.sites, args.year, args.month, args.day
    return extract.extract_period(
        deployment.tracker,
        deployment.archive,
        *period,
        settings=deployment.settings,
        options=options,
    )


def run_extract_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally reload events for the days with new events since the last run."""
    deployment = Deployment(spark, args.settings)
    incremental.load_new_events(
        Tables(spark, deployment.path("LOGS")).logs(),
        deployment.archive.events,
        open_from=args.open_from,
    )


def run_documents(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Publish the usage documents of a month or a day."""
    deployment = Deployment(spark, args.settings)
    selection = _build_selection(args)
    publisher = _build_publisher(deployment, args)
    index = deployment.index(selection.grain)
    cluster = deployment.search_cluster(args.connections) if args.send else None
    if args.synchronize:
        changes = publisher.synchronize(index, selection.grain, selection, cluster)
        return changes.groupBy("idsite", "operation").count()
    publisher.publish(index, selection.grain, selection)
    return require_accepted(cluster.upsert(index.read(selection))) if cluster else None


def run_extract_and_publish(spark: SparkSession, args: Namespace) -> None:
    """Load a month or a day from the tracker, then publish its documents."""
    deployment = Deployment(spark, args.settings)
    selection = _build_selection(args)
    _build_publisher(deployment, args).publish_logs(
        deployment.tracker, deployment.index(selection.grain), selection
    )


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally reload and republish the months with new events since the last run."""
    deployment = Deployment(spark, args.settings)
    changes = incremental.refresh_months(
        Tables(spark, deployment.path("LOGS")).logs(),
        _build_publisher(deployment, args),
        deployment.index(MONTH),
        open_from=args.open_from,
        cluster=deployment.search_cluster(args.connections) if args.send else None,
    )
    return changes.groupBy("idsite", "operation").count()


def run_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the monthly documents of a whole year."""
    deployment = Deployment(spark, args.settings)
    return _build_publisher(deployment, args).publish_year(
        deployment.index(MONTH), args.sites, args.year
    )


def run_batch_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load ranges of sites, months and days."""
    deployment = Deployment(spark, args.settings)
    return batch.extract_batch(
        deployment.tracker,
        deployment.archive,
        _execute_batch(deployment, args),
        deployment.sites,
        deployment.settings,
    )


def run_batch_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish ranges of sites, months and days, resuming from the progress recorded in the ledger."""
    deployment = Deployment(spark, args.settings)
    runs = _execute_batch(deployment, args)
    if args.dry_run:
        return batch.plan_batch_tasks(runs, deployment.sites)
    tasks = batch.plan_document_tasks(runs, deployment.sites)
    ledger = batch.open_task_ledger(spark, args.ledger, deployment.settings)
    sites = [task.idsite for task in tasks.select("idsite").distinct().collect()]
    batch.publish_batch(
        _build_publisher(deployment, args, sites),
        tasks,
        deployment.index(MONTH),
        deployment.index(DAY),
        ledger,
    )
    return ledger.read()


def run_item(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show usage statistics for one item."""
    deployment = Deployment(spark, args.settings)
    options = {
        "rules": deployment.rules(args.sites) if args.remapped else None,
        "settings": deployment.settings,
    }
    return diagnostics.item_statistics(
        deployment.archive,
        deployment.sites,
        args.identifier,
        _build_selection(args),
        **options,
    )


def run_volume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show unfiltered monthly event counts, and save them unless a single day is selected."""
    deployment = Deployment(spark, args.settings)
    path = deployment.optional_path("VOLUME")
    output_table = (
        diagnostics.volume_table(spark, path) if path and args.day is None else None
    )
    return diagnostics.event_volume(
        deployment.archive, deployment.sites, _build_selection(args), output_table
    )


def run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check every site's registration and identifier rule."""
    deployment = Deployment(spark, args.settings)
    return diagnostics.validate_sites(
        deployment.archive.events.read(), deployment.rules()
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Write published documents as bulk requests for a search cluster."""
    deployment = Deployment(spark, args.settings)
    selection = _build_selection(args)
    export_bulk_requests(
        deployment.index(selection.grain).read(selection),
        args.target,
        deployment.settings,
    )


def run_send_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send published documents to the search cluster."""
    deployment = Deployment(spark, args.settings)
    selection = _build_selection(args)
    documents = deployment.index(selection.grain).read(selection)
    return require_accepted(
        deployment.search_cluster(args.connections).upsert(documents)
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that ingests files from the inbox directory."""
    jobs = StreamJobs(Deployment(spark, args.settings), args.inbox, args.target)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    start(
        spark, getattr(jobs, args.job)(), args.checkpoint, **trigger
    ).awaitTermination()


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate events and superseded visit rows from the archive."""
    archive = Deployment(spark, args.settings).archive
    maintenance.compact_archive(archive, archive, _build_selection(args))


def run_migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy an archive with mixed schemas and partition depths into a single schema and partition layout."""
    return maintenance.migrate_archive(
        Deployment(spark, args.settings).archive, Archive.under(spark, args.target)
    )


def run_take_over(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish monthly documents from an archive written by another tool, then migrate the archive."""
    deployment = Deployment(spark, args.settings)
    return maintenance.publish_and_migrate_archive(
        _build_publisher(deployment, args),
        deployment.index(MONTH),
        Archive.under(spark, args.target),
    )


def run_purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine visitors identified as robots by manual labels, and correct the monthly documents."""
    deployment = Deployment(spark, args.settings)
    labels = Dataset(spark, args.labels, VISIT_LABELS).read()
    cluster = deployment.search_cluster(args.connections) if args.send else None
    changes = purge.purge_robots(
        _build_publisher(deployment, args),
        deployment.index(MONTH),
        labels,
        args.quarantine,
        cluster,
    )
    return changes.groupBy("idsite", "operation").count()


def run_recover(spark: SparkSession, args: Namespace) -> None:
    """Complete the pending writes of a job that failed while committing its files."""
    Deployment(spark, args.settings).recover()


def run_pack_requests(spark: SparkSession, args: Namespace) -> None:
    """Pack files of tracking requests into bulk payloads."""
    imports.pack_requests(spark, args.paths, args.target, args.batch_size)


def run_send_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send files of tracking requests to the tracker."""
    batches = batch_requests(read_lines(spark, args.paths), args.batch_size)
    totals = imports.deliver_requests(
        batches, http_endpoint(args.url), args.receipts, args.connections
    )
    if not totals.filter("delivered < batches").isEmpty():
        raise ConnectionError(
            "some batches were not delivered; run again with the same receipts to send just those"
        )
    return totals


def run_convert_dumps(spark: SparkSession, args: Namespace) -> None:
    """Convert a harvester's SQL dumps into an identifier-to-record CSV."""
    imports.convert_dumps(spark, args.paths, args.target)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    return QUERIES[args.name](spark, args.tables)


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.sites, args.year, args.month, args.day)


def _build_publisher(
    deployment: Deployment, args: Namespace, sites: list[int] | None = None
) -> Publisher:
    rules = deployment.rules(sites or args.sites)
    if args.ignore_map_files:
        rules = rules.without_map_files()
    filters = [FILTERS[name] for name in args.filters]
    options = DocumentOptions(
        args.sum_collisions, args.carry_country, args.level, filters
    )
    return Publisher(deployment.archive, rules, deployment.settings, options)


def _execute_batch(deployment: Deployment, args: Namespace) -> DataFrame:
    runs = local_frame(
        deployment.spark,
        [[getattr(args, name) for name in BATCH_RUNS.names]],
        BATCH_RUNS,
    )
    if invalid_run := find_invalid_runs(runs, deployment.sites).first():
        raise ValueError(invalid_run.problem)
    return runs
