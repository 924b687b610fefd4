"""Streaming jobs, backfilled from the tables in batches, with a restart after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.frames import ensure_min_partitions
from shelfmeter.periods import DAY
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.tables import Tables
from shelfmeter.streaming import counts, ingest, sessions
from shelfmeter.streaming.backfill import Backfill, random_progress, progress_by_column
from shelfmeter.workspace import create_scratch_folder


def _prepare(spark: SparkSession, folder: str) -> tuple[Tables, Backfill, str]:
    """Return the input tables, a backfill runner and an output path."""
    work_dir = create_scratch_folder(spark, "stream")
    return Tables(spark, folder), Backfill(spark, work_dir), f"{work_dir}/output"


def _stream_log_events(tables: Tables, backfill: Backfill) -> DataFrame:
    """Replay the log events as a stream, in the order the tracker received them."""
    events = tables.read("log_events", all_columns=True)
    return backfill.stream(events, progress_by_column(events, "idlink_va"))


def stream_extract_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run a streaming extract of the log and return the resulting events dataset."""
    tables, backfill, output_path = _prepare(spark, folder)
    events_table = Archive.under(spark, output_path).events
    backfill.run(
        ingest.extract_stream(
            _stream_log_events(tables, backfill),
            tables.dataset("log_actions"),
            events_table,
        )
    )
    action_columns = ["action_type", "action_url", "action_url_prefix"]
    return events_table.read().select(
        "idlink_va", "idvisit", *DAY, "server_time", *action_columns
    )


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a stream of stored events whose duplicates arrive in different micro-batches."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = ingest.deduplicated_events_table(spark, output_path)
    events = tables.read("stored_events", all_columns=True)
    backfill.run(
        ingest.dedupe_stream(backfill.stream(events, random_progress()), table)
    )
    return table.read().select(
        "idlink_va", "idvisit", "idsite", "server_time", "action_type", "action_url"
    )


def stream_events_with_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich log events with visitor country and robot classification by joining two out-of-sync streams."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = ingest.joined_events_table(spark, output_path)
    visit_stream = backfill.stream(tables.read("log_visits"), random_progress())
    backfill.run(
        ingest.join_streams(_stream_log_events(tables, backfill), visit_stream, table)
    )
    return table.read()


def stream_request_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the request lines as a stream and count the stored, quarantined and blank lines per file."""
    tables, backfill, output_path = _prepare(spark, folder)
    store = ingest.RequestStore.under(spark, output_path)
    lines = tables.read("request_lines")
    line_stream = backfill.stream(
        ensure_min_partitions(lines), progress_by_column(lines, "line_no")
    )
    backfill.run(ingest.ingest_requests(line_stream, tables.sites(), store))
    return store.summary()


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and visits per site and hour from the log stream, including late events."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = counts.hourly_counts_table(spark, output_path)
    backfill.run(counts.count_hourly(_stream_log_events(tables, backfill), table))
    return table.read().drop("date", "batch")


def stream_usage_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build `usage_by_item_country` incrementally with upserts from an out-of-order stream of stored events."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = counts.usage_table(spark, output_path)
    archive = tables.archive()
    event_stream = backfill.stream(archive.events.read(), random_progress())
    backfill.run(
        counts.count_usage(event_stream, archive.visits, tables.sites(), table)
    )
    return table.read().drop("batch")


def stream_robot_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged visit's final robot classification, re-evaluated whenever the visit receives new events."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = counts.verdict_table(spark, output_path)
    backfill.run(counts.classify_visits(_stream_log_events(tables, backfill), table))
    return table.read().drop("shard", "batch")


def stream_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each site's five most downloaded items in sliding seven-day windows over the log stream."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = counts.ranking_table(spark, output_path)
    event_stream = _stream_log_events(tables, backfill)
    backfill.run(
        counts.rank_downloads(
            event_stream, tables.dataset("log_actions"), tables.sites(), table
        )
    )
    return table.read()


def stream_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each visitor's events across all sites. Late events can extend and merge existing sessions."""
    tables, backfill, output_path = _prepare(spark, folder)
    table = sessions.session_table(spark, output_path)
    backfill.run(
        sessions.track_sessions(
            _stream_log_events(tables, backfill), tables.dataset("log_visits"), table
        )
    )
    return table.read().select(
        "idvisitor",
        F.col("first_time").alias("session_start"),
        F.col("last_time").alias("session_end"),
        "events",
        F.size("site_ids").cast("bigint").alias("sites"),
    )
