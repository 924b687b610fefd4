"""Tests for late events and replayed batches. Final results are compared with SQL in `test_definitions`."""

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from shelfmeter.queries.definitions import get_query_sql
from shelfmeter.schemas import (
    LOG_ACTIONS,
    LOG_EVENTS,
    LOG_VISITS,
    STORED_EVENTS,
    SchemaError,
)
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.streaming import counts, ingest, runner, sessions
from shelfmeter.streaming.runner import run_available_now, parquet_stream, start
from tests.made_up import PAGE_ACTIONS, make_event, make_site, make_visit
from tests.support import list_data_files, make_df, collect_sorted_rows

QUERIES_WITH_OWN_SINK = [
    "stream_extract_events",
    "stream_dedupe_events",
    "stream_request_ingest",
    "stream_hourly_volume",
    "stream_usage_upsert",
    "stream_robot_verdicts",
    "stream_top_items",
    "stream_visitor_sessions",
]


@pytest.fixture
def arrivals(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return parquet_stream(spark, str(tmp_path / "inbox"), LOG_EVENTS)


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Return a function that appends events to `arrivals` and runs a job from its checkpoint until caught up."""

    def append_and_run(job, events: list[dict]) -> None:
        tables(log_events=events).read("log_events").write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        run_available_now(spark, job, str(tmp_path / "checkpoint"))

    return append_and_run


@pytest.fixture
def usage(spark, tables, tmp_path):
    """Return a usage table for two stored visits and a function that updates it with new events."""
    static_tables = tables(
        stored_visits=[make_visit(1), make_visit(2)], site_sources=[make_site()]
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    table = counts.usage_table(spark, str(tmp_path / "usage"))
    job = counts.count_usage(
        parquet_stream(spark, str(input_dir), STORED_EVENTS),
        static_tables.archive().visits,
        static_tables.sites(),
        table,
    )

    def process_events(*events: dict) -> None:
        tables(stored_events=list(events)).read("stored_events").write.mode(
            "append"
        ).parquet(str(input_dir))
        run_available_now(spark, job, str(tmp_path / "checkpoint"))

    return table, process_events


@pytest.mark.parametrize("written", [False, True])
def test_usage_is_counted_exactly_once_after_mid_batch_failure(
    usage, monkeypatch, written
):
    table, process_events = usage

    def failing_append(dataset, df, name, original_append=Dataset.append_once) -> None:
        if written:
            original_append(dataset, df, name)
        raise OSError("a made-up outage")

    process_events(make_event(1, action_type=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Dataset, "append_once", failing_append)
        process_events(make_event(1, action_type=3))
    process_events(make_event(1, action_type=1), make_event(1, action_type=3))
    assert collect_sorted_rows(
        table.read(), "views", "outlinks", "downloads", "conversions"
    ) == [(1, 0, 1, 1)]


def test_batch_writes_only_changed_rows_despite_clock_rollback(usage, tmp_path, caplog):
    table, process_events = usage
    process_events(make_event(1, "a"), make_event(1, "b"), make_event(1, "c"))
    initial_files = list_data_files(table.dataset.path)
    offset_file = tmp_path / "checkpoint/offsets/0"
    offset_file.write_text(
        re.sub(
            r'"batchTimestampMs":\d', '"batchTimestampMs":9', offset_file.read_text()
        )
    )
    offset_file.with_name(".0.crc").unlink(missing_ok=True)
    process_events(make_event(1, "a"), make_event(2, "b"), make_event(3, "c"))
    assert collect_sorted_rows(table.read(), "identifier", "views", "batch") == [
        ("a", 1, 0),
        ("b", 2, 1),
        ("c", 1, 0),
    ]
    assert (
        initial_files < list_data_files(table.dataset.path)
        and table.dataset.read().filter("batch = 1").count() == 1
    )
    assert "The events of 1 visits are not counted" in caplog.text


def test_compaction_merges_changelog_rows_and_preserves_totals(spark, tmp_path):
    table = replace(counts.hourly_counts_table(spark, str(tmp_path)), compact_every=3)
    hour = datetime(2024, 3, 5, 10)
    changes_df = make_df(
        spark,
        "idsite long, hour_start timestamp_ntz, events long, visits long, date date",
        [(1, hour, 2, 1, hour.date())],
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(changes_df, batch_id)
    assert (
        collect_sorted_rows(table.read(), "events", "visits", "batch") == [(8, 4, 3)]
        and len(list_data_files(tmp_path)) == 2
    )


def test_running_streams_read_visits_and_actions_written_after_startup(
    spark, tables, tmp_path
):
    stream_df = parquet_stream(
        spark,
        Dataset(spark, f"{tmp_path}/inbox", STORED_EVENTS).create().path,
        STORED_EVENTS,
    )
    log_events_df = stream_df.select(LOG_EVENTS.names)
    sites = tables(site_sources=[make_site()]).sites()
    archive = Archive.under(spark, str(tmp_path))
    visits = archive.visits.create()
    actions = Dataset(spark, f"{tmp_path}/actions", LOG_ACTIONS).create()
    usage_table = counts.usage_table(spark, f"{tmp_path}/usage")
    ranking_table = counts.ranking_table(spark, f"{tmp_path}/ranking")
    session_table = sessions.session_table(spark, f"{tmp_path}/sessions")
    jobs = [
        counts.count_usage(stream_df, visits, sites, usage_table),
        counts.rank_downloads(
            log_events_df, actions, sites, ranking_table, window_days=1
        ),
        sessions.track_sessions(
            log_events_df, replace(visits, schema=LOG_VISITS), session_table
        ),
        ingest.extract_stream(log_events_df, actions, archive.events),
    ]
    queries = [
        start(spark, job, f"{tmp_path}/checkpoints/{index}")
        for index, job in enumerate(jobs)
    ]
    try:
        new_data = tables(
            stored_visits=[make_visit(1)],
            log_actions=[{**PAGE_ACTIONS[0], "type": 3}],
            stored_events=[make_event(1)],
        )
        visits.append(new_data.read("stored_visits"))
        actions.append(new_data.read("log_actions"))
        new_data.read("stored_events").write.mode("append").parquet(f"{tmp_path}/inbox")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert [
        table.read().count()
        for table in (usage_table, ranking_table, session_table, archive.events)
    ] == [1] * 4


def test_late_event_merges_two_sessions_across_midnight(
    spark, tables, arrivals, deliver, tmp_path
):
    table = sessions.session_table(spark, str(tmp_path / "sessions"))
    job = sessions.track_sessions(
        arrivals, tables(log_visits=[make_visit(1)]).dataset("log_visits"), table
    )
    deliver(
        job,
        [
            make_event(1, time="2024-03-05 23:40"),
            make_event(1, time="2024-03-06 00:40"),
            make_event(1, time="2024-06-01"),
        ],
    )
    assert table.read().count() == 3
    deliver(job, [make_event(1, time="2024-03-06 00:10", idsite=2)])
    assert collect_sorted_rows(
        table.read(), "first_time", "last_time", "events", "site_ids"
    ) == [
        (datetime(2024, 3, 5, 23, 40), datetime(2024, 3, 6, 0, 40), 3, [1, 2]),
        (datetime(2024, 6, 1), datetime(2024, 6, 1), 1, [1]),
    ]


def test_visit_is_reclassified_between_human_and_robot_as_events_arrive(
    spark, arrivals, deliver, tmp_path
):
    table = counts.verdict_table(spark, str(tmp_path / "verdicts"))
    job = counts.classify_visits(arrivals, table)
    classifications = []
    for events in (
        [make_event(1) for _ in range(10)],
        [make_event(1)],
        [make_event(1, time="2024-03-05 09:00")],
    ):
        deliver(job, events)
        classifications += collect_sorted_rows(table.read(), "actions", "is_human")
    assert classifications == [(10, True), (11, False), (12, True)]


def test_table_rejects_writes_from_different_checkpoint(
    spark, arrivals, deliver, tmp_path
):
    job = counts.count_hourly(
        arrivals, counts.hourly_counts_table(spark, str(tmp_path / "hours"))
    )
    deliver(job, [make_event(1)])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_available_now(spark, job, str(tmp_path / "second"))


def test_streaming_extract_resumes_from_checkpoint(
    spark, tables, arrivals, deliver, tmp_path
):
    output = Archive.under(spark, str(tmp_path)).events
    job = ingest.extract_stream(
        arrivals, tables(log_actions=PAGE_ACTIONS).dataset("log_actions"), output
    )
    deliver(job, [make_event(1)])
    initial_files = list_data_files(output.path)
    deliver(job, [make_event(2, time="2023-01-01")])
    assert initial_files < list_data_files(output.path)
    assert collect_sorted_rows(output.read(), "idvisit", "year") == [
        (1, 2024),
        (2, 2023),
    ]


def test_file_sink_output_rejects_batch_writes(spark, arrivals, deliver, tmp_path):
    output = Dataset(spark, str(tmp_path / "output"), LOG_EVENTS)
    deliver(runner.append_to(arrivals, output), [make_event(1)])
    assert collect_sorted_rows(output.read(), "idvisit") == [(1,)]
    with pytest.raises(SchemaError):
        output.append(output.read())
