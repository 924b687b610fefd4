from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmeter import DAY, MONTH, Selection
from shelfmeter.plans.batch import extract_batch
from shelfmeter.plans.extract import ExtractOptions, extract, extract_period
from shelfmeter.plans.incremental import load_new_events
from shelfmeter.plans.maintenance import compact_archive, migrate_archive
from shelfmeter.schemas import SchemaError
from shelfmeter.sources.archive import Archive, read_mixed_depths
from tests.made_up import PAGE_ACTIONS, make_event, run, make_site, make_visit
from tests.support import list_data_files, executed_plans, collect_sorted_rows

LATE = "2024-03-31 23:59:59.999999"
AFTER_MIDNIGHT = "2024-04-01 00:00"
VISITS = [
    make_visit(1),
    make_visit(2, LATE),
    make_visit(3, idsite=2),
    make_visit(4, "2024-03-20 08:00"),
]
EVENTS = [
    make_event(1),
    make_event(2, time=LATE),
    make_event(2, time=AFTER_MIDNIGHT),
    make_event(3, idsite=2),
]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive.under(spark, str(tmp_path))


@pytest.fixture
def logs(tables):
    return tables(log_visits=VISITS, log_events=EVENTS, log_actions=PAGE_ACTIONS).logs()


def collect_visit_partitions(archive: Archive) -> list[tuple]:
    return collect_sorted_rows(archive.visits.read(), "idvisit", "month", "day")


def test_monthly_load_overwrites_daily_partitions_only_for_target_site_and_month(
    logs, archive, tmp_path
):
    extract(logs, archive, DAY)
    assert collect_visit_partitions(archive) == [
        (1, 3, 5),
        (2, 4, 1),
        (3, 3, 5),
        (4, 3, 20),
    ]
    other_partition_files = {
        name
        for name in list_data_files(tmp_path)
        if "idsite=1/year=2024/month=3" not in name
    }
    for _ in range(2):
        extract_period(logs, archive, [1], 2024, 3)
        assert collect_visit_partitions(archive) == [
            (1, 3, 1),
            (2, 3, 1),
            (2, 4, 1),
            (3, 3, 5),
        ]
        assert archive.events.read().count() == len(EVENTS)
    assert [
        path.name for path in tmp_path.glob("visits/idsite=1/year=2024/month=3/day=*")
    ] == ["day=1"]
    assert other_partition_files <= list_data_files(tmp_path)


def test_each_join_runs_once_in_initial_load_reload_and_batch(
    spark, logs, tables, archive
):
    batch_inputs = tables(
        batch_runs=[run(1, from_month=3, to_month=4)], site_sources=[make_site()]
    )
    run_batch = partial(
        extract_batch,
        logs,
        archive,
        batch_inputs.read("batch_runs"),
        batch_inputs.sites(),
    )
    for load in [partial(extract, logs, archive, MONTH)] * 2 + [run_batch]:
        with executed_plans(spark) as plans:
            load()
        for table in ("log_actions", "log_visits"):
            assert (
                sum(
                    f"{table}.parquet" in plan and "log_events.parquet" in plan
                    for plan in plans
                )
                == 1
            )


def test_daily_load_after_monthly_load_logs_warning(logs, archive, caplog):
    extract(logs, archive, DAY)
    extract_period(logs, archive, [1], 2024, 3)
    assert "whole month" not in caplog.text
    extract_period(logs, archive, None, 2024, 3, 5)
    assert (
        "Site 1 was loaded for all of 2024-03" in caplog.text
        and "Site 2 was" not in caplog.text
    )


def test_monthly_load_clears_daily_partitions_for_site_without_events(tables, archive):
    logs = tables(
        log_visits=[make_visit(1), make_visit(2, idsite=2)],
        log_events=[make_event(1)],
        log_actions=PAGE_ACTIONS,
    ).logs()
    extract(logs, archive, DAY)
    extract_period(logs, archive, None, 2024, 3)
    assert collect_visit_partitions(archive) == [(1, 3, 1)]


def test_archive_retains_period_purged_from_source(logs, tables, archive, caplog):
    extract(logs, archive, MONTH)
    partitions_before = collect_visit_partitions(archive)
    report = extract_period(tables().logs(), archive, [1], 2024, 3)
    assert collect_visit_partitions(archive) == partitions_before
    assert collect_sorted_rows(report, "dataset", "row_count", "no_data") == [
        ("events", 0, True),
        ("visits", 0, True),
    ]
    assert "No events for site 1 in 2024-03" in caplog.text


def test_dry_run_writes_nothing_and_append_duplicates_rows(logs, archive, tmp_path):
    report = extract_period(
        logs, archive, None, 2024, 3, options=ExtractOptions(dry_run=True)
    )
    assert collect_sorted_rows(
        report.filter("idsite = 1"), "dataset", "row_count", "chunks"
    ) == [("events", 2, 1), ("visits", 2, 1)]
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        extract_period(
            logs,
            archive,
            [1],
            2024,
            3,
            31,
            options=ExtractOptions(append=True, visits_by_events=True),
        )
    assert collect_visit_partitions(archive) == [(2, 3, 31)] * 2


def test_archive_preserves_undeclared_source_columns(logs, archive):
    extract(
        replace(logs, events=logs.events.withColumn("time_spent", F.lit(9))),
        archive,
        MONTH,
    )
    assert collect_sorted_rows(archive.events.read(all_columns=True), "time_spent") == [
        (9,)
    ] * len(EVENTS)
    assert "time_spent" not in archive.events.read().columns


def test_incremental_load_rewrites_only_partitions_with_new_events(
    logs, tables, archive, tmp_path
):
    assert load_new_events(logs, archive.events, open_from=date.min) == 4
    files_before = list_data_files(tmp_path)
    new_events = [make_event(1), make_event(3, idsite=2, idaction_url=None)]
    updated_logs = tables(
        log_events=EVENTS + new_events, log_actions=PAGE_ACTIONS
    ).logs()
    assert load_new_events(updated_logs, archive.events, open_from=date.min) == 1
    files_after = list_data_files(tmp_path)
    assert [str(Path(name).parent) for name in files_before - files_after] == [
        "events/idsite=1/year=2024/month=3/day=5"
    ]
    assert load_new_events(updated_logs, archive.events, open_from=date.min) == 0
    assert (
        list_data_files(tmp_path) == files_after
        and archive.events.read().count() == len(EVENTS) + 1
    )


def test_late_arriving_event_does_not_overwrite_closed_partition(
    logs, tables, archive, caplog
):
    load_new_events(logs, archive.events, open_from=date.min)
    rows_before = collect_sorted_rows(archive.events.read())
    purged_logs = tables(log_events=[make_event(9)], log_actions=PAGE_ACTIONS).logs()
    assert load_new_events(purged_logs, archive.events, open_from=date(2024, 4, 1)) == 0
    with pytest.raises(TypeError, match="open_from"):
        load_new_events(purged_logs, archive.events)
    assert (
        collect_sorted_rows(archive.events.read()) == rows_before
        and "closed period from 2024-03-05" in caplog.text
    )


def test_later_batch_run_takes_precedence_and_only_loaded_tasks_write(
    logs, tables, archive, caplog
):
    runs = [
        run(1, run_date="2024-03-05"),
        run(2, idsite=1, from_month=3, to_month=3),
        run(3, run_date="2024-03-20"),
        run(4, run_date="2024-03-01"),
        run(5, from_month=4, to_month=4, dry_run=True),
        run(6, from_month=0, to_month=0),
        run(7, run_date="2024-02-30"),
        run(8, idsite=77),
    ]
    batch_inputs = tables(batch_runs=runs, site_sources=[make_site(1), make_site(2)])
    report = extract_batch(
        logs, archive, batch_inputs.read("batch_runs"), batch_inputs.sites()
    )
    statuses = [
        status
        for _, status in collect_sorted_rows(
            report.filter("idsite = 1"), "run_id", "status"
        )
    ]
    assert statuses == ["loaded", "loaded", "loaded", "empty", "dry_run", "rejected"]
    assert collect_visit_partitions(archive) == [
        (1, 3, 1),
        (2, 3, 1),
        (3, 3, 5),
        (4, 3, 20),
    ]
    assert collect_sorted_rows(archive.events.read(), "idvisit", "month") == [
        (1, 3),
        (2, 3),
        (3, 3),
    ]
    assert (
        "Run 7 selects nothing: bad date" in caplog.text
        and "unknown site 77" in caplog.text
    )


def test_read_scans_only_requested_partitions(logs, archive):
    extract(logs, archive, DAY)
    april_events = archive.traffic(None, Selection(None, 2024, 4)).events
    assert [Path(name).parts[-5:-1] for name in april_events.inputFiles()] == [
        ("idsite=1", "year=2024", "month=4", "day=1")
    ]
    assert (
        archive.events.read(
            [(1, 2024, None, None), (1, 2024, 3, 5), (1, 2024, 3, None)]
        ).count()
        == 3
    )
    assert archive.traffic(None, Selection([1], 1999)).events.count() == 0


def test_read_raises_on_missing_dataset_or_column(logs, archive):
    with pytest.raises(FileNotFoundError):
        archive.events.read()
    logs.events.write.parquet(archive.events.path)
    with pytest.raises(SchemaError, match="action_type"):
        archive.events.read()


def test_writers_reject_mismatched_partition_layouts(spark, logs, archive, tmp_path):
    monthly_archive = Archive.under(spark, str(tmp_path), MONTH)
    extract(logs, monthly_archive, MONTH)
    files_before = list_data_files(tmp_path)
    for target in (archive, monthly_archive):
        with pytest.raises(SchemaError):
            extract_period(logs, target, [1], 2024, 3, 5)
    assert list_data_files(tmp_path) == files_before


def test_in_place_compaction_keeps_latest_version_and_is_idempotent(tables, archive):
    visit_versions = [
        make_visit(1, actions=None, day=9),
        make_visit(1, actions=3, day=2),
        make_visit(1, actions=3, day=1),
    ]
    visit_versions += [make_visit(1, seconds=1, actions=8), make_visit(1, month=4)]
    stored = tables(stored_visits=visit_versions, stored_events=EVENTS * 3)
    for name, dataset in stored.archive().datasets.items():
        archive.datasets[name].append(dataset.read())
    for _ in range(2):
        compact_archive(archive, archive)
        assert collect_sorted_rows(
            archive.visits.read(), "month", "day", "visit_total_actions"
        ) == [(3, 2, 3), (4, 5, 1)]
        assert collect_sorted_rows(archive.events.read()) == collect_sorted_rows(
            stored.read("stored_events").distinct()
        )


def test_migration_preserves_all_rows_with_mixed_partition_depths(
    spark, awkward, archive, tmp_path
):
    mixed_archive = Archive.under(spark, str(tmp_path / "year=1999"))
    stored = {
        name: dataset.read().filter("idsite < 3")
        for name, dataset in awkward.archive().datasets.items()
    }
    for name, df in stored.items():
        df.filter("day < 5").write.partitionBy(*MONTH).parquet(
            mixed_archive.datasets[name].path
        )
        df.filter("day >= 5").write.mode("append").partitionBy(*DAY).parquet(
            mixed_archive.datasets[name].path
        )
    depths = (
        read_mixed_depths(mixed_archive.events)
        .select(F.col("day") >= 5, "source_depth")
        .distinct()
    )
    assert collect_sorted_rows(depths) == [(False, 3), (True, 4)]
    migrate_archive(mixed_archive, archive)
    for name, df in stored.items():
        assert collect_sorted_rows(
            archive.datasets[name].read()
        ) == collect_sorted_rows(df)
    with pytest.raises(ValueError):
        migrate_archive(mixed_archive, mixed_archive)
