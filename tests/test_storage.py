"""Tests for schema evolution and recovery from failed writes. All failures are simulated."""

import itertools
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmeter import DAY, MONTH, Selection
from shelfmeter.filesystem import HadoopPath
from shelfmeter.plans import maintenance
from shelfmeter.plans.documents import Publisher
from shelfmeter.plans.extract import extract
from shelfmeter.plans.maintenance import compact_archive, migrate_archive
from shelfmeter.plans.purge import purge_robots
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.schemas import (
    BIGINT,
    INT,
    LOG_EVENTS,
    STORED_EVENTS,
    STORED_VISITS,
    SchemaError,
    schema,
)
from shelfmeter.session import configured
from shelfmeter.sources import parquet_files
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.index import DocumentIndex
from tests.made_up import PAGE_ACTIONS, at, make_event, make_site, make_visit
from tests.support import list_data_files, make_df, collect_sorted_rows

MARCH_5 = "year=2024/month=3/day=5"
FIVE_COLUMNS = [
    "idvisit",
    "visit_first_action_time",
    "visit_last_action_time",
    "visit_total_actions",
    "location_country",
]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive.under(spark, str(tmp_path))


def write_parquet_file(path: Path, table: pa.Table, **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.drop_columns(
            [name for name in table.column_names if f"/{name}=" in str(path)]
        ),
        path,
        **options,
    )


def make_arrow_table(
    rows: list[dict], spark_schema, **type_overrides: pa.DataType
) -> pa.Table:
    fields = {
        field.name: field.type for field in to_arrow_schema(spark_schema)
    } | type_overrides
    return pa.Table.from_pylist(rows, pa.schema(fields.items()))


def inject_rename_failure(
    patch: pytest.MonkeyPatch, fail_on_call: int, path_substring: str = ""
) -> None:
    """Fail rename number `fail_on_call` (1-based), counting only targets containing `path_substring`."""
    original_move_to = HadoopPath.move_to
    call_counter = itertools.count(1)

    def flaky_move_to(source: HadoopPath, target: HadoopPath) -> None:
        if path_substring in target.path and next(call_counter) == fail_on_call:
            raise OSError("a made-up outage")
        original_move_to(source, target)

    patch.setattr(HadoopPath, "move_to", flaky_move_to)


def test_extract_compaction_and_migration_preserve_extra_columns(
    spark, tables, archive, tmp_path
):
    write_parquet_file(
        tmp_path / "log/a.parquet", make_arrow_table([make_event(1)], LOG_EVENTS)
    )
    write_parquet_file(
        tmp_path / "log/b.parquet",
        make_arrow_table(
            [make_event(2, time_spent=9)], LOG_EVENTS, time_spent=pa.int32()
        ),
    )
    log_events_df = Dataset(spark, str(tmp_path / "log"), LOG_EVENTS).read(
        all_columns=True
    )
    extract(
        replace(
            tables(log_visits=[make_visit(1)], log_actions=PAGE_ACTIONS).logs(),
            events=log_events_df,
        ),
        archive,
        MONTH,
    )
    evolved_table = make_arrow_table(
        [make_event(3, time_spent=2**40, note="n")],
        STORED_EVENTS,
        time_spent=pa.int64(),
        note=pa.string(),
    )
    write_parquet_file(tmp_path / f"events/idsite=2/{MARCH_5}/c.parquet", evolved_table)

    migrated_archive = Archive.under(spark, str(tmp_path / "migrated"))
    compact_archive(archive, archive)
    migrate_archive(archive, migrated_archive)
    for result in (archive, migrated_archive):
        actual = collect_sorted_rows(
            result.events.read(all_columns=True), "idvisit", "time_spent", "note"
        )
        assert actual == [(1, None, None), (2, 9, None), (3, 2**40, "n")]


@pytest.mark.parametrize(
    "reader", ["no job", "tasks", "tasks that cannot reach the files"]
)
def test_read_raises_if_any_file_is_missing_required_column(
    spark, tmp_path, monkeypatch, reader
):
    root = tmp_path / "a [b]"
    for idsite in (1, 2, 3):
        table = make_arrow_table([make_event(idsite)], STORED_EVENTS)
        write_parquet_file(
            root / f"events/idsite={idsite}/{MARCH_5}/a.parquet",
            table.drop_columns(["action_type"] * (idsite == 2)),
        )
    if reader != "no job":
        monkeypatch.setattr(parquet_files, "_FOOTERS_WITHOUT_A_JOB", 0)
    if "cannot" in reader:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.made-up.link./mount", tmp_path.as_uri()
        )
        root = "viewfs://made-up/mount/a [b]"
    events = Archive.under(spark, str(root)).events
    assert collect_sorted_rows(events.read([(1,), (3,)]), "idsite", "idvisit") == [
        (1, 1),
        (3, 3),
    ]
    with pytest.raises(SchemaError, match="idsite=2.*action_type"):
        events.read()


def test_builds_documents_from_mixed_numeric_types_and_partition_depths(
    spark, tables, archive, tmp_path
):
    int64_table = make_arrow_table(
        [make_visit(1)], STORED_VISITS, visit_total_actions=pa.int64()
    ).select(FIVE_COLUMNS)
    write_parquet_file(
        tmp_path / f"visits/idsite=1/{MARCH_5}/a.parquet",
        int64_table,
        use_deprecated_int96_timestamps=True,
    )
    float64_table = make_arrow_table(
        [make_visit(2), make_visit(3, actions=None)],
        STORED_VISITS,
        visit_total_actions=pa.float64(),
        day=pa.int64(),
    )
    write_parquet_file(
        tmp_path / "visits/idsite=1/year=2024/month=3/b.parquet", float64_table
    )
    write_parquet_file(
        tmp_path / f"events/idsite=1/{MARCH_5}/a.parquet",
        make_arrow_table(
            [make_event(1), make_event(2)], STORED_EVENTS, action_type=pa.int8()
        ),
    )

    publisher = Publisher(
        archive, identifier_rules(spark, tables(site_sources=[make_site()]).folder)
    )
    assert collect_sorted_rows(
        publisher.documents(DAY, Selection([1], 2024, 3, 5)), "identifier", "views"
    ) == [("a", 2)]
    visits_df = archive.visits.read(all_columns=True)
    start_time = at("2024-03-05 10:00")
    assert (
        visits_df.schema == STORED_VISITS
        and "idvisitor" not in archive.visits.read().columns
    )
    actual = collect_sorted_rows(
        visits_df,
        "idvisit",
        "visit_first_action_time",
        "visit_total_actions",
        F.isnull("idvisitor"),
    )
    assert actual == [
        (1, start_time, 1, True),
        (2, start_time, 1, False),
        (3, start_time, None, False),
    ]


@pytest.mark.parametrize("value", [2**31, 1.5, float("inf")])
def test_read_raises_on_lossy_cast(spark, tmp_path, value):
    write_parquet_file(tmp_path / "a.parquet", pa.table({"actions": [value]}))
    with configured(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="actions does not fit int"
    ):
        Dataset(spark, str(tmp_path), schema(actions=INT)).read().collect()


def test_compaction_write_failure_leaves_archive_unchanged(
    tables, archive, tmp_path, monkeypatch
):
    archive.visits.append(
        tables(
            stored_visits=[make_visit(1, day=1), make_visit(1, day=2), make_visit(2)]
        ).read("stored_visits")
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    failing_expr = F.when(
        F.col("idvisit") == 2, F.raise_error("a made-up outage")
    ).otherwise(F.col("idvisitor"))
    monkeypatch.setattr(
        maintenance,
        "latest_visits",
        lambda visits_df: visits_df.withColumn("idvisitor", failing_expr),
    )
    with pytest.raises(Exception, match="a made-up outage"):
        compact_archive(archive, archive)
    assert (
        set(tmp_path.rglob("*.parquet")) == files_before
        and archive.visits.read().count() == 3
    )


@pytest.mark.parametrize("failing_move", range(1, 7))
def test_partition_overwrite_failure_at_any_step_is_rolled_back_or_recoverable(
    spark, tmp_path, monkeypatch, failing_move
):
    schema_ddl = "month int, day int, id bigint"
    old_rows = [(1, 1, 1), (1, 2, 2), (2, 1, 3), (3, 1, 4)]
    new_rows = [(1, 1, 5), (4, 1, 6)]
    dataset = Dataset(
        spark, str(tmp_path), schema(month=INT, day=INT, id=BIGINT), ("month", "day")
    )
    dataset.append(make_df(spark, schema_ddl, old_rows))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        inject_rename_failure(patch, failing_move)
        dataset.replace(
            make_df(spark, schema_ddl, new_rows),
            make_df(spark, "month int", [[1], [2], [4]]),
        )
    if failing_move == 1:
        assert collect_sorted_rows(dataset.read()) == old_rows
        return
    with pytest.raises(OSError, match="recover"):
        dataset.read()
    assert collect_sorted_rows(dataset.recover().read()) == sorted(
        [*new_rows, old_rows[-1]]
    )
    assert len(list(tmp_path.glob("_history/*/month=*/day=*/*.parquet"))) == 3


@pytest.mark.parametrize(
    "where", ["quarantine/events", "/events/_history", "index/_history"]
)
def test_interrupted_purge_completes_on_retry(
    spark, tables, archive, tmp_path, monkeypatch, where
):
    visits = [make_visit(1), make_visit(2), make_visit(3, "2024-04-01")]
    events = [
        make_event(1),
        make_event(1),
        make_event(2),
        make_event(3, time="2024-04-01"),
    ]
    data = tables(
        stored_visits=visits,
        stored_events=events,
        site_sources=[make_site()],
        visit_labels=[{"idvisit": 1, "is_robot": True}],
    )
    for name, dataset in data.archive().datasets.items():
        archive.datasets[name].append(dataset.read().withColumn("note", F.lit("n")))
    publisher = Publisher(archive, identifier_rules(spark, data.folder))
    index = DocumentIndex(spark, str(tmp_path / "index"))
    publisher.publish(index)
    april_files = {name for name in list_data_files(tmp_path) if "month=4" in name}

    purge_args = (
        publisher,
        index,
        data.read("visit_labels"),
        str(tmp_path / "quarantine"),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        inject_rename_failure(patch, 2, where)
        purge_robots(*purge_args)
    purge_robots(*purge_args)

    quarantine = Archive.under(spark, purge_args[-1])
    assert collect_sorted_rows(
        quarantine.events.read(all_columns=True), "idvisit", "note"
    ) == [(1, "n"), (1, "n")]
    assert collect_sorted_rows(quarantine.visits.read(), "idvisit") == [(1,)]
    for dataset in archive.datasets.values():
        assert collect_sorted_rows(
            dataset.read(all_columns=True), "idvisit", "note"
        ) == [(2, "n"), (3, "n")]
    assert collect_sorted_rows(index.read(), "month", "views") == [
        (3, 1),
        (4, 1),
    ] and april_files <= list_data_files(tmp_path)
