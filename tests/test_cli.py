from pathlib import Path

import pytest

from shelfmeter import cli
from shelfmeter.plans.streams import STREAM_JOBS
from shelfmeter.sources import deployment
from shelfmeter.sources.index import DocumentIndex
from tests.made_up import (
    PAGE_ACTIONS,
    make_event,
    lines,
    make_request_url,
    make_site,
    make_visit,
)
from tests.stand_ins import folder_transport, read_indexed_documents
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "job_session", lambda name: spark)


@pytest.fixture
def shelfmeter(tables, tmp_path):
    """Provide a function that runs a CLI command against a small deployment in `tmp_path` and returns its exit code."""
    data = tables(
        log_visits=[make_visit(1), make_visit(2)],
        log_events=[make_event(1, "Old"), make_event(2, "new")],
        log_actions=[
            *PAGE_ACTIONS,
            {"idaction": 2, "name": "library.example/paper.pdf", "type": 3},
        ],
        site_sources=[make_site(rule=2, file="renames.csv")],
    )
    (tmp_path / "identifier_maps").mkdir()
    (tmp_path / "identifier_maps" / "renames.csv").write_text("Old,new\n")
    example_settings = (Path(__file__).parents[1] / "settings.example.ini").read_text()
    settings = example_settings.replace(
        "hdfs:///usage/site_sources.parquet", data.path("site_sources")
    )
    settings = settings.replace("hdfs:///usage", str(tmp_path)).replace(
        "LOGS =", f"LOGS = {data.folder}"
    )
    (tmp_path / "settings.ini").write_text(settings)
    return lambda command: cli.main(
        [*command.split(), "-c", str(tmp_path / "settings.ini")]
    )


def test_end_to_end_from_logs_to_export(spark, shelfmeter, tmp_path, capsys):
    index = DocumentIndex(spark, str(tmp_path / "index/months"))
    assert (
        shelfmeter("extract -s 1 -y 2024 -m 3")
        == shelfmeter("documents -y 2024 -m 3 --ignore-map-files")
        == 0
    )
    assert collect_sorted_rows(index.read(), "identifier", "views") == [
        ("new", 1),
        ("old", 1),
    ]
    assert (
        shelfmeter("documents -s 1 -y 2024 -m 3 -t L --sum-collisions --synchronize")
        == 0
    )
    assert collect_sorted_rows(index.read(), "identifier", "views", "level") == [
        ("new", 2, "L")
    ]

    assert (
        shelfmeter(f"export -y 2024 --target {tmp_path}/bulk")
        == shelfmeter("volume -y 2024")
        == 0
    )
    assert (
        len(list(tmp_path.glob("bulk/requests/*/*/part-*")))
        == len(list(tmp_path.glob("volume/*/*/part-*")))
        == 1
    )
    assert (
        shelfmeter(f"item -y 2024 -i Old --save {tmp_path}/item")
        == shelfmeter("validate")
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/item"), "grain", "views"
    ) == [("year", 1)]
    assert " ok|" in capsys.readouterr().out


def test_batch_and_maintenance_commands(spark, shelfmeter, tmp_path):
    date_args = "-y 2024 --from-month 3 --to-month 3 --from-day 4 --to-day 6"
    ledger_arg = f"--ledger {tmp_path}/ledger"
    commands = [
        f"batch-extract {date_args}",
        "compact",
        f"batch-documents {date_args} {ledger_arg}",
        "year -y 2024",
    ]
    commands.append("refresh --open-from 2024-03-01")
    assert [shelfmeter(command) for command in commands] == [0] * len(commands)
    assert collect_sorted_rows(
        DocumentIndex(spark, str(tmp_path / "index/days")).read(), "identifier", "day"
    ) == [("new", 5)]
    assert collect_sorted_rows(
        DocumentIndex(spark, str(tmp_path / "index/months")).read(), "identifier", "day"
    ) == [("new", 1)]


def test_archive_migration_and_purge(spark, shelfmeter, tables, tmp_path):
    labels_path = tables(visit_labels=[{"idvisit": 1, "is_robot": True}]).path(
        "visit_labels"
    )
    commands = [
        "extract -y 2024 -m 3",
        f"take-over --sum-collisions --target {tmp_path}/converted",
        "recover",
    ]
    commands.append(
        f"purge --sum-collisions --labels {labels_path} --quarantine {tmp_path}/quarantine"
    )
    assert [shelfmeter(command) for command in commands] == [0] * len(commands)
    assert collect_sorted_rows(
        DocumentIndex(spark, str(tmp_path / "index/months")).read(),
        "identifier",
        "views",
    ) == [("new", 1)]
    assert list_data_files(tmp_path / "converted/events") and list_data_files(
        tmp_path / "quarantine/events"
    )


def test_sends_documents_and_corrections_to_search_cluster(
    shelfmeter, tmp_path, monkeypatch
):
    cluster_dir = tmp_path / "cluster"
    cluster_dir.mkdir()
    monkeypatch.setattr(
        deployment, "http_transport", lambda *args: folder_transport(cluster_dir)
    )
    assert (
        shelfmeter("extract -y 2024 -m 3")
        == shelfmeter("documents -y 2024 -m 3 --ignore-map-files --send")
        == 0
    )
    assert read_indexed_documents(cluster_dir) == [
        ("usage-1", "new", 1),
        ("usage-1", "old", 1),
    ]
    assert (
        shelfmeter("documents -y 2024 -m 3 --sum-collisions --synchronize --send") == 0
    )
    assert shelfmeter("send-documents") == 0 and read_indexed_documents(
        cluster_dir
    ) == [("usage-1", "new", 2)]


def test_all_streaming_jobs_process_available_input(shelfmeter, tables, tmp_path):
    rows_by_table = {
        "log_events": [make_event(1, idaction_url=2)],
        "log_visits": [make_visit(1)],
        "stored_events": [make_event(1)],
        "request_lines": lines("1.log", [make_request_url()]),
    }
    input_tables = tables(**rows_by_table)
    for table in rows_by_table:
        input_tables.read(table).write.parquet(str(tmp_path / "inbox" / table))
    assert (
        shelfmeter("extract-and-publish -y 2024 -m 3")
        == shelfmeter("extract-new --open-from 2024-03-01")
        == 0
    )
    for job in STREAM_JOBS:
        path_args = f"--inbox {tmp_path}/inbox --target {tmp_path}/{job} --checkpoint {tmp_path}/progress/{job}"
        assert shelfmeter(f"stream {job} {path_args}") == 0 and list_data_files(
            tmp_path / job
        ), job


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("extract -y 2024 -m 2 -d 30", "no such date"),
        ("documents -y 2024 -m 3", "no dataset"),
        ("batch-extract --date 2024-13-01", "bad date"),
        ("batch-extract -s 9 -y 2024", "unknown site"),
    ],
)
def test_invalid_arguments_fail_with_error_message(
    shelfmeter, caplog, command, complaint
):
    assert shelfmeter(command) == 2 and complaint in caplog.text


def test_undelivered_requests_fail_the_command(tmp_path, monkeypatch):
    def unreachable_endpoint(payload: str, key: str):
        raise OSError("a made-up outage")

    (tmp_path / "requests.log").write_text(make_request_url())
    command = f"send-requests {tmp_path}/requests.log --url https://tracker.example --receipts {tmp_path}/receipts"
    for endpoint, exit_code in [
        (unreachable_endpoint, 2),
        (lambda payload, key: {"tracked": 1}, 0),
    ]:
        monkeypatch.setattr(cli.commands, "http_endpoint", lambda url: endpoint)
        assert cli.main(command.split()) == exit_code


def test_runs_query_by_name(awkward, capsys):
    assert cli.main(["query", "source_validation", awkward.folder]) == 0
    assert "map_malformed" in capsys.readouterr().out
