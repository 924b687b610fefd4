import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from shelfmeter import DAY, MONTH, Selection, Settings
from shelfmeter.operators import identifiers
from shelfmeter.operators.documents import (
    DocumentOptions,
    build_documents,
    document_schema,
)
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.plans.batch import plan_document_tasks, publish_batch, open_task_ledger
from shelfmeter.plans.documents import Publisher
from shelfmeter.plans.incremental import refresh_months
from shelfmeter.queries import documents as queries
from shelfmeter.queries.definitions import get_query_sql
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.schemas import SchemaError
from shelfmeter.settings import ColumnLabels
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.index import DocumentIndex
from shelfmeter.sources.search import export_bulk_requests, read_bulk_requests
from shelfmeter.sources.text_files import read_map_files
from tests import brute_force
from tests.made_up import PAGE_ACTIONS, make_event, lines, run, make_site, make_visit
from tests.support import (
    list_data_files,
    connect_duckdb,
    executed_plans,
    read_table,
    collect_sorted_rows,
)


def read_inputs(folder) -> list[list[dict]]:
    return [
        read_table(folder, name)
        for name in ("stored_visits", "stored_events", "site_sources", "map_lines")
    ]


def index_by_id(documents) -> dict:
    rows = documents.collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: tuple(row) for row in rows}


def make_publisher(tables, **kwargs) -> Publisher:
    return Publisher(
        tables.archive(), identifier_rules(tables.spark, tables.folder), **kwargs
    )


def test_monthly_documents_match_reference_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    documents = queries.usage_documents_month(spark, folder)
    assert documents.schema == document_schema()
    assert index_by_id(documents) == brute_force.documents(*read_inputs(folder))


def test_daily_documents_match_reference(spark, awkward):
    expected = brute_force.documents(*read_inputs(awkward.folder), daily=True)
    assert index_by_id(queries.usage_documents_day(spark, awkward.folder)) == expected


@pytest.mark.parametrize("summed", [False, True])
@pytest.mark.parametrize("carried", [False, True])
def test_collision_and_country_options(spark, awkward, summed, carried):
    options = DocumentOptions(sum_collisions=summed, carry_country=carried)
    documents = build_documents(
        awkward.traffic(), identifier_rules(spark, awkward.folder), options=options
    )
    assert index_by_id(documents) == brute_force.documents(
        *read_inputs(awkward.folder), summed=summed, carried=carried
    )


def test_corrected_documents_match_reference(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    visits, *other_inputs = read_inputs(folder)
    expected = brute_force.documents(
        brute_force.get_latest_visits(visits), *other_inputs, summed=True, carried=True
    )
    assert index_by_id(queries.usage_documents_corrected(spark, folder)) == expected


def test_documents_built_from_logs_match_reference(spark, awkward):
    connection = connect_duckdb(awkward.folder)
    extracted = [
        connection.sql(get_query_sql(name)).to_arrow_table()
        for name in ("month_visits", "extracted_events")
    ]
    expected = brute_force.documents(
        *(table.to_pylist() for table in extracted), *read_inputs(awkward.folder)[2:]
    )
    assert index_by_id(queries.logs_to_documents(spark, awkward.folder)) == expected
    assert (
        index_by_id(queries.documents_refresh(spark, awkward.folder).drop("operation"))
        == expected
    )


def test_refresh_rebuilds_open_months_when_visit_is_reclassified_as_robot(
    spark, tables, tmp_path
):
    february, march, april, may = (
        f"2024-{month:02}-05 10:00" for month in (2, 3, 4, 5)
    )
    archive = Archive.under(spark, str(tmp_path))
    index = DocumentIndex(spark, str(tmp_path / "index"))
    publisher = Publisher(
        archive, identifier_rules(spark, tables(site_sources=[make_site()]).folder)
    )
    events = [
        make_event(1, time=february),
        make_event(1, time=march),
        make_event(2, time=may),
    ]

    def refresh(actions: int, open_from: date = date.min) -> list[tuple]:
        logs = tables(
            log_visits=[make_visit(1, actions=actions), make_visit(2)],
            log_events=events,
            log_actions=PAGE_ACTIONS,
        )
        return collect_sorted_rows(
            refresh_months(logs.logs(), publisher, index, open_from=open_from),
            "month",
            "operation",
        )

    assert refresh(actions=2) == [(2, "add"), (3, "add"), (5, "add")]
    other_month_files = {
        name for name in list_data_files(tmp_path) if "month=3" not in name
    }
    events.append(make_event(1, time=april))
    assert refresh(actions=500, open_from=date(2024, 3, 1)) == [(3, "delete")]
    files_after = list_data_files(tmp_path)
    assert other_month_files < files_after and collect_sorted_rows(
        index.read(), "month"
    ) == [(2,), (5,)]
    assert refresh(actions=500) == [] and list_data_files(tmp_path) == files_after


def test_refresh_pushes_down_date_filter_and_publishes_site_after_rule_is_fixed(
    spark, tables, tmp_path
):
    logs = tables(
        log_visits=[make_visit(1)], log_events=[make_event(1)], log_actions=PAGE_ACTIONS
    ).logs()
    archive = Archive.under(spark, str(tmp_path))
    index = DocumentIndex(spark, str(tmp_path / "index"))

    def refresh(regex: str) -> list[tuple]:
        rules = identifier_rules(
            spark,
            tables(
                site_sources=[make_site(rule=1, regex=regex, replacement="b")]
            ).folder,
        )
        return collect_sorted_rows(
            refresh_months(
                logs, Publisher(archive, rules), index, open_from=date(2024, 1, 1)
            ),
            "identifier",
        )

    with executed_plans(spark) as plans:
        assert refresh("(") == []
    load_plans = [
        plan for plan in plans if "log_events.parquet" in plan and "_drafts" in plan
    ]
    assert len(load_plans) == 2 and all(
        "GreaterThanOrEqual(server_time,2024-03-01" in plan for plan in load_plans
    )
    assert refresh("a") == [("b",)] and refresh("x") == []


def test_documents_match_reference_with_non_broadcast_maps_and_python_regex_fallback(
    spark, awkward, tables, monkeypatch
):
    monkeypatch.setattr(identifiers, "BROADCAST_MAP_BYTES", 0)
    visits, events, sites, map_lines = read_inputs(awkward.folder)
    sites[0] = make_site(rule=1, regex=r"(?<=\.)v(\d)+", replacement=r"\1")
    rules = identifier_rules(
        spark, tables(site_sources=sites, map_lines=map_lines).folder
    )
    assert index_by_id(
        build_documents(awkward.traffic(), rules)
    ) == brute_force.documents(visits, events, sites, map_lines)


def test_portal_item_uses_latest_event_country_with_edge_case_values(tables):
    countries = ["\x00A", "\ufeffé", "𝒳🙂", "AR"]
    events = []
    for i, country in enumerate(countries):
        events.append(make_event(1, str(i), custom_var_v2=f"{country}_1", idlink_va=i))
        events.append(make_event(2, str(i), custom_var_v2="ZZ_1", idlink_va=i - 2**63))
        events.append(
            make_event(
                2,
                str(i),
                1,
                "2024-03-05 09:59:59.999999",
                custom_var_v2="ZZ_1",
                idlink_va=2**63 - 1 - i,
            )
        )
    data = tables(
        stored_visits=[make_visit(1), make_visit(2)],
        stored_events=events,
        site_sources=[make_site(kind="L")],
    )
    assert [
        country
        for _, country in collect_sorted_rows(
            make_publisher(data).documents(), "identifier", "country"
        )
    ] == countries


def test_publish_day_rewrites_only_target_site_and_day_partition(
    spark, tables, tmp_path
):
    visits = [make_visit(1), make_visit(2, "2024-03-06"), make_visit(3, idsite=2)]
    events = [make_event(1), make_event(2, time="2024-03-06"), make_event(3, idsite=2)]
    settings = Settings(index_namer=lambda prefix, idsite: f"{prefix}-{idsite // 10}")
    publisher = make_publisher(
        tables(
            stored_visits=visits,
            stored_events=events,
            site_sources=[make_site(1), make_site(2)],
        )
    )
    index = DocumentIndex(spark, str(tmp_path), settings, DAY)
    publisher.publish(index, DAY)
    files_before = list_data_files(tmp_path)
    publisher.publish_day(index, [1], 2024, 3, 5)
    rewritten_partitions = [
        str(Path(name).parent) for name in files_before - list_data_files(tmp_path)
    ]
    assert rewritten_partitions == [
        "index_name=usage-0/idsite=1/year=2024/month=3/day=5"
    ]
    assert collect_sorted_rows(index.read(), "idsite", "day") == [
        (1, 5),
        (1, 6),
        (2, 5),
    ]
    assert index.read(Selection([2])).count() == 1


def test_reads_only_registered_map_files_from_relative_and_absolute_paths(
    spark, tables, tmp_path
):
    for name, text in {
        "maps/near.csv": "a,near\n",
        "far [1]/map.csv": "a,far",
        "maps/empty.csv": "",
        "maps/x.gz": "?",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    map_paths = [
        "near.csv",
        f"{tmp_path}/far [1]/map.csv",
        f"file://{tmp_path}/maps/near.csv",
        "empty.csv",
        "lost.csv",
    ]
    registry = [
        make_site(idsite, rule=2, file=path) for idsite, path in enumerate(map_paths)
    ] + [make_site(9, file="x.gz")]
    sites = tables(site_sources=registry).sites()
    rules = IdentifierRules.load(sites, read_map_files(sites, str(tmp_path / "maps")))
    remapped = rules.apply(sites.selectExpr("idsite", "'a' AS identifier"))
    assert collect_sorted_rows(remapped, "idsite", "new_identifier") == [
        (0, "near"),
        (1, "far"),
        (2, "near"),
        (3, "a"),
        (9, "a"),
    ]
    assert collect_sorted_rows(
        rules.sites.filter("status != 'ok'"), "idsite", "status"
    ) == [(4, "map_missing")]


def test_later_run_upserts_documents_by_id(spark, awkward):
    visits, events, *rules = read_inputs(awkward.folder)

    def build_expected(date_predicate) -> dict:
        def filter_by_date(rows: list[dict]) -> list[dict]:
            return [
                row
                for row in rows
                if date_predicate(date(row["year"], row["month"], row["day"]))
            ]

        return brute_force.documents(
            filter_by_date(visits), filter_by_date(events), *rules
        )

    first_run = build_expected(lambda day: day < date(2024, 10, 16))
    second_run = build_expected(lambda day: day >= date(2024, 10, 1))
    expected = {key: (*fields, "kept") for key, fields in first_run.items()}
    expected |= {
        key: (*fields, "replaced" if key in first_run else "inserted")
        for key, fields in second_run.items()
    }
    assert {fields[-1] for fields in expected.values()} == {
        "kept",
        "replaced",
        "inserted",
    }
    assert index_by_id(queries.documents_upsert(spark, awkward.folder)) == expected


def test_remap_diff_reports_changes_after_adding_map_files(spark, awkward):
    old, new = (
        brute_force.documents(*read_inputs(awkward.folder), use_maps=use_maps)
        for use_maps in (False, True)
    )
    expected = {
        key: (
            "add" if key not in old else "delete" if key not in new else "update",
            old.get(key),
            new.get(key),
        )
        for key in old | new
        if old.get(key) != new.get(key)
    }
    actual = queries.documents_remap_diff(spark, awkward.folder).collect()
    assert {row.operation for row in actual} == {"add", "update", "delete"}
    assert {
        row.id: (row.operation, row.old_views, row.new_downloads) for row in actual
    } == {
        key: (operation, before and before[9], after and after[11])
        for key, (operation, before, after) in expected.items()
    }


def test_synchronized_index_matches_full_rebuild(spark, awkward, tmp_path):
    publisher = make_publisher(awkward)
    index = DocumentIndex(spark, str(tmp_path))
    replace(publisher, rules=publisher.rules.without_map_files()).publish(index)
    other_site_files = list_data_files(tmp_path / "index_name=usage-1")
    publisher.synchronize(index)
    assert index_by_id(index.read()) == brute_force.documents(
        *read_inputs(awkward.folder)
    )
    assert list_data_files(tmp_path / "index_name=usage-1") == other_site_files


def test_synchronize_skips_site_with_invalid_rule_and_deletes_stale_month(
    spark, tables, tmp_path
):
    traffic = {
        "stored_visits": [make_visit(1), make_visit(2, idsite=2)],
        "stored_events": [make_event(1), make_event(2, idsite=2)],
    }
    index = DocumentIndex(spark, str(tmp_path))
    make_publisher(
        tables(**traffic, site_sources=[make_site(1), make_site(2)])
    ).publish(index)
    make_publisher(
        tables(site_sources=[make_site(1), make_site(2, rule=2, file="lost.csv")])
    ).synchronize(index)
    assert collect_sorted_rows(index.read(), "idsite", "views") == [(2, 1)]


def test_republishing_month_replaces_only_matching_ids(spark, tables, tmp_path, caplog):
    april = "2024-04-01 09:00"
    sites = [make_site(1), make_site(2, rule=1, regex="(", replacement="")]
    index = DocumentIndex(spark, str(tmp_path))
    initial_data = tables(
        stored_visits=[make_visit(1), make_visit(2, april)],
        stored_events=[
            make_event(1, "a"),
            make_event(1, "gone"),
            make_event(2, time=april),
        ],
        site_sources=sites,
    )
    updated_data = tables(
        stored_visits=[make_visit(1), make_visit(3)],
        stored_events=[make_event(1, "a"), make_event(3, "a")],
        site_sources=sites,
    )
    assert make_publisher(initial_data).publish_month(index, [1], 2024, 4) == 1
    assert make_publisher(initial_data).publish_month(index, [1, 2, 3], 2024, 3) == 2
    assert (
        "Skipping site 2: bad_regex" in caplog.text
        and "Skipping site 3: unknown_site" in caplog.text
    )
    april_files = {name for name in list_data_files(tmp_path) if "month=4" in name}

    assert make_publisher(updated_data).publish_month(index, None, 2024, 3) == 1
    assert collect_sorted_rows(index.read(), "month", "identifier", "views") == [
        (3, "a", 2),
        (3, "gone", 1),
        (4, "a", 1),
    ]
    assert april_files <= list_data_files(tmp_path)
    assert index.read(Selection([1], 2024, 4)).count() == 1


def test_publish_methods_reject_incomplete_and_invalid_periods(
    spark, awkward, tmp_path
):
    publisher = make_publisher(awkward)
    index = DocumentIndex(spark, str(tmp_path))
    with pytest.raises(ValueError, match="month"):
        publisher.publish_month(index, [1], 2024, None)
    with pytest.raises(ValueError, match="no such date"):
        publisher.publish_day(index, [1], 2023, 2, 29)
    with pytest.raises(ValueError, match="year"):
        publisher.publish_year(index, [1], None)
    assert not list_data_files(tmp_path)


def test_metrics_labels_and_level_are_configurable(spark, tables, tmp_path):
    settings = Settings(
        metrics=[("searches", 8)],
        labels=ColumnLabels(country="pais", stats_by_country="por_pais"),
    )
    data = tables(
        stored_visits=[make_visit(1)],
        stored_events=[make_event(1, action_type=8)],
        site_sources=[make_site()],
    )
    index = DocumentIndex(
        spark, str(tmp_path), replace(settings, index_name_format="{site}_{prefix}")
    )
    make_publisher(data, settings=settings, options=DocumentOptions(level="N")).publish(
        index
    )
    document = index.read().first().asDict(recursive=True)
    assert (document["level"], document["pais"], document["searches"]) == ("N", "AR", 1)
    assert document["por_pais"] == [{"pais": "ar", "searches": 1}]
    assert (tmp_path / "index_name=1_usage").is_dir()
    with pytest.raises(SchemaError):
        DocumentIndex(spark, str(tmp_path)).create()


def test_remapped_identifier_overrides_unmapped_identifier_on_collision(tables):
    data = tables(
        stored_visits=[make_visit(idvisit) for idvisit in range(1, 6)],
        stored_events=[
            make_event(1, "old"),
            make_event(2, "older"),
            make_event(3, "older"),
            *(make_event(n, "new") for n in (3, 4, 5)),
        ],
        site_sources=[make_site(rule=2, file="m")],
        map_lines=lines("m", ["old,new", "older,new"]),
    )
    assert collect_sorted_rows(
        make_publisher(data).documents(), "identifier", "views", "country"
    ) == [("new", 2, "AR")]


def test_batch_resumes_after_ledger_write_failure_without_data_loss_or_duplicates(
    spark, tables, tmp_path, monkeypatch
):
    march_first = "2024-03-01 09:00"
    data = tables(
        stored_visits=[
            make_visit(1, march_first),
            make_visit(2),
            make_visit(3, idsite=2),
        ],
        stored_events=[
            make_event(1, time=march_first),
            make_event(2),
            make_event(3, idsite=2),
        ],
        site_sources=[make_site(1), make_site(2)],
        batch_runs=[run(1, from_month=3, to_month=3), run(2, run_date="2024-03-01")],
    )
    monthly_index, daily_index = (
        DocumentIndex(spark, str(tmp_path / name)) for name in ("months", "days")
    )
    ledger = open_task_ledger(spark, str(tmp_path / "ledger"))
    batch_args = (
        make_publisher(data),
        plan_document_tasks(data.read("batch_runs"), data.sites()),
        monthly_index,
        daily_index,
        ledger,
    )

    assert publish_batch(*batch_args, stop_after=1) == 3
    committed_files = list_data_files(tmp_path / "months")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_append = Dataset.append
        patch.setattr(
            Dataset,
            "append",
            lambda dataset, rows: (
                1 / 0 if dataset is ledger else original_append(dataset, rows)
            ),
        )
        publish_batch(*batch_args)
    assert publish_batch(*batch_args) == 0

    assert committed_files <= list_data_files(tmp_path / "months")
    assert collect_sorted_rows(monthly_index.read(), "idsite", "views") == [
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(daily_index.read(), "idsite", "views") == [(1, 1)]
    expected_ledger_rows = [
        (1, None, "loaded"),
        (1, 1, "loaded"),
        (2, None, "loaded"),
        (2, 1, "empty"),
    ]
    assert (
        collect_sorted_rows(ledger.read(), "idsite", "day", "status")
        == expected_ledger_rows
    )


@pytest.mark.parametrize("grain", [MONTH, DAY])
def test_bulk_export_fills_batches_and_writes_each_document_once(
    spark, awkward, tmp_path, grain
):
    documents = make_publisher(awkward).documents(grain, Selection([1, 2]))
    export_bulk_requests(documents, str(tmp_path), bulk_size=25)
    assert index_by_id(
        read_bulk_requests(spark, str(tmp_path)).drop("index_name", "request_no")
    ) == index_by_id(documents)

    requests = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("requests/*usage-1/*/part-*"))
    ]
    assert len(requests) > 1 and {len(request) for request in requests[:-1]} == {50}
    action, source = map(json.loads, requests[0][:2])
    assert action == {"index": {"_index": "usage-1", "_id": source["id"]}}

    (index_definition,) = (
        json.loads(Path(path).read_text())
        for path in tmp_path.glob("definitions/*usage-2/part-*")
    )
    fields = index_definition["mappings"]["properties"]
    assert index_definition["settings"]["index"] == {
        "number_of_shards": 1,
        "number_of_replicas": 1,
    }
    field_types = [
        fields[name]["type"] for name in ("id", "identifier", "date", "views")
    ]
    assert field_types == ["keyword", "text", "date", "long"]
    assert (
        fields["stats_by_country"]["type"] == "nested"
        and "conversions" in fields["stats_by_country"]["properties"]
    )
