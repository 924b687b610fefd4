"""Tests that purges and document rebuilds avoid unnecessary shuffles."""

import re

import pytest

from shelfmeter import MONTH
from shelfmeter.operators import documents, screening, skew
from shelfmeter.plans import purge
from shelfmeter.plans.documents import Publisher
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.session import configured
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.index import DocumentIndex
from tests.made_up import make_event, make_site, make_visit
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_shuffle_write_bytes(spark) -> int:
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def count_shuffles(df) -> int:
    return len(
        re.findall(
            "Exchange hashpartitioning", str(df._jdf.queryExecution().executedPlan())
        )
    )


@pytest.mark.parametrize("list_is_short", [True, False])
def test_purge_does_not_shuffle_retained_rows(
    spark, tables, tmp_path, monkeypatch, list_is_short
):
    monkeypatch.setattr(
        purge, "is_small", lambda visits_df: list_is_short, raising=False
    )
    data = tables(
        stored_visits=[make_visit(1), make_visit(2)],
        stored_events=[make_event(1), *(make_event(2) for _ in range(50_000))],
        site_sources=[make_site()],
        visit_labels=[{"idvisit": 1, "is_robot": True}],
    )
    publisher = Publisher(
        data.partitioned_archive(MONTH), identifier_rules(spark, data.folder)
    )
    index = DocumentIndex(spark, str(tmp_path / "index"))
    quarantine_path = str(tmp_path / "quarantine")
    publisher.publish(index)

    bytes_before = get_shuffle_write_bytes(spark)
    purge.purge_robots(publisher, index, data.read("visit_labels"), quarantine_path)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 50_000
    assert collect_sorted_rows(
        publisher.archive.events.read().groupBy("idvisit").count()
    ) == [(2, 50_000)]
    assert collect_sorted_rows(
        Archive.under(spark, quarantine_path).rows(), "dataset", "idvisit"
    ) == [("events", 1), ("visits", 1)]
    assert collect_sorted_rows(index.read(), "views") == [(1,)]


def test_bloom_filter_false_positives_are_not_purged(spark, monkeypatch):
    monkeypatch.setattr(purge, "is_small", lambda visits_df: False)
    monkeypatch.setattr(screening, "_WORDS", 4)
    df = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS idvisit", "id % 4 AS idsite"
    )
    blocklist_df = spark.range(0, 300, 3).toDF("idvisit")
    assert (
        200
        < screening.split_by_bloom_filter(df, blocklist_df, "idvisit")[1].count()
        < 600
    )
    assert collect_sorted_rows(
        purge._filter_to_visits(df, blocklist_df)
    ) == collect_sorted_rows(df.join(blocklist_df, "idvisit", "left_semi"))
    assert collect_sorted_rows(
        purge._exclude_visits(df, blocklist_df, ["idsite"])
    ) == collect_sorted_rows(df.join(blocklist_df, "idvisit", "left_anti"))


@pytest.mark.parametrize(
    "visits, regex, hot_keys", [(100, "item", 0), (1, "item", 1), (1, "[0-9]+", 2)]
)
def test_build_documents_adds_shuffles_only_for_hot_keys(
    spark, tables, monkeypatch, visits, regex, hot_keys
):
    data = tables(
        stored_visits=[make_visit(i) for i in range(visits)],
        stored_events=[
            make_event(i % visits, f"item{i}", idlink_va=i) for i in range(2000)
        ],
        site_sources=[make_site(rule=1, regex=regex, replacement="")],
    )
    rules = identifier_rules(spark, data.folder)
    large_tasks_df = documents.build_documents(data.traffic(), rules)
    for module in (documents, skew):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 500)
    small_tasks_df = documents.build_documents(data.traffic(), rules)
    assert (count_shuffles(large_tasks_df), count_shuffles(small_tasks_df)) == (
        5,
        5 + hot_keys,
    )
    assert (
        collect_sorted_rows(large_tasks_df) == collect_sorted_rows(small_tasks_df) != []
    )
