"""Tests for physical plan and intermediate storage properties that matter on a cluster."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfmeter import Selection
from shelfmeter.frames import broadcast_if_small
from shelfmeter.operators import identifiers
from shelfmeter.operators.cleaning import clean, make_item_filter
from shelfmeter.operators.documents import build_documents
from shelfmeter.operators.extract import extract_events
from shelfmeter.operators.usage import item_usage, usage_counts
from shelfmeter.queries.catalog import QUERIES
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.session import configured
from shelfmeter.workspace import IterationCheckpoint, shared_folder, staged
from tests.made_up import lines, make_site


@pytest.fixture(autouse=True)
def as_if_every_table_were_large(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def test_build_documents_scans_each_dataset_once_without_python_udfs(spark, awkward):
    plan = get_query_plan(
        build_documents(awkward.traffic(), identifier_rules(spark, awkward.folder))
    )
    assert (
        plan.count("stored_events.parquet") == plan.count("stored_visits.parquet") == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#\w+\]", plan)) == {"idsite"}


def test_build_documents_avoids_sort_aggregate_on_events_and_facts(spark, awkward):
    plan = get_query_plan(
        build_documents(awkward.traffic(), identifier_rules(spark, awkward.folder))
    )
    assert not re.search(r"SortAggregate\(key=\[[^]]*(idvisit|visitor_country)", plan)
    assert "SortAggregate" not in get_query_plan(
        item_usage(clean(awkward.traffic()), by=["visitor_country"])
    )


def test_remapping_uses_literal_patterns_and_filters_udf_and_join_inputs_by_site(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(identifiers, "BROADCAST_MAP_BYTES", 0)
    sites = [
        make_site(1, rule=1, regex="a+", replacement="b"),
        make_site(2, rule=1, regex="(?<=a)b", replacement=""),
        make_site(3, rule=2, file="m"),
    ]
    data = tables(site_sources=sites, map_lines=lines("m", ["a,b"]))
    identifiers_df = data.read("stored_events").selectExpr(
        "idsite", "custom_var_v1 AS identifier"
    )
    jvm_plan, join_plan, udf_plan = re.split(
        r"\n   [:+]- ",
        get_query_plan(identifier_rules(spark, data.folder).apply(identifiers_df)),
    )[1:]
    assert re.search(
        r"regexp_replace\(\w+#\d+, \(\?d\)a\+, b", jvm_plan
    ) and not re.search("Join|Python", jvm_plan)
    assert "SortMergeJoin" in join_plan and "EqualTo(idsite,3)" in join_plan
    assert "Python" in udf_plan and "EqualTo(idsite,2)" in udf_plan


def test_usage_counts_prunes_columns_and_uses_hash_aggregation(awkward):
    plan = get_query_plan(usage_counts(clean(awkward.traffic())))
    assert "SortAggregate" not in plan
    assert not re.search("server_time|custom_var_v2|idvisitor|action_url_prefix", plan)


def test_selection_and_item_filters_are_pushed_down(awkward):
    plan = get_query_plan(extract_events(awkward.logs(), Selection([1, 2], 2024, 3)))
    assert "In(idsite, [1,2])" in plan and "LessThan(server_time,2024-04-01" in plan
    assert "EqualTo(custom_var_v1,a)" in get_query_plan(
        usage_counts(clean(awkward.traffic(), filters=[make_item_filter("a")]))
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_query_plan(QUERIES["trending_items"](spark, awkward.folder)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "period_grid",
        "robot_threshold_sweep",
        "approx_audience_overlap",
        "load_gap_report",
    ],
)
def test_grid_and_range_queries_avoid_cross_joins(spark, awkward, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_query_plan(QUERIES[name](spark, awkward.folder))
    )


def test_join_side_above_row_limit_is_not_broadcast(spark):
    plans = [
        get_query_plan(
            spark.range(9).join(broadcast_if_small(spark.range(size), limit=5), "id")
        )
        for size in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_intermediate_results_use_checkpoint_dir_and_are_cleaned_up(spark):
    def get_input_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    with staged(spark, spark.range(3)) as staged_df:
        assert get_input_path(staged_df).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    second_df = checkpoint.advance(first_df.union(first_df))
    assert [get_input_path(df).exists() for df in (staged_df, first_df, second_df)] == [
        False,
        False,
        True,
    ]


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
