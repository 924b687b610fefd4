"""Tests for data skew: a hot key with a third of the rows must not change results or overload a task."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmeter import Traffic
from shelfmeter.analytics import behavior
from shelfmeter.operators import cooccurrence, dumps
from shelfmeter.operators.cleaning import clean
from shelfmeter.operators.extract import enrich_events
from shelfmeter.operators.sessions import sessionize
from shelfmeter.operators.skew import salted_join
from shelfmeter.operators.usage import matched_events
from shelfmeter.session import configured
from shelfmeter.workspace import snapshot
from tests.made_up import make_site
from tests.support import make_df, collect_sorted_rows

NUM_ROWS = 600_000


@pytest.fixture(autouse=True)
def shuffle_without_adapting(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, options):
        yield


def make_skewed_df(spark, key_column: str, hot_key: str = "7"):
    """Build a DataFrame where `key_column` is `hot_key` in every third row and 0-999 otherwise."""
    return spark.range(0, NUM_ROWS, 1, 20).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 1000) AS {key_column}"
    )


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def digest(df) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash(*df.columns))).first())


@pytest.mark.parametrize(
    "how, hot",
    [("inner", "7"), ("left", "NULL"), ("left_semi", "7"), ("left_anti", "9")],
)
def test_salted_join_matches_unsalted_join(spark, how, hot):
    skewed_df = make_skewed_df(spark, "key", hot)
    lookup_rows = [(7, "one"), (7, "two"), (8, "cold"), (None, "null"), (-1, "unused")]
    lookup_df = make_df(spark, "key int, value string", lookup_rows)
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns and digest(salted_df) == digest(
        unsalted_df
    )


def test_salted_join_rejects_join_type_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_enrich_events_distributes_hot_url_across_partitions(spark):
    events_df = make_skewed_df(spark, "idaction_url").withColumn(
        "server_time", F.expr("TIMESTAMP_NTZ '2024-03-05 10:00:00'")
    )
    actions_df = spark.range(1000).selectExpr(
        "id AS idaction", "'page' AS name", "1 AS type", "2 AS url_prefix"
    )
    counts = count_rows_per_partition(enrich_events(events_df, actions_df))
    assert sum(counts) == NUM_ROWS and max(counts) < NUM_ROWS / 5


def test_matched_events_distributes_hot_visit_across_partitions(spark, tables):
    partition_exprs = ["1L AS idsite", "2024 AS year", "3 AS month"]
    custom_var_exprs = [
        f"'a' AS {name}" for name in ("custom_var_v1", "custom_var_v2", "custom_var_v6")
    ]
    events_df = make_skewed_df(spark, "idvisit").selectExpr(
        "idvisit", *partition_exprs, *custom_var_exprs
    )
    visits_df = spark.range(1000).selectExpr(
        "id AS idvisit", "'ar' AS location_country", *partition_exprs
    )
    traffic = clean(
        Traffic(visits_df, events_df, tables(site_sources=[make_site()]).sites()),
        filters=[],
    )
    counts = count_rows_per_partition(matched_events(traffic))
    assert sum(counts) == NUM_ROWS and max(counts) < NUM_ROWS / 5


def test_salted_join_distributes_hot_key_with_higher_partition_count(spark):
    counts = count_rows_per_partition(
        salted_join(
            make_skewed_df(spark, "key"),
            spark.range(1000).toDF("key"),
            ["key"],
            tasks=40,
        )
    )
    assert len(counts) == 40 and sum(counts) == NUM_ROWS and max(counts) < NUM_ROWS / 5


def test_double_click_deduplication_bounds_partition_size(spark, tables, monkeypatch):
    monkeypatch.setattr("shelfmeter.operators.skew.ROWS_PER_TASK", 300, raising=False)
    partition_exprs = ["1L AS idsite", "2024 AS year", "3 AS month"]
    custom_var_exprs = [
        f"'a' AS {name}" for name in ("custom_var_v1", "custom_var_v2", "custom_var_v6")
    ]
    time_expr = "TIMESTAMP_NTZ '2024-03-05 10:00:00' + array(0, 30, 61)[int(id % 3)] * INTERVAL 1 SECOND AS server_time"
    event_exprs = [
        "id AS idlink_va",
        "id DIV 3 AS idvisit",
        "1 AS action_type",
        time_expr,
    ]
    events_df = snapshot(
        spark.range(12_000).selectExpr(
            *event_exprs, *partition_exprs, *custom_var_exprs
        )
    )
    visits_df = snapshot(
        spark.range(4000).selectExpr(
            "id AS idvisit", "'ar' AS location_country", *partition_exprs
        )
    )
    events_per_partition = []

    def spy_sessionize(*args):
        sessions_df = sessionize(*args)
        events_per_partition.extend(
            count
            for _, count in sessions_df.groupBy(F.spark_partition_id())
            .sum("events")
            .collect()
        )
        return sessions_df

    monkeypatch.setattr(behavior, "sessionize", spy_sessionize)
    traffic = clean(
        Traffic(visits_df, events_df, tables(site_sources=[make_site()]).sites()),
        filters=[],
    )
    usage_df = behavior.count_deduplicated_hits(traffic)
    assert collect_sorted_rows(usage_df, "hits", "counted_hits", "visits") == [
        (12_000, 8000, 4000)
    ]
    assert max(events_per_partition) < 450


def test_cooccurrence_pairs_of_large_overlapping_visits_are_balanced_and_not_shuffled(
    spark, monkeypatch
):
    basket_item_matrix = (
        np.random.default_rng(1).random((20, 2000)).argsort(axis=1) < 1000
    )
    cooccurrence_matrix = basket_item_matrix.T.astype(
        int
    ) @ basket_item_matrix - np.diag(basket_item_matrix.sum(axis=0))
    original_shared_baskets = cooccurrence._shared_baskets
    pairs_per_partition = []

    def spy_shared_baskets(tiles_df):
        pair_count = F.sum(F.size("askers") * F.size("others"))
        pairs_per_partition.extend(
            count
            for _, count in tiles_df.groupBy(F.spark_partition_id())
            .agg(pair_count)
            .collect()
        )
        counts_df = original_shared_baskets(tiles_df)
        assert (
            "Exchange"
            not in str(counts_df._jdf.queryExecution().executedPlan()).partition(
                "Generate"
            )[0]
        )
        return counts_df

    monkeypatch.setattr(cooccurrence, "_shared_baskets", spy_shared_baskets)
    top_pairs_df = cooccurrence.top_companions(
        make_df(
            spark, "basket int, item int", np.argwhere(basket_item_matrix).tolist()
        ),
        10,
    )
    assert collect_sorted_rows(top_pairs_df, "item", "position", "other", "shared") == [
        (item, rank, other_item, cooccurrence_matrix[item, other_item])
        for item, top_items in enumerate(
            np.argsort(-cooccurrence_matrix, kind="stable")[:, :10]
        )
        for rank, other_item in enumerate(top_items, 1)
    ]
    assert (
        len(pairs_per_partition) > 12
        and max(pairs_per_partition) < sum(pairs_per_partition) / 5
    )


def test_long_statement_with_leading_commas_is_not_concatenated(spark, monkeypatch):
    sql_lines = [
        "INSERT INTO `t` VALUES (0,'0','(r)')",
        *(f",({n},'{n}','(r)')" for n in range(1, 100_000)),
        ",(0,NULL,'');",
    ]
    max_lengths = []

    def spy_snapshot(df):
        snapshot_df = snapshot(df)
        max_lengths.extend(
            snapshot_df.agg(F.max(F.length("text"))).first()
            if "text" in df.columns
            else []
        )
        return snapshot_df

    monkeypatch.setattr(dumps, "snapshot", spy_snapshot)
    lines_df = make_df(
        spark,
        "file_name string, line_no bigint, line string",
        [("f", *line) for line in enumerate(sql_lines)],
    )
    actual = dumps.parse_dump_records(lines_df).toArrow().to_pydict()
    assert sorted(zip(actual["identifier"], actual["record"])) == sorted(
        (f"oai:dnet:{n}", "(r)") for n in range(100_000)
    )
    assert max(max_lengths) < 100
