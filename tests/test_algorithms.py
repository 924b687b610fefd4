"""Tests for the generic operators against pure Python reference implementations."""

import math
import random
from collections import Counter
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F

from shelfmeter.operators.cooccurrence import top_companions
from shelfmeter.operators.graphs import connected_components, resolve_chains
from shelfmeter.operators.ordering import with_row_index, with_running_aggregates
from shelfmeter.session import configured
from tests.support import make_df, collect_sorted_rows


def test_running_aggregates_accumulate_across_blocks(spark):
    rng = random.Random(1)
    groups = {"big": rng.choices(range(-9, 99), k=200), "one": [5]}
    rows = [
        (name, 3 * index, value)
        for name, values in groups.items()
        for index, value in enumerate(values)
    ]
    aggregates = {
        "totals": {"total": F.col("value")},
        "maxima": {"peak": F.col("value")},
    }
    shuffled_df = make_df(
        spark, "name string, place int, value int", rng.sample(rows, len(rows))
    )
    result_df = with_running_aggregates(
        shuffled_df, ["name"], F.floor(F.col("place") / 20), ["place"], **aggregates
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == [
        expected
        for values in groups.values()
        for expected in zip(
            [0, *accumulate(values[:-1])], [None, *accumulate(values[:-1], max)]
        )
    ]


def test_row_index_is_contiguous_across_partitions(spark):
    values = [*random.Random(1).sample(range(999), 200), 2**60]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_row_index(
            make_df(spark, "value bigint", zip(values)), [F.desc("value")], "place"
        )
    assert collect_sorted_rows(result_df, "place", "value") == list(
        enumerate(sorted(values, reverse=True))
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(130)]
    cycle = [(200, 201), (201, 202), (202, 200)]
    into_cycle = [(203, 200)]
    into_self_loop = [(300, 301), (301, 301)]
    edges_df = make_df(
        spark, "source int, target int", chain + cycle + into_cycle + into_self_loop
    )
    assert collect_sorted_rows(resolve_chains(edges_df, [])) == [
        *((node, 130, 130 - node, False) for node in range(130)),
        *((node, None, None, True) for node in range(200, 204)),
        (300, 301, 1, False),
        (301, 301, 0, False),
    ]


def test_connected_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(path, path[1:]),
        *((2999, leaf) for leaf in range(2000, 2050)),
        (5000, 5000),
    ]
    edges += [(node, node + 1) for node in range(3000, 3040)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(make_df(spark, "source int, target int", edges))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_top_companions_are_exact_for_any_partition_count(spark, tasks):
    rng = random.Random(4)
    baskets = [
        set(rng.sample(range(40), rng.choice([1, 2, 3, 4, 6, 9]))) for _ in range(60)
    ]
    baskets += [set(range(80)), set(range(20, 70)), set(range(55, 90))]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in sorted(item_counts):
        ranking = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item and count > 1
        )
        for position, (count, other) in enumerate(ranking[:3], 1):
            similarity = -count / math.sqrt(item_counts[item] * item_counts[other])
            expected.append((item, position, other, -count, pytest.approx(similarity)))
    baskets_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket] * 2,
    )
    with configured(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        assert collect_sorted_rows(top_companions(baskets_df, 3)) == expected
