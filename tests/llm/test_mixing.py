import math
import random
from collections import Counter, defaultdict

import pytest

from shelfmeter.llm import tables
from shelfmeter.llm.mixing import (
    MixConfig,
    cyclic_weights,
    weights_from_table,
    mix_documents,
    plan_mix,
)
from shelfmeter.llm.queries import TRAINING_MIX
from tests.llm.brute_force import split_words
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support import executed_plans, make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    counts = {"": 2600, "Z": 1800, "a": 3000, "b": 30, "ｘ": 1100, "𝒳": 400, None: 1500}
    rows = [
        (source, "w " * round(rng.lognormvariate(3, 1)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [("a", text) for text in EDGE_CASE_TEXTS]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def plan(spark, corpus) -> list:
    return sorted(plan_mix(make_df(spark, SCHEMA, corpus), TRAINING_MIX).collect())


def index_by_source(plan: list) -> dict:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_caps_targets_at_twice_source_size_and_redistributes_excess_by_weight(spark):
    sizes = {"B": 10, "a": 60, "b": 100, "c": 0, None: 230}
    rows = [(n, source, "w") for source, size in sizes.items() for n in range(size)] + [
        (0, "c", None)
    ]
    plan_df = plan_mix(make_df(spark, SCHEMA, rows), TRAINING_MIX)
    assert collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 230, pytest.approx(460 * 2 / 3), 307),
        ("B", 10, 20, 20),
        ("a", 60, 120, 120),
        ("b", 100, pytest.approx(460 / 3), 153),
        ("c", 0, 0, 0),
    ]


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(plan):
    tilts = []
    for rows in index_by_source(plan).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        if uncapped_tilts := [
            math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2
        ]:
            assert uncapped_tilts == pytest.approx(
                [uncapped_tilts[0]] * len(uncapped_tilts)
            )
            tilts.append(uncapped_tilts[0])
    assert min(tilts) < 0 < max(tilts)


def test_rounded_copy_counts_approximate_targets_and_sampling_rates(corpus, plan):
    assert [row.size for row in plan] == [len(split_words(text)) for *_, text in corpus]
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    assert all(row.taken == row.copies * row.size for row in plan)
    for rows in index_by_source(plan).values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
    for bucket in range(4):
        errors = [
            row.copies - row.rate for row in plan if int(row.rate % 1 * 4) == bucket
        ]
        assert abs(sum(errors)) < 0.05 * len(errors)


def test_mix_matches_plan_with_reordered_input_and_broadcast_disabled(
    spark, corpus, plan, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTE_LIMIT", -1)
    mixed_df = mix_documents(
        make_df(spark, SCHEMA, corpus[::-1]).repartition(5), TRAINING_MIX
    )
    assert Counter(collect_sorted_rows(mixed_df)) == +Counter(
        {corpus[row.doc_id]: row.copies for row in plan}
    )


def test_plan_handles_weights_table_and_oversized_document(spark):
    rows = [
        (1, "huge", "w " * 1_000_000),
        (2, "huge", "w"),
        (3, "unlisted", "w w"),
        (None, "twice", "w"),
        (None, "twice", "w"),
    ]
    weights = make_df(
        spark,
        "source string, weight double",
        [("huge", 0.5), ("huge", 0.5), ("twice", 1.0), ("absent", 9.0)],
    )
    plan_df = plan_mix(
        make_df(spark, SCHEMA, rows),
        MixConfig(weights_from_table(weights), volume=2.9, max_copies=3),
    )
    assert collect_sorted_rows(
        plan_df.where("doc_id IS DISTINCT FROM 2"), "doc_id", "copies"
    ) == [
        (None, 3),
        (None, 3),
        (1, 3),
        (3, 0),
    ]


def test_mix_uses_no_python_udfs_or_rdds(spark, corpus):
    with executed_plans(spark) as plans:
        mix_documents(make_df(spark, SCHEMA, corpus[::50]), TRAINING_MIX).collect()
    assert len(plans) > 5 and not any(
        marker in plan_text
        for plan_text in plans
        for marker in ("Python", "InArrow", "InPandas", "RDD")
    )


def test_rejects_invalid_mix_config():
    for options in ({"volume": -1}, {"max_copies": 0}):
        with pytest.raises(ValueError):
            MixConfig(cyclic_weights([1]), **options)
