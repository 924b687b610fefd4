"""Compare sketch estimates with exact results and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfmeter.analytics import sketches
from shelfmeter.models.classification import fit_classifier, predicted_probability
from shelfmeter.models.forecast import daily_visits, forecast_visits
from shelfmeter.models.recommendations import recommend_items
from shelfmeter.models.segments import FEATURES, segment_visits
from shelfmeter.queries import estimates
from tests.support import make_df, read_table, collect_sorted_rows, fetch_sql_rows


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def compute_roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    negatives = sorted(score for label, score in labeled_scores if not label)
    concordant_counts = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in labeled_scores
        if label
    ]
    return sum(concordant_counts) / len(concordant_counts) / len(negatives)


def test_unique_visitor_estimates_are_within_five_percent(spark, sample):
    exact = fetch_sql_rows(
        sample,
        """SELECT idsite, year, month, count(DISTINCT idvisitor) FROM judged_visits WHERE is_human
           GROUP BY GROUPING SETS ((idsite, year, month), (idsite, year), (year))""",
    )
    actual = {
        row[1:4]: row.visitors
        for row in estimates.approx_unique_visitors(spark, sample).collect()
    }
    assert actual == {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact}


def test_audience_overlap_covers_every_pair_of_sites(spark, awkward):
    sql = "SELECT idsite, list(idvisitor) FROM judged_visits WHERE is_human GROUP BY ALL ORDER BY idsite"
    audiences = [
        (idsite, set(visitors))
        for idsite, visitors in fetch_sql_rows(awkward.folder, sql)
    ]
    pairs = combinations(sorted(audiences), 2)
    expected = [
        (a, b, len(visitors_a & visitors_b), len(visitors_a | visitors_b))
        for (a, visitors_a), (b, visitors_b) in pairs
    ]
    assert (
        collect_sorted_rows(estimates.approx_audience_overlap(spark, awkward.folder))
        == expected
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    def make_site_visits(idsite: int, start: int, stop: int):
        columns = [
            f"{idsite}L AS idsite",
            "2024 AS year",
            f"{idsite} AS month",
            "string(id) AS idvisitor",
        ]
        return spark.range(start, stop).selectExpr(*columns)

    visits = make_site_visits(1, 0, 400_000).union(
        make_site_visits(2, 300_000, 600_000)
    )
    (overlap,) = sketches.estimate_audience_overlap(visits).collect()
    assert overlap[2:] == pytest.approx((100_000, 600_000), abs=0.03 * 600_000)
    merged = sketches.estimate_unique_visitors(
        sketches.build_visitor_sketches(visits)
    ).filter("scope = 'network_year'")
    assert merged.first().visitors == pytest.approx(600_000, rel=0.05)

    identifier_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 999 = 1 THEN 'just in' WHEN id % 2001 = 2 THEN 'just out'
              ELSE string(id) END"""
    frequent_items = sketches.find_frequent_items(
        spark.range(1_000_000).select(F.expr(identifier_expr).alias("identifier"))
    )
    assert dict(
        collect_sorted_rows(frequent_items, "identifier", "events")
    ) == pytest.approx({"hot": 333_334, "just in": 1002}, abs=500)


def test_frequent_items_are_within_error_bounds_on_sample_data(spark, sample):
    sql = "SELECT identifier, count(*) FROM identified_events WHERE identifier <> '' GROUP BY ALL"
    exact = dict(fetch_sql_rows(sample, sql))
    total = sum(exact.values())
    actual = estimates.approx_heavy_items(spark, sample).collect()
    assert {row.identifier for row in actual} >= {
        item for item, events in exact.items() if events >= 0.001 * total
    }
    for row in actual:
        assert row.total_events == total and exact[row.identifier] >= 0.0005 * total
        assert abs(row.events - exact[row.identifier]) <= 0.0005 * total


def test_visit_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    measures = ["visit_total_actions", "total_time", "avg_action_time"]
    agg_exprs = ", ".join(f"list_sort(list({measure}))" for measure in measures)
    sql = f"SELECT idsite, {agg_exprs} FROM judged_visits WHERE visit_total_actions > 0 AND total_time >= 0 GROUP BY ALL"
    exact = {
        (row[0], measure): values
        for row in fetch_sql_rows(sample, sql)
        for measure, values in zip(measures, row[1:])
    }
    actual = estimates.approx_visit_quantiles(spark, sample).collect()
    assert len(actual) == 4 * len(exact)
    for row in actual:
        values = exact[row.idsite, row.measure]
        min_rank = bisect_left(values, row.estimate) + 1
        max_rank = bisect_right(values, row.estimate)
        tolerance = 0.002 * len(values) + 1
        assert row.visits == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percent * len(values) / 100
            <= max_rank + tolerance
        )


def test_robot_classifier_meets_auc_threshold_on_test_split(spark, sample, caplog):
    with caplog.at_level("INFO", "shelfmeter"):
        visits = estimates.robot_classifier(spark, sample).collect()
    stored_visit_ids = {row["idvisit"] for row in read_table(sample, "stored_visits")}
    assert sorted(row.idvisit for row in visits) == sorted(stored_visit_ids)
    assert all(0 <= row.robot_score <= 1 for row in visits)
    assert (
        compute_roc_auc(
            [(row.is_robot, row.robot_score) for row in visits if row.split == "test"]
        )
        >= 0.85
    )
    assert "fixed rule" in caplog.text


def test_robot_scores_ignore_test_labels_and_duplicate_rows(spark, awkward, tables):
    original = estimates.robot_classifier(spark, awkward.folder).collect()
    labeled_rows = [row for row in original if row.is_robot is not None]
    flipped_labels = [
        {"idvisit": row.idvisit, "is_robot": row.is_robot != (row.split == "test")}
        for row in labeled_rows
    ]
    stored = {
        name: read_table(awkward.folder, name)
        for name in ("stored_visits", "stored_events")
    }
    modified_data = tables(
        visit_labels=flipped_labels,
        **{name: rows + rows[:100] for name, rows in stored.items()},
    )
    scores = {
        row.idvisit: row.robot_score
        for row in estimates.robot_classifier(spark, modified_data.folder).collect()
    }
    assert scores == pytest.approx(
        {row.idvisit: row.robot_score for row in original}, abs=1e-9
    )


def test_conversions_are_predicted_better_than_chance(spark, sample):
    actual = collect_sorted_rows(estimates.conversion_propensity(spark, sample))
    sql = """SELECT DISTINCT idsite, year, month, idvisit, identifier, conversions = 1 FROM facts
             WHERE views = 1 AND make_date(year, month, 1) >= DATE '2024-09-01'"""
    assert [row[:-1] for row in actual] == sorted(fetch_sql_rows(sample, sql))
    assert (
        all(0 <= row[-1] <= 1 for row in actual)
        and compute_roc_auc([row[-2:] for row in actual]) >= 0.6
    )


def test_classifier_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    examples = spark.range(40).selectExpr(
        "id % 2 = 0 AS even", "id % 2 AS rest", "nullif(id % 3, 0) AS kind"
    )
    predictions = fit_classifier(examples, "even", ["rest"], ["kind"]).transform(
        examples
    )
    assert collect_sorted_rows(
        predictions.select("even", predicted_probability() > 0.5).distinct()
    ) == [(False, False), (True, True)]


def test_five_segments_explain_most_of_the_variance(spark, sample):
    actual = np.array(collect_sorted_rows(estimates.visit_segments(spark, sample)))
    sql = """SELECT idvisit, ln(1 + count(*)), ln(1 + epoch(max(server_time) - min(server_time))),
                    count(*) FILTER (type = 1) / count(*), count(*) FILTER (type = 3) / count(*)
             FROM log_events LEFT JOIN log_actions ON idaction = idaction_url GROUP BY ALL"""
    np.testing.assert_allclose(
        actual[:, :5], sorted(fetch_sql_rows(sample, sql)), rtol=1e-12
    )
    scaled_features = actual[:, 1:5] / actual[:, 1:5].std(axis=0)
    segments = actual[:, 5]
    assert set(segments) == set(range(5))
    within_cluster_variance = sum(
        scaled_features[segments == segment].var(axis=0).sum()
        * (segments == segment).mean()
        for segment in range(5)
    )
    assert within_cluster_variance <= 0.4 * scaled_features.var(axis=0).sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_each_distinct_profile_gets_own_segment_at_low_cardinality(spark, different):
    rows = [
        (idvisit, float(idvisit % different), 1.0, 0.0, 0.0) for idvisit in range(40)
    ]
    profiles = make_df(
        spark,
        ", ".join(["idvisit long", *(f"{name} double" for name in FEATURES)]),
        rows,
    )
    segments = dict(
        collect_sorted_rows(segment_visits(profiles, restarts=1), "log_size", "segment")
    )
    assert sorted(segments.values()) == list(range(different))


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    sql = """SELECT DISTINCT idvisitor, identifier, make_date(year, month, 1) < DATE '2024-09-01' FROM facts
             WHERE identifier <> '' AND views + outlinks + downloads > 0"""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(list)
    for visitor, item, is_train in fetch_sql_rows(folder, sql):
        (train_items if is_train else test_items)[visitor].add(item)
    for row in (
        estimates.item_recommendations(spark, folder)
        .orderBy("position")
        .toArrow()
        .to_pylist()
    ):
        recommendations[row["idvisitor"]].append((row["score"], row["identifier"]))
    assert recommendations.keys() == train_items.keys()

    visitor_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(
        visitor_counts, key=lambda item: (-visitor_counts[item], item)
    )
    hits = baseline_hits = 0
    for visitor, scored_items in recommendations.items():
        scores, items = zip(*scored_items)
        assert len(set(items) - train_items[visitor]) == len(items) == 10
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        baseline = [
            item
            for item in popular_items[: 10 + len(train_items[visitor])]
            if item not in train_items[visitor]
        ][:10]
        hits += not test_items[visitor].isdisjoint(items)
        baseline_hits += not test_items[visitor].isdisjoint(baseline)
    assert hits > baseline_hits


def test_recommends_only_unseen_items_when_few_remain(spark):
    seen_items = {"most": range(27), "nearly all": range(29), "all": range(30)}
    rows = [
        (visitor, len(items), 1, f"{item:02}")
        for visitor, items in seen_items.items()
        for item in items
    ]
    recommendations = recommend_items(
        make_df(
            spark,
            "idvisitor string, idvisit long, idsite long, identifier string",
            rows,
        ),
        k=2,
    )
    assert collect_sorted_rows(recommendations, "idvisitor", "identifier") == [
        ("most", "27"),
        ("most", "28"),
        ("nearly all", "29"),
    ]


def test_recommends_next_most_popular_site_items_when_top_items_are_seen(spark):
    rows = [
        (f"reader {n}", 1, f"own {item:02}")
        for item in range(40)
        for n in range(40 - item)
    ]
    rows += [
        (f"other {n}", 2, f"foreign {item}") for item in range(10) for n in range(50)
    ]
    rows += [("regular", 1, f"own {item:02}") for item in range(25)]
    recommendations = recommend_items(
        make_df(spark, "idvisitor string, idsite long, identifier string", rows), k=3
    )
    actual = collect_sorted_rows(
        recommendations.filter("idvisitor = 'regular'"),
        "position",
        "identifier",
        "score",
    )
    assert actual == [
        (n + 1, f"own {25 + n}", pytest.approx(0.8 * (15 - n) / (820 + 25)))
        for n in range(3)
    ]


def test_forecast_outperforms_four_week_mean_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    sql = "SELECT idsite, server_time::DATE, count(DISTINCT idvisit) FROM stored_events GROUP BY ALL"
    volumes = Counter(
        {
            (idsite, day.toordinal()): volume
            for idsite, day, volume in fetch_sql_rows(folder, sql)
        }
    )
    start = max(day for _, day in volumes) - 27
    forecasts = estimates.site_volume_forecast(spark, folder).collect()
    assert len(forecasts) == 28 * len(
        {idsite for idsite, day in volumes if day < start}
    )
    for row in forecasts:
        assert (
            row.actual == volumes[row.idsite, row.event_date.toordinal()]
            and row.forecast >= 0
        )
        assert row.baseline == pytest.approx(
            sum(volumes[row.idsite, day] for day in range(start - 28, start)) / 28
        )
    assert sum(abs(row.forecast - row.actual) for row in forecasts) < sum(
        abs(row.baseline - row.actual) for row in forecasts
    )


def test_forecast_does_not_leak_future_data(awkward):
    volumes = daily_visits(awkward.read("stored_events"))
    start = date(2024, 3, 2)
    history = volumes.filter(F.col("event_date") < start)
    assert collect_sorted_rows(forecast_visits(volumes, start)) == collect_sorted_rows(
        forecast_visits(history, start)
    )
