"""Suspicious traffic analysis: robot threshold sweeps, volume anomalies and items inflated by a single visitor."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.frames import sum_if, sum_columns
from shelfmeter.functions.times import date_of
from shelfmeter.operators.cleaning import clean, drop_assets
from shelfmeter.operators.robots import with_visit_timing
from shelfmeter.operators.usage import visit_totals, weighted_facts
from shelfmeter.periods import MONTH, YEAR
from shelfmeter.settings import DOWNLOAD, DEFAULT_SETTINGS, Settings
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import snapshot


def sweep_robot_thresholds(
    traffic: Traffic,
    free_actions: Sequence[int] = (5, 10, 20),
    action_limits: Sequence[int] = (50, 100, 200),
    min_seconds: Sequence[int] = (1, 2, 5),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute `human_visits` and metrics for each registered site and combination of thresholds.

    A visit is human if it has at most `free_actions` actions, or fewer than `action_limit` with an average
    action time above `min_seconds`. Visits are pre-aggregated by the strictest thresholds they pass, so the
    traffic is read once and only the small aggregate is exploded across the combinations.
    """
    traffic = clean(traffic, settings, [drop_assets])
    visit_key = traffic.visit_key(MONTH)
    metrics = settings.metric_names
    actions = F.col("visit_total_actions")
    avg_time = F.col("avg_action_time")
    bucket_cols = {
        "least_free": F.coalesce(
            *(F.when(actions <= value, value) for value in sorted(free_actions))
        ),
        "least_limit": F.coalesce(
            *(F.when(actions < value, value) for value in sorted(action_limits))
        ),
        "most_seconds": F.coalesce(
            *(
                F.when(avg_time > value, value)
                for value in sorted(min_seconds, reverse=True)
            )
        ),
    }
    visits = (
        with_visit_timing(traffic.visits)
        .withColumns(bucket_cols)
        .groupBy(*visit_key, *bucket_cols)
    )
    visits = visits.agg(F.count("*").alias("human_visits")).join(
        visit_totals(traffic, settings), visit_key, "left"
    )
    buckets = visits.groupBy("idsite", *bucket_cols).agg(
        *sum_columns(["human_visits"]),
        *(F.sum(F.col(name) * F.col("human_visits")).alias(name) for name in metrics),
    )

    thresholds = ["free_actions", "action_limit", "min_seconds"]
    combinations = [
        F.struct(*(F.lit(value).alias(name) for name, value in zip(thresholds, values)))
        for values in sorted(set(product(free_actions, action_limits, min_seconds)))
    ]
    is_human = (F.col("least_free") <= F.col("free_actions")) | (
        (F.col("least_limit") <= F.col("action_limit"))
        & (F.col("most_seconds") >= F.col("min_seconds"))
    )
    grid = (
        traffic.sites.select("idsite")
        .join(buckets, "idsite", "left")
        .select("*", F.inline(F.array(*combinations)))
    )
    counts = [sum_if(is_human, name).alias(name) for name in ["human_visits", *metrics]]
    return grid.groupBy(*thresholds, "idsite").agg(*counts)


def detect_volume_anomalies(
    events: DataFrame, history_days: int = 28, spike: float = 6, drop: float = -3
) -> DataFrame:
    """Find dates on which a site's event count is an outlier against its median over the previous `history_days`.

    `score` is the deviation from that median divided by the window's median absolute deviation (floored at 1).
    """
    by_site_date = events.groupBy("idsite", date_of("server_time").alias("date"))
    active_days = by_site_date.agg(F.count_distinct("idlink_va").alias("events"))
    gap_end = F.date_sub(
        F.lead("date").over(Window.partitionBy("idsite").orderBy("date")), 1
    )
    daily_counts = (
        active_days.withColumn("until", F.coalesce(gap_end, "date"))
        .withColumn("event_date", F.explode(F.sequence("date", "until")))
        .withColumn(
            "events",
            F.when(F.col("event_date") == F.col("date"), F.col("events")).otherwise(0),
        )
    )
    history_window = (
        Window.partitionBy("idsite")
        .orderBy("event_date")
        .rowsBetween(-history_days, -1)
    )
    baseline = F.col("baseline")
    score = F.col("score")
    return (
        daily_counts.withColumn(
            "history", F.collect_list("events").over(history_window)
        )
        .filter(F.size("history") == history_days)
        .withColumn("baseline", _median(F.col("history"), history_days))
        .withColumn(
            "spread",
            _median(
                F.transform("history", lambda count: F.abs(count - baseline)),
                history_days,
            ),
        )
        .withColumn(
            "score", (F.col("events") - baseline) / F.greatest("spread", F.lit(1.0))
        )
        .withColumn("kind", F.when(score > spike, "spike").when(score < drop, "drop"))
        .filter(F.col("kind").isNotNull())
        .select("idsite", "event_date", "events", "baseline", "spread", "score", "kind")
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (F.get(sorted_values, (size - 1) // 2) + F.get(sorted_values, size // 2)) / 2


def detect_inflated_items(
    traffic: Traffic, min_visits: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Find items in cleaned traffic where one visitor accounts for over `min_share` of a year's download visits."""
    item_key = [*YEAR, "identifier"]
    downloads = Traffic(
        traffic.visits,
        traffic.events.filter(F.col("action_type") == DOWNLOAD),
        traffic.sites,
    )
    facts = weighted_facts(downloads, visit_columns=["idvisitor"])
    visits = snapshot(facts.select(*item_key, "idvisit", "idvisitor").distinct())
    repeat_visitors = (
        visits.groupBy(*item_key, "idvisitor")
        .agg(F.count("*").alias("visits"))
        .filter(F.col("visits") >= min_visits)
    )
    top_visitors = repeat_visitors.groupBy(*item_key).agg(
        F.min_by("idvisitor", F.struct(-F.col("visits"), "idvisitor")).alias(
            "top_visitor"
        ),
        F.max("visits").alias("top_visits"),
    )
    totals = visits.groupBy(*item_key).agg(
        F.count_distinct("idvisit").alias("download_visits")
    )
    shares = totals.join(top_visitors, item_key).withColumn(
        "top_share", F.col("top_visits") / F.col("download_visits")
    )
    return shares.filter(F.col("top_share") > min_share)
