"""Approximate aggregations using fixed-size sketches, for queries whose exact results would shuffle every row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfmeter.functions.text import is_non_empty
from shelfmeter.operators.robots import with_visit_timing
from shelfmeter.periods import MONTH, YEAR
from shelfmeter.schemas import BIGINT, INT, schema
from shelfmeter.sources.datasets import Dataset
from shelfmeter.workspace import snapshot

# Base-2 logarithms of the sketch sizes, giving standard errors of about 0.8% and 0.4% respectively.
_HLL_BUCKETS_LOG2 = 14
_THETA_ENTRIES_LOG2 = 16

# A large scan produces too many sketches for one task, so they are partially merged across this many tasks first.
_SKETCH_MERGE_PARTITIONS = 256

_VISIT_MEASURES = ["visit_total_actions", "total_time", "avg_action_time"]


def visitor_sketch_table(spark: SparkSession, path: str) -> Dataset:
    """Return the dataset that stores `build_visitor_sketches` output.

    New months can be merged incrementally without rescanning historical visits.
    """
    return Dataset(
        spark,
        path,
        schema(idsite=BIGINT, year=INT, month=INT, sketch=BinaryType()),
        ("year", "month"),
    )


def build_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of visitors per site and month, at most about 16 KB each."""
    sketch = F.hll_sketch_agg(F.xxhash64("idvisitor"), _HLL_BUCKETS_LOG2)
    return visits.groupBy(*MONTH).agg(sketch.alias("sketch"))


def estimate_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate unique `visitors` per site-month, site-year and year using only `build_visitor_sketches` output."""
    grouped = sketches.groupingSets([list(MONTH), list(YEAR), ["year"]], *MONTH)
    estimates = grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")
    )
    scope = F.when(F.col("idsite").isNull(), "network_year").when(
        F.col("month").isNull(), "site_year"
    )
    return estimates.select(
        scope.otherwise("site_month").alias("scope"), *MONTH, "visitors"
    )


def visit_quantiles(
    visits: DataFrame,
    percents: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-site quantiles of actions per visit, visit duration and average time per action.

    The relative rank error is at most 1 / `accuracy`. Visits with no actions or a negative duration are excluded.
    """
    valid_visits = with_visit_timing(visits).filter(
        (F.col("visit_total_actions") > 0) & (F.col("total_time") >= 0)
    )
    fractions = [percent / 100 for percent in percents]
    estimates = [
        F.percentile_approx(F.col(measure).cast("double"), fractions, accuracy).alias(
            measure
        )
        for measure in _VISIT_MEASURES
    ]
    site_stats = valid_visits.groupBy("idsite").agg(
        F.count("*").alias("visits"), *estimates
    )
    measures = site_stats.unpivot(
        ["idsite", "visits"], _VISIT_MEASURES, "measure", "estimates"
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")).alias(
        "percent", "estimate"
    )
    return measures.select("*", by_percent).select(
        "idsite", "measure", "percent", "visits", "estimate"
    )


def find_frequent_items(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all identifiers with at least `min_share` of the events, and none with less than half that share.

    Uses one frequent-items sketch per task instead of a count per item. Tracking 20 / `min_share` items keeps
    the error below 0.25 * `min_share`, so a threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    max_results = F.lit(math.ceil(2 / min_share))
    max_tracked = F.lit(math.ceil(20 / min_share))
    item_events = events.filter(is_non_empty("identifier")).withColumn(
        "merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    )
    partial_sketches = item_events.groupBy("merger").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("identifier"), max_tracked
        ).alias("sketch"),
        F.count("*").alias("events"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, max_results)
    # Spark cannot merge an empty set of sketches. Group by a constant so empty input returns no rows instead.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        top_items.alias("items"), F.sum("events").alias("total_events")
    )
    item_counts = summary.select(
        F.inline("items").alias("identifier", "events"), "total_events"
    )
    return item_counts.filter(
        F.col("events") >= 0.75 * min_share * F.col("total_events")
    )


def estimate_audience_overlap(visits: DataFrame) -> DataFrame:
    """Estimate the size of the visitor intersection and union for each pair of sites.

    Avoids a self-join on visitors by building one theta sketch per site and computing one sketch intersection
    per pair. The cost after the scan depends only on the number of sites.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("idvisitor"), _THETA_ENTRIES_LOG2)
    site_sketches = snapshot(visits.groupBy("idsite").agg(sketch.alias("sketch")))
    higher_site_ids = F.filter("sites", lambda site: site > F.col("site_a"))
    pairs = (
        site_sketches.toDF("site_a", "a")
        .withColumn("sites", site_sketches.agg(F.collect_list("idsite")).scalar())
        .select("site_a", "a", F.explode(higher_site_ids).alias("site_b"))
        .join(site_sketches.toDF("site_b", "b"), "site_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_ENTRIES_LOG2))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "site_a",
        "site_b",
        intersection_size.alias("shared_visitors"),
        union_size.alias("union_visitors"),
    )
