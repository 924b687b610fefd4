"""Visitor behavior within a visit. All functions expect traffic processed by `clean`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.functions.text import is_non_empty
from shelfmeter.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from shelfmeter.operators.cooccurrence import top_companions
from shelfmeter.operators.graphs import page_rank
from shelfmeter.operators.ordering import with_running_aggregates
from shelfmeter.operators.sessions import DOUBLE_CLICK_SECONDS, sessionize
from shelfmeter.operators.skew import salted_join
from shelfmeter.operators.usage import (
    used_item_facts,
    matched_events,
    filter_to_known_visits,
)
from shelfmeter.periods import MONTH
from shelfmeter.settings import DOWNLOAD, OUTLINK, VIEW
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import snapshot

_VISIT_ITEM_KEYS = ["idvisit", *MONTH, "identifier"]


def download_delays(traffic: Traffic) -> DataFrame:
    """Compute exact quantiles of the delay from first view to download, per site and month.

    Also count the visit-item pairs that were `viewed` and those subsequently `downloaded`.
    """
    views = snapshot(_first_views(traffic))
    downloads = traffic.events.filter(F.col("action_type") == DOWNLOAD).select(
        *_VISIT_ITEM_KEYS, "server_time"
    )
    matched_downloads = salted_join(
        downloads, views, _VISIT_ITEM_KEYS, like=traffic.unfiltered_events
    )
    after_view = matched_downloads.filter(F.col("server_time") >= F.col("first_view"))
    delays = after_view.groupBy(*_VISIT_ITEM_KEYS).agg(
        F.min(seconds_between("first_view", "server_time")).alias("delay")
    )

    histogram = snapshot(
        delays.groupBy(*MONTH, "delay").agg(F.count("*").alias("tied"))
    )
    ranked = with_running_aggregates(
        histogram, MONTH, F.floor("delay"), ["delay"], totals={"faster": F.col("tied")}
    )
    download_counts = histogram.groupBy(*MONTH).agg(F.sum("tied").alias("downloaded"))

    def quantile(percent: int) -> Column:
        reaches_percentile = (F.col("faster") + F.col("tied")) * 100 >= F.col(
            "downloaded"
        ) * percent
        return F.min(F.when(reaches_percentile, F.col("delay")))

    by_month = ranked.join(download_counts, list(MONTH)).groupBy(*MONTH, "downloaded")
    quantiles = by_month.agg(
        quantile(50).alias("median_seconds"), quantile(90).alias("p90_seconds")
    )
    view_counts = views.groupBy(*MONTH).agg(F.count("*").alias("viewed"))
    return view_counts.join(quantiles, list(MONTH), "left").fillna({"downloaded": 0})


def _first_views(traffic: Traffic) -> DataFrame:
    views = traffic.events.filter(
        F.col("identifier").isNotNull() & (F.col("action_type") == VIEW)
    )
    return filter_to_known_visits(
        views.groupBy(*_VISIT_ITEM_KEYS).agg(F.min("server_time").alias("first_view")),
        traffic,
    )


def count_deduplicated_hits(
    traffic: Traffic, seconds: int = DOUBLE_CLICK_SECONDS
) -> DataFrame:
    """Count total `hits`, deduplicated `counted_hits` and `visits` per item, month and action type.

    Consecutive hits within `seconds` of each other count once, which is sessionization with a short timeout.
    """
    keys = [*MONTH, "identifier", "action_type"]
    is_item_hit = F.col("identifier").isNotNull() & F.col("action_type").isin(
        VIEW, OUTLINK, DOWNLOAD
    )
    hits = (
        matched_events(traffic)
        .filter(is_item_hit)
        .select(*keys, "idvisit", "idlink_va", "server_time")
        .distinct()
    )
    sessions = sessionize(hits, ["idvisit", *keys], "server_time", seconds)
    return sessions.groupBy(*keys).agg(
        F.sum("events").alias("hits"),
        F.count("*").alias("counted_hits"),
        F.count_if(F.col("session_no") == 1).alias("visits"),
    )


def top_cooccurring_items(traffic: Traffic, k: int = 10) -> DataFrame:
    """Return each item's top `k` co-occurring items on the same site, ranked by shared visits (minimum two)."""
    basket_items = used_item_facts(traffic).select(
        F.struct("idvisit", "idsite").alias("basket"),
        F.struct("identifier", "idsite").alias("item"),
    )
    return top_companions(basket_items, k).select(
        "item.idsite",
        "item.identifier",
        "position",
        F.col("other.identifier").alias("other_identifier"),
        F.col("shared").alias("shared_visits"),
        "similarity",
    )


def navigation_pagerank(traffic: Traffic, iterations: int = 20) -> DataFrame:
    """Compute each item's PageRank `score` on its site's graph of item-to-item transitions within visits."""
    sort_cols = ["server_time", "idlink_va"]
    item_events = matched_events(traffic).filter(is_non_empty("identifier"))
    events = snapshot(
        item_events.select(
            "idvisit", *MONTH, *sort_cols, F.col("identifier").alias("node")
        ).distinct()
    )
    hour = time_bucket("server_time", SECONDS_PER_HOUR)
    previous = {"previous": F.struct(*sort_cols, "node")}
    event_pairs = with_running_aggregates(
        events, ["idvisit", "idsite"], hour, sort_cols, maxima=previous
    ).select(
        "idsite", F.col("previous.node").alias("source"), F.col("node").alias("target")
    )
    transitions = event_pairs.filter(F.col("source") != F.col("target"))
    edges = transitions.groupBy("idsite", "source", "target").agg(
        F.count("*").alias("weight")
    )
    scores = page_rank(
        events.select("idsite", "node").distinct(),
        edges,
        "idsite",
        iterations=iterations,
    )
    return scores.withColumnRenamed("node", "identifier")
