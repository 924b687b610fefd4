"""Entrance, exit, site search and outlink reports. All functions expect traffic processed by `clean`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import sum_columns
from shelfmeter.functions.text import is_non_empty
from shelfmeter.functions.times import SECONDS_PER_HOUR, time_bucket
from shelfmeter.functions.urls import host_name
from shelfmeter.operators.ordering import with_running_aggregates
from shelfmeter.operators.usage import matched_events, filter_to_known_visits
from shelfmeter.periods import MONTH, YEAR
from shelfmeter.settings import DOWNLOAD, OUTLINK, SITE_SEARCH
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import snapshot

_VISIT_KEYS = ["idvisit", *MONTH]
_EVENT_ORDER = ["server_time", "idlink_va"]


def entrances_and_exits(traffic: Traffic) -> DataFrame:
    """Count, per item and month, the visits in which it was the first item (`entrances`) or the last (`exits`).

    `bounces` counts the entrances whose visit included no other item.
    """
    event = F.struct(*_EVENT_ORDER, "identifier")
    agg_exprs = [
        F.min(event)["identifier"].alias("first"),
        F.max(event)["identifier"].alias("last"),
        (F.min("identifier") == F.max("identifier")).alias("bounced"),
    ]
    visits = filter_to_known_visits(
        traffic.events.filter(is_non_empty("identifier"))
        .groupBy(*_VISIT_KEYS)
        .agg(*agg_exprs),
        traffic,
    )
    unpivoted = visits.unpivot(
        [*MONTH, "bounced"], ["first", "last"], "end", "identifier"
    )
    is_entrance = F.col("end") == "first"
    return unpivoted.groupBy(*MONTH, "identifier").agg(
        F.count_if(is_entrance).alias("entrances"),
        F.count_if(~is_entrance).alias("exits"),
        F.count_if(is_entrance & F.col("bounced")).alias("bounces"),
    )


def search_terms(traffic: Traffic) -> DataFrame:
    """Count `searches`, converting searches (`fruitful`) and their `downloads` per site, year and lowercased `term`.

    Each download is attributed to the most recent preceding search in the same visit. Duplicate rows count once.
    """
    term = F.when(F.col("action_type") == SITE_SEARCH, F.lower(F.trim("action_url")))
    searches_and_downloads = matched_events(traffic).filter(
        (term != "") | (F.col("action_type") == DOWNLOAD)
    )
    events = snapshot(
        searches_and_downloads.select(
            *_VISIT_KEYS, *_EVENT_ORDER, term.alias("term")
        ).distinct()
    )

    hour = time_bucket("server_time", SECONDS_PER_HOUR)
    with_prior = with_running_aggregates(
        events,
        _VISIT_KEYS,
        hour,
        _EVENT_ORDER,
        maxima={"earlier_search": _search_event_struct()},
    )
    attributed = with_prior.withColumn(
        "search", F.coalesce(_search_event_struct(), "earlier_search")
    ).dropna(subset="search")
    searches = attributed.groupBy(*YEAR, "search").agg(
        F.count_if(F.col("term").isNull()).alias("downloads")
    )
    return searches.groupBy(*YEAR, "search.term").agg(
        F.count("*").alias("searches"),
        F.count_if(F.col("downloads") > 0).alias("fruitful"),
        *sum_columns(["downloads"])
    )


def _search_event_struct() -> Column:
    return F.when(F.col("term").isNotNull(), F.struct(*_EVENT_ORDER, "term"))


def outlink_hosts(traffic: Traffic) -> DataFrame:
    """Count distinct `visits` and referring `items` per site, year and outlink `host`."""
    outlinks = traffic.events.filter(F.col("action_type") == OUTLINK)
    distinct_outlinks = outlinks.select(
        *_VISIT_KEYS, "identifier", host_name(F.col("action_url")).alias("host")
    ).distinct()
    by_host = filter_to_known_visits(distinct_outlinks, traffic).groupBy(*YEAR, "host")
    return by_host.agg(
        F.count_distinct("idvisit").alias("visits"),
        F.count_distinct("identifier").alias("items"),
    )
