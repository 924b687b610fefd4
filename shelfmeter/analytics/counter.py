"""Item usage metrics following the COUNTER Code of Practice, Release 5, the standard libraries use to compare usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import group_by_hashed_keys
from shelfmeter.functions.text import is_non_empty
from shelfmeter.functions.times import hour_start
from shelfmeter.operators.sessions import DOUBLE_CLICK_SECONDS, sessionize
from shelfmeter.operators.skew import salted_join
from shelfmeter.periods import MONTH
from shelfmeter.settings import DOWNLOAD, OUTLINK, VIEW
from shelfmeter.traffic import Traffic


def counter_metrics(traffic: Traffic) -> DataFrame:
    """Compute total and unique investigations and requests per item and month from cleaned traffic.

    Any view, outlink or download is an investigation, and a download is also a request. When a visitor's
    consecutive clicks on the same link are within 30 seconds of each other, only the last counts. Unique metrics
    count an item once per session, which COUNTER defines as one visitor in one clock hour.
    """
    visit_keys = traffic.visit_key(MONTH)
    item_keys = [*MONTH, "identifier"]
    visitors = group_by_hashed_keys(
        traffic.visits, visit_keys, F.min("idvisitor").alias("idvisitor")
    )
    events = traffic.events.filter(
        is_non_empty("identifier") & F.col("action_type").isin(VIEW, OUTLINK, DOWNLOAD)
    )
    hits = salted_join(events, visitors, visit_keys, like=traffic.unfiltered_events)

    clicks = sessionize(
        hits,
        ["idvisitor", *item_keys, "action_type", "action_url"],
        "server_time",
        DOUBLE_CLICK_SECONDS,
    )
    sessions = clicks.groupBy(*item_keys, "idvisitor", hour_start("last_time")).agg(
        F.count("*").alias("investigations"),
        F.count_if(F.col("action_type") == DOWNLOAD).alias("requests"),
    )
    return sessions.groupBy(*item_keys).agg(
        F.sum("investigations").alias("total_item_investigations"),
        F.count("*").alias("unique_item_investigations"),
        F.sum("requests").alias("total_item_requests"),
        F.count_if(F.col("requests") > 0).alias("unique_item_requests"),
    )
