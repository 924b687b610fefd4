"""Reports on items, audiences and reading behavior."""

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.analytics import audience, behavior, counter, items, journeys
from shelfmeter.operators.robots import filter_human_visits
from shelfmeter.queries.identifiers import usage_remapped_sum
from shelfmeter.queries.inputs import clean_traffic
from shelfmeter.queries.usage import usage_by_item
from shelfmeter.sources.tables import Tables


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most downloaded items per site and month, with their share of the site's downloads."""
    return items.top_downloaded_items(usage_remapped_sum(spark, folder))


def trending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five items per site and month by growth in views relative to the previous three months."""
    return items.top_trending_items(usage_by_item(spark, folder))


def network_item_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each item's yearly usage across its repository and the portals."""
    return items.network_usage(
        usage_remapped_sum(spark, folder), Tables(spark, folder).sites()
    )


def item_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled monthly series per item for charting, with cumulative and rolling three-month downloads."""
    return items.monthly_series(usage_by_item(spark, folder))


def site_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Report each site's month-over-month and year-over-year download growth, and its newly used items."""
    return items.download_growth(usage_by_item(spark, folder))


def usage_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each site's yearly downloads are across its items."""
    return items.download_concentration(usage_by_item(spark, folder))


def country_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly usage by visitor country and item country."""
    return audience.usage_by_country_pair(clean_traffic(spark, folder))


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up usage, visits and items at network, site type and site level, by month, by year and overall."""
    return audience.rollup_usage(clean_traffic(spark, folder))


def referrer_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly usage and conversion rates by traffic source and device type."""
    return audience.usage_by_source(clean_traffic(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each site's monthly cohorts of new human visitors."""
    return audience.cohort_retention(
        filter_human_visits(Tables(spark, folder).read("stored_visits"))
    )


def view_to_download_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often item views convert to downloads, and the time to conversion."""
    return behavior.download_delays(clean_traffic(spark, folder))


def double_click_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count each item's hits before and after double-click deduplication, alongside its visit-based count."""
    return behavior.count_deduplicated_hits(clean_traffic(spark, folder))


def counter_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each item's monthly COUNTER investigations and requests, for comparison with publishers' metrics."""
    return counter.counter_metrics(clean_traffic(spark, folder))


def landing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly entrances, exits and bounces per item."""
    return journeys.entrances_and_exits(clean_traffic(spark, folder))


def search_term_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each site's search terms and the searches with no download, which point to gaps in the collection."""
    return journeys.search_terms(clean_traffic(spark, folder))


def outlink_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Report outlink hosts per site and year, showing the traffic that a portal refers to its repositories."""
    return journeys.outlink_hosts(clean_traffic(spark, folder))


def co_used_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten items that most often co-occur with each item in the same visit."""
    return behavior.top_cooccurring_items(clean_traffic(spark, folder))


def item_navigation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's PageRank in its site's item-to-item navigation graph."""
    return behavior.navigation_pagerank(clean_traffic(spark, folder))
