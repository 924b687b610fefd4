"""Item rankings and time series. All functions expect monthly counts per site and identifier.

Windows span the months of one item or site, never all of a site's items, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, sum_if, sum_columns
from shelfmeter.functions.text import is_non_empty
from shelfmeter.functions.times import month_index, month_parts
from shelfmeter.operators.cleaning import NATIONAL, REGIONAL, REPOSITORY
from shelfmeter.operators.ordering import top_k
from shelfmeter.periods import MONTH, YEAR
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.workspace import snapshot

_ITEM_KEYS = ["idsite", "identifier"]


def top_downloaded_items(usage: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` items per site and month by downloads, then views, with their `download_share`."""
    active_items = usage.filter(
        is_non_empty("identifier") & ((F.col("downloads") > 0) | (F.col("views") > 0))
    )
    active_items = snapshot(
        active_items.select(*MONTH, "identifier", "downloads", "views")
    )
    top_items = top_k(
        active_items, MONTH, [F.desc("downloads"), F.desc("views"), "identifier"], k
    )
    totals = active_items.groupBy(*MONTH).agg(F.sum("downloads").alias("all_downloads"))
    share = F.try_divide("downloads", "all_downloads").alias("download_share")
    return top_items.join(totals, list(MONTH)).select(
        *MONTH, "position", "identifier", "downloads", "views", share
    )


def top_trending_items(
    usage: DataFrame, k: int = 5, months: int = 3, min_views: int = 3
) -> DataFrame:
    """Return the top `k` items per site and month by increase in views over their mean for the preceding `months`."""
    lookback_window = (
        Window.partitionBy(*_ITEM_KEYS).orderBy(month_index()).rangeBetween(-months, -1)
    )
    views = F.col("views")
    prior_views = F.col("earlier_views")
    # Scale the increase by the number of months to keep it an integer, so ties compare exactly.
    scaled_increase = views * months - prior_views
    with_prior = usage.withColumn(
        "earlier_views", F.zeroifnull(F.sum(views).over(lookback_window))
    )
    top_items = top_k(
        with_prior.filter((views >= min_views) & (scaled_increase > 0)),
        MONTH,
        [scaled_increase.desc(), "identifier"],
        k,
    )
    return top_items.select(
        *MONTH,
        "position",
        "identifier",
        views,
        prior_views,
        (views - prior_views / months).alias("rise"),
    )


def network_usage(
    usage: DataFrame, sites: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each item's yearly usage across sites, with views by site type and the site with the most views."""
    metrics = sum_columns(settings.metric_names)
    yearly = (
        usage.filter(is_non_empty("identifier"))
        .groupBy(*YEAR, "identifier")
        .agg(*metrics)
    )
    site_types = {
        "repository_views": REPOSITORY,
        "national_views": NATIONAL,
        "regional_views": REGIONAL,
    }
    with_site_type = yearly.join(
        broadcast_if_small(sites.select("idsite", "type")), "idsite"
    )
    return with_site_type.groupBy("year", "identifier").agg(
        F.count("*").alias("sites"),
        *metrics,
        *(
            sum_if(F.col("type") == site_type, "views").alias(name)
            for name, site_type in site_types.items()
        ),
        F.min_by("idsite", F.struct(-F.col("views"), "idsite")).alias("top_site"),
    )


def monthly_series(usage: DataFrame) -> DataFrame:
    """Build a zero-filled monthly series per item, with a running total and three-month moving average of downloads.

    Each series runs from the item's first month to the latest month in the input.
    """
    active = snapshot(
        usage.select(*_ITEM_KEYS, month_index().alias("active"), "views", "downloads")
    )
    next_active = F.lead("active").over(
        Window.partitionBy(*_ITEM_KEYS).orderBy("active")
    )
    intervals = active.withColumns(
        {"next": next_active, "latest": active.agg(F.max("active")).scalar()}
    )
    series = intervals.withColumn(
        "number",
        F.explode(F.sequence("active", F.coalesce(F.col("next") - 1, "latest"))),
    )
    is_active = F.col("number") == F.col("active")
    series = series.withColumns(
        {
            name: F.when(is_active, F.col(name)).otherwise(0)
            for name in ("views", "downloads")
        }
    )

    item_window = Window.partitionBy(*_ITEM_KEYS).orderBy("number")
    return series.withColumns(month_parts("number")).select(
        *_ITEM_KEYS,
        "year",
        "month",
        "views",
        "downloads",
        F.sum("downloads").over(item_window).alias("total_downloads"),
        F.avg("downloads")
        .over(item_window.rowsBetween(-2, 0))
        .alias("avg_downloads_3m"),
    )


def download_growth(usage: DataFrame) -> DataFrame:
    """Compute each site's month-over-month and year-over-year download growth, and count first-time items."""
    is_new = month_index() == F.min(month_index()).over(Window.partitionBy(*_ITEM_KEYS))
    by_month = usage.withColumn("is_new", is_new).groupBy(*MONTH)
    totals = by_month.agg(
        *sum_columns(["downloads"]),
        F.count("*").alias("items"),
        F.count_if("is_new").alias("new_items"),
    )

    def growth_rate(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy("idsite")
            .orderBy(month_index())
            .rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("downloads", F.sum("downloads").over(lag_window)) - 1

    return totals.withColumns(
        {"month_change": growth_rate(1), "year_change": growth_rate(12)}
    )


def download_concentration(usage: DataFrame) -> DataFrame:
    """Compute download concentration metrics per site and year: `gini`, `items_for_half` and `h_index`.

    All three are derived from a histogram of downloads per item. A site with D downloads has at most about
    sqrt(2 D) distinct download counts, so the histogram stays small even when a sorted list of items would be large.
    """
    yearly = usage.groupBy(*YEAR, "identifier").agg(F.sum("downloads").alias("each"))
    downloads_per_item = F.col("each")
    item_count = F.col("tied")
    site_window = Window.partitionBy(*YEAR)
    preceding_window = site_window.orderBy(downloads_per_item.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = yearly.groupBy(*YEAR, downloads_per_item).agg(
        F.count("*").alias("tied")
    )
    histogram = histogram.withColumns(
        {
            "items_above": F.zeroifnull(F.sum(item_count).over(preceding_window)),
            "downloads_above": F.zeroifnull(
                F.sum(item_count * downloads_per_item).over(preceding_window)
            ),
            "total": F.sum(item_count * downloads_per_item).over(site_window),
        }
    )
    items_above = F.col("items_above")
    downloads_above = F.col("downloads_above")
    pairwise_diffs = item_count.cast("double") * (
        downloads_above - downloads_per_item * items_above
    )
    items_needed = F.ceil(
        F.try_divide(F.col("total") - 2 * downloads_above, 2 * downloads_per_item)
    )
    return histogram.groupBy(*YEAR).agg(
        F.sum(item_count).alias("items"),
        F.max("total").alias("downloads"),
        F.try_divide(F.sum(pairwise_diffs) / F.sum(item_count), F.max("total")).alias(
            "gini"
        ),
        F.min(
            F.when(items_needed.between(1, item_count), items_above + items_needed)
        ).alias("items_for_half"),
        F.max(F.least(downloads_per_item, items_above + item_count)).alias("h_index"),
    )
