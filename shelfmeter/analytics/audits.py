"""Data quality audits for events dropped or double-counted between the tracker and the published statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, sum_columns, union_all
from shelfmeter.functions.times import date_of
from shelfmeter.functions.urls import file_suffix, is_asset, is_thumbnail
from shelfmeter.operators.cleaning import clean, drop_assets, identify_items
from shelfmeter.operators.extract import (
    extract_events,
    visits_by_last_action,
    visits_by_month,
)
from shelfmeter.operators.ordering import with_row_index
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.operators.skew import salted_join
from shelfmeter.operators.usage import usage_counts, visit_totals
from shelfmeter.periods import DAY, MONTH
from shelfmeter.settings import DOWNLOAD, DEFAULT_SETTINGS, Settings
from shelfmeter.traffic import Logs, Traffic
from shelfmeter.workspace import checkpoint

# Events per arrival batch: enough for the median to tolerate a few bad dates, but few enough to arrive close together.
_LOADS_PER_BATCH = 16


def event_funnel(traffic: Traffic, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count stored `events` per site, month and `outcome`: the first filter that drops them, or 'counted'."""
    visit_keys = traffic.visit_key(MONTH)
    has_metric = F.col("action_type").isin(
        [metric.action_type for metric in settings.event_metrics]
    )
    event_outcome = (
        F.when(is_asset(F.col("action_url"), settings.asset_pattern), "asset")
        .when(F.col("identifier").isNull(), "no_identifier")
        .when(has_metric, "counted")
        .otherwise("no_metric")
    )
    events = identify_items(traffic.events, traffic.sites, keep_unregistered=True)
    counts = events.groupBy(
        *visit_keys, "registered", event_outcome.alias("own_outcome")
    ).agg(F.count("*").alias("events"))
    human_flags = (
        with_human_flag(traffic.visits, settings)
        .groupBy(*visit_keys)
        .agg(F.bool_or("is_human").alias("is_human"))
    )
    outcome = (
        F.when(~F.col("registered"), "unknown_site")
        .when(F.col("is_human").isNull(), "no_visit")
        .when(~F.col("is_human"), "robot")
        .otherwise(F.col("own_outcome"))
    )
    funnel = (
        counts.join(human_flags, visit_keys, "left")
        .groupBy(*MONTH, outcome.alias("outcome"))
        .agg(*sum_columns(["events"]))
    )
    return funnel.withColumn(
        "share", F.col("events") / F.sum("events").over(Window.partitionBy(*MONTH))
    )


def extract_losses(logs: Logs) -> DataFrame:
    """Count logged `events` and their `visits` per site, date and daily load `outcome`: a drop reason or 'usable'."""
    action_loss = F.when(F.col("name").isNull(), "null_name").when(
        is_thumbnail(F.col("name")), "thumbnail"
    )
    actions = logs.actions.select(
        "idaction",
        F.col("idaction").alias("idaction_url"),
        action_loss.alias("action_loss"),
    )
    loss_reason = (
        F.when(F.col("idaction_url").isNull(), "no_action_id")
        .when(F.col("idaction").isNull(), "unknown_action")
        .otherwise(F.col("action_loss"))
    )
    counts = (
        salted_join(logs.events, actions, ["idaction_url"], "left")
        .groupBy(
            "idvisit",
            "idsite",
            date_of("server_time").alias("event_date"),
            loss_reason.alias("loss"),
        )
        .agg(F.count("*").alias("events"))
    )
    visits = logs.visits.select(
        "idvisit", "idsite", date_of("visit_last_action_time").alias("ended")
    )
    visit_loss = F.when(F.col("ended").isNull(), "no_visit").when(
        F.col("ended") != F.col("event_date"), "other_day"
    )
    outcome = F.coalesce("loss", visit_loss.otherwise("usable")).alias("outcome")
    by_outcome = counts.join(visits, ["idvisit", "idsite"], "left").groupBy(
        "idsite", "event_date", outcome
    )
    return by_outcome.agg(*sum_columns(["events"]), F.count("*").alias("visits"))


def duplicate_visit_inflation(traffic: Traffic) -> DataFrame:
    """Compare counts in cleaned traffic with and without duplicate visit rows, per site and month."""
    visit_keys = traffic.visit_key(MONTH)
    row_count = F.col("copies")
    visits = traffic.visits.groupBy(*visit_keys).agg(F.count("*").alias("copies"))
    agg_exprs = []
    for name in ("facts", "views", "downloads"):
        agg_exprs += [
            F.sum(F.col(name) * row_count).alias(name),
            F.sum(name).alias(f"unique_{name}"),
        ]
    by_month = visit_totals(traffic).join(visits, visit_keys).groupBy(*MONTH)
    totals = by_month.agg(
        *agg_exprs, F.count_if(row_count > 1).alias("repeated_visits")
    )
    return totals.withColumn("inflation", F.col("facts") / F.col("unique_facts"))


def usage_without_visit(
    traffic: Traffic, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate, per site and month, the usage that is excluded because it has no matching visit in that month.

    `cause` indicates whether the visit was never stored, or is stored in another month as a human or robot visit.
    """
    traffic = clean(traffic, settings, [drop_assets])
    month = F.struct("year", "month")
    visit_months = with_human_flag(traffic.visits, settings).groupBy(
        "idvisit", "idsite"
    )
    visit_months = visit_months.agg(
        F.collect_set(month).alias("months"), F.bool_or("is_human").alias("is_human")
    )
    totals = visit_totals(traffic, settings).join(
        visit_months, ["idvisit", "idsite"], "left"
    )
    unmatched = totals.filter(~F.array_contains("months", month).eqNullSafe(True))
    cause = F.when(F.col("is_human"), "human_elsewhere").when(
        ~F.col("is_human"), "robot_elsewhere"
    )
    by_cause = unmatched.groupBy(*MONTH, cause.otherwise("never_stored").alias("cause"))
    return by_cause.agg(
        F.count("*").alias("visits"), *sum_columns(settings.metric_names)
    )


def reconcile_day_and_month_loads(
    logs: Logs, sites: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return items whose counts from a monthly load differ from the sum of their counts from daily loads."""
    events = extract_events(logs)
    metrics = settings.metric_names
    loads = {
        "month": (MONTH, visits_by_month(logs)),
        "day": (DAY, visits_by_last_action(logs)),
    }
    counts = union_all(
        usage_counts(
            clean(Traffic(visits, events, sites), settings), settings, grain
        ).withColumnsRenamed({name: f"{load}_{name}" for name in metrics})
        for load, (grain, visits) in loads.items()
    )
    metric_cols = [f"{load}_{name}" for name in metrics for load in loads]
    totals = (
        counts.groupBy(*MONTH, "identifier")
        .agg(*sum_columns(metric_cols))
        .fillna(0, metric_cols)
    )
    monthly, daily = (
        F.array(*(f"{load}_{name}" for name in metrics)) for load in loads
    )
    return totals.filter(monthly != daily)


def find_load_gaps(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Find each site's date ranges with no events, up to the archive's last date, and count `visits` ending in each."""
    event_dates = checkpoint(
        events.select("idsite", date_of("server_time").alias("date")).distinct()
    )
    next_date = F.lead("date").over(Window.partitionBy("idsite").orderBy("date"))
    date_bounds = event_dates.withColumns(
        {"next_date": next_date, "last_date": event_dates.agg(F.max("date")).scalar()}
    )
    start = F.date_add("date", 1)
    end = F.coalesce(F.date_sub("next_date", 1), "last_date")
    gaps = checkpoint(
        date_bounds.filter(start <= end).select(
            "idsite",
            start.alias("gap_start"),
            end.alias("gap_end"),
            F.datediff(end, "date").alias("days"),
            F.col("next_date").isNull().alias("ongoing"),
        )
    )
    # Explode each gap into one row per date to turn the range join into an equi-join.
    gap_dates = gaps.select(
        "idsite",
        "gap_start",
        F.explode(F.sequence("gap_start", "gap_end")).alias("date"),
    )
    visit_end_dates = visits.select(
        "idsite", "idvisit", date_of("visit_last_action_time").alias("date")
    )
    by_gap = visit_end_dates.join(
        broadcast_if_small(gap_dates), ["idsite", "date"]
    ).groupBy("idsite", "gap_start")
    with_counts = gaps.join(
        by_gap.agg(F.count_distinct("idvisit").alias("visits")),
        ["idsite", "gap_start"],
        "left",
    )
    return with_counts.fillna({"visits": 0})


def arrival_delays(events: DataFrame) -> DataFrame:
    """Count logged `events` per site and `days_late`, with the cumulative share of the site's events in `arrived`.

    The log has no arrival timestamps, but ids increase in arrival order. Consecutive events are grouped into batches,
    and an event's delay is the number of days from its own date to the median date of the previous batch.
    """
    event_dates = events.select(
        "idlink_va", "idsite", date_of("server_time").alias("date")
    )
    batched = with_row_index(event_dates, ["idlink_va"], "place").withColumn(
        "wave", F.floor(F.col("place") / _LOADS_PER_BATCH)
    )
    median_date = F.get(
        F.sort_array(F.collect_list("date")), (_LOADS_PER_BATCH - 1) // 2
    ).alias("today")
    arrivals = batched.join(
        batched.groupBy((F.col("wave") + 1).alias("wave")).agg(median_date),
        "wave",
        "left",
    )
    days_late = F.greatest(F.datediff("today", "date"), F.lit(0)).alias("days_late")
    delays = arrivals.groupBy("idsite", days_late).agg(F.count("*").alias("events"))
    window = Window.partitionBy("idsite")
    return delays.withColumn(
        "arrived",
        F.sum("events").over(window.orderBy("days_late"))
        / F.sum("events").over(window),
    )


def find_visit_inconsistencies(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Validate logged visit summaries against their events, returning one row per visit and `problem`."""
    event_stats = events.groupBy("idvisit").agg(
        F.count("*").alias("events"),
        F.array(F.min("idsite"), F.max("idsite")).alias("site_range"),
        F.array(F.min("server_time"), F.max("server_time")).alias("time_range"),
    )
    has_visit = F.col("idsite").isNotNull()
    has_events = F.col("events").isNotNull()
    declared_times = F.array("visit_first_action_time", "visit_last_action_time")
    checks = {
        "no_visit_row": ~has_visit,
        "no_events": ~has_events,
        "site_mismatch": has_visit
        & (F.col("site_range") != F.array("idsite", "idsite")),
        "count_mismatch": has_visit
        & has_events
        & ~F.col("visit_total_actions").eqNullSafe(F.col("events")),
        "time_mismatch": has_visit & (F.col("time_range") != declared_times),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, problem) for problem, failed in checks.items()))
    )
    return visits.join(event_stats, "idvisit", "full").select(
        "idvisit",
        F.explode(problems).alias("problem"),
        F.col("visit_total_actions").alias("declared_actions"),
        F.zeroifnull("events").alias("events"),
    )


def download_suffixes(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count download `events`, distinct `urls` and events `dropped` by the asset filter, per site and file `suffix`."""
    downloads = events.filter(F.col("action_type") == DOWNLOAD)
    url = F.col("action_url")
    url_counts = downloads.groupBy("idsite", url).agg(
        F.count_distinct("idlink_va").alias("events")
    )
    return url_counts.groupBy("idsite", file_suffix(url).alias("suffix")).agg(
        F.sum("events").alias("events"),
        F.count(url).alias("urls"),
        F.sum(
            F.when(is_asset(url, settings.asset_pattern), F.col("events")).otherwise(0)
        ).alias("dropped"),
    )
