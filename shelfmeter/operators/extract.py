"""Extract the tracker's log rows and assign them to site and period partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.functions.times import date_parts
from shelfmeter.functions.urls import is_thumbnail
from shelfmeter.operators.skew import salted_join
from shelfmeter.periods import SELECT_ALL, Selection
from shelfmeter.traffic import Logs


def enrich_events(
    events: DataFrame, actions: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Join each event to its action and add date partition columns from `server_time`.

    PDF thumbnails and events without a named action are dropped. `events` may be a streaming DataFrame.
    """
    action_columns = {
        "action_type": "type",
        "action_url": "name",
        "action_url_prefix": "url_prefix",
    }
    valid_actions = actions.filter(~is_thumbnail(F.col("name"), ignore_case)).select(
        F.col("idaction").alias("idaction_url"),
        *(F.col(old).alias(new) for new, old in action_columns.items())
    )
    joined = salted_join(events, valid_actions, ["idaction_url"]).select(
        *events.columns, *action_columns
    )
    return joined.withColumns(date_parts("server_time"))


def extract_events(
    logs: Logs, selection: Selection = SELECT_ALL, *, ignore_case: bool = False
) -> DataFrame:
    """Filter events to `selection` and apply `enrich_events`. Monthly and daily loads use the same events."""
    selected = logs.events.filter(
        selection.has_site() & selection.has_time("server_time")
    )
    return enrich_events(selected, logs.actions, ignore_case=ignore_case)


def visits_by_month(logs: Logs, selection: Selection = SELECT_ALL) -> DataFrame:
    """Assign each visit to day 1 of every month in which it has an event."""
    return _active_visits(logs, selection, ["year", "month"]).withColumn(
        "day", F.lit(1)
    )


def visits_by_last_action(logs: Logs, selection: Selection = SELECT_ALL) -> DataFrame:
    """Assign each visit only to the day it ended. Its events from earlier days will have no matching visit."""
    selected = logs.visits.filter(
        selection.has_site() & selection.has_time("visit_last_action_time")
    )
    return selected.withColumns(date_parts("visit_last_action_time"))


def visits_by_event_day(logs: Logs, selection: Selection = SELECT_ALL) -> DataFrame:
    """Assign each visit to every day on which it has an event.

    This keeps daily counts complete for visits that span midnight, but a monthly aggregation over those days
    double-counts the visit unless it uses the `drop_repeated_visits` filter.
    """
    return _active_visits(logs, selection, ["year", "month", "day"])


def _active_visits(
    logs: Logs, selection: Selection, period_columns: list[str]
) -> DataFrame:
    # Use events from all sites, so that a visit's periods do not depend on which sites are loaded together.
    events = logs.events.filter(selection.has_time("server_time")).withColumns(
        date_parts("server_time")
    )
    visit_periods = events.select("idvisit", *period_columns).distinct()
    return logs.visits.filter(selection.has_site()).join(visit_periods, "idvisit")
