"""Containers for the DataFrames passed between operators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfmeter.periods import Grain


@dataclass(frozen=True)
class Logs:
    """Raw tracker tables, with one row per visit, per hit, and per URL and action type respectively."""

    visits: DataFrame
    events: DataFrame
    actions: DataFrame


@dataclass(frozen=True)
class Traffic:
    """Extracted visits and events, plus the site registry that defines how to interpret each site's events.

    `clean` retains the pre-filter events in `unfiltered_events`, which are cheaper to scan
    for hot key detection.
    """

    visits: DataFrame
    events: DataFrame
    sites: DataFrame
    unfiltered_events: DataFrame | None = None

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Traffic:
        """Return a copy with `transform` applied to both visits and events."""
        return replace(
            self, visits=transform(self.visits), events=transform(self.events)
        )

    def visit_key(self, grain: Grain) -> list[str]:
        """Return the join key between events and visits.

        A visit that spans two months is stored in both partitions, so the period is part of the key. Visits
        read directly from the logs have no partition columns and match their events in any period.
        """
        visit_columns = set(self.visits.columns)
        return ["idvisit", *(column for column in grain if column in visit_columns)]
