"""Remove the duplicates that append-mode loads leave in the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.operators.ordering import top_k
from shelfmeter.periods import MONTH, Grain


def unique_events(events: DataFrame) -> DataFrame:
    """Deduplicate events to one row per `idlink_va`.

    Rows with the same ID are identical, so grouping on all columns is equivalent to deduplicating by ID, and
    lets each task drop duplicates with a map-side hash aggregation before the shuffle.
    """
    return events.distinct()


def latest_visits(visits: DataFrame, grain: Grain = MONTH) -> DataFrame:
    """Return the latest record per visit and period, ranked by last action time, then action count, then day."""
    latest_first = [
        F.desc("visit_last_action_time"),
        F.desc_nulls_last("visit_total_actions"),
        F.desc("day"),
    ]
    # The row hash breaks remaining ties deterministically across runs and task retries.
    return top_k(
        visits, ["idvisit", *grain], [*latest_first, F.xxhash64(*visits.columns)], 1
    ).drop("position")
