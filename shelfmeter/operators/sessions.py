"""Sessionize timestamped rows by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.functions.times import MICROS_PER_SECOND, micros_between, time_bucket

# The tracker closes a visit after 30 minutes of inactivity.
VISIT_TIMEOUT_SECONDS = 1800

# Consecutive clicks within this interval count as one.
DOUBLE_CLICK_SECONDS = 30


def sessionize(
    df: DataFrame, keys: Sequence[str], time_column: str, gap_seconds: int
) -> DataFrame:
    """Return one row per key and session, with a 1-based `session_no`, `first_time`, `last_time` and `events`.

    Consecutive rows belong to the same session if they are at most `gap_seconds` apart.
    """
    return merge_spans(
        bucket_into_spans(df, keys, time_column, gap_seconds), keys, gap_seconds
    )


def bucket_into_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap_seconds: int,
    *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate rows into one span per key and `gap_seconds` time bucket. Spans never cross a session boundary.

    This bounds the window input in `merge_spans` by the number of time buckets, however many rows a key has.
    """
    buckets = df.groupBy(*keys, time_bucket(time_column, gap_seconds).alias("_slot"))
    span_aggs = [
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
        F.count("*").alias("events"),
    ]
    return buckets.agg(*span_aggs, *extra_aggs).drop("_slot")


def assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add the `session_no` of the session each span belongs to. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_previous_end, F.col("first_time"))
        <= gap_seconds * MICROS_PER_SECOND
    )
    flagged_spans = spans.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
    return flagged_spans.withColumn(
        "session_no", F.sum("_opens").over(window).cast("int")
    ).drop("_opens")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's spans that are within `gap_seconds` of each other into sessions."""
    sessions = assign_session_numbers(spans, keys, gap_seconds).groupBy(
        *keys, "session_no"
    )
    return sessions.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"),
        *extra_aggs,
    )
