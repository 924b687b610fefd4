"""Compute rankings and running aggregates within groups, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.workspace import snapshot

_LINES_PER_BLOCK_LOG2 = 14


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based `position`.

    For `k` up to 1000, Spark applies the group limit within each partition before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 0-based index in sort order. Partitions are numbered locally, and only their summaries are collected."""
    id_columns = {
        "_task": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    indexed = snapshot(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = {
        pid: stats
        for pid, *stats in indexed.groupBy("_task")
        .agg(F.min(name), F.count("*"))
        .collect()
    }
    min_ids, counts = zip(
        *(
            partition_stats.get(pid, (0, 0))
            for pid in range(max(partition_stats, default=0) + 1)
        )
    )
    offsets = ", ".join(
        f"{start - min_id}L"
        for min_id, start in zip(min_ids, accumulate(counts, initial=0))
    )
    return indexed.withColumn(
        name, F.col(name) + F.expr(f"array({offsets})[_task]")
    ).drop("_task")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `totals` (initially 0) and `maxima` (initially null) over the preceding rows of each group.

    Rows are ordered by `block`, then `order_by`. Each block is scanned independently, and one summary row per
    block carries the aggregates forward, so a large group is spread over as many tasks as it has blocks. Keys
    and blocks must not be null. `df` is read twice.
    """
    totals, maxima = totals or {}, maxima or {}
    aggregates = [(name, F.sum, value) for name, value in totals.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(*frame_bounds)
    )
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame_bounds)
    )

    blocked = df.withColumn("_block", block)
    summaries = blocked.groupBy(*keys, "_block").agg(
        *(agg_fn(value).alias(name) for name, agg_fn, value in aggregates)
    )
    carry = F.struct(
        *(
            agg_fn(name).over(preceding_blocks).alias(name)
            for name, agg_fn, _ in aggregates
        )
    )
    joined = blocked.join(
        summaries.select(*keys, "_block", carry.alias("_carry")), [*keys, "_block"]
    )

    results = {}
    for name, value in totals.items():
        results[name] = F.zeroifnull(f"_carry.{name}") + F.zeroifnull(
            F.sum(value).over(preceding_rows)
        )
    for name, value in maxima.items():
        results[name] = F.greatest(f"_carry.{name}", F.max(value).over(preceding_rows))
    return joined.withColumns(results).drop("_block", "_carry")


def with_running_line_aggregates(
    lines: DataFrame,
    *,
    totals: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply `with_running_aggregates` to the lines of each text file."""
    block = F.shiftright("line_no", _LINES_PER_BLOCK_LOG2)
    return with_running_aggregates(
        lines, ["file_name"], block, ["line_no"], totals=totals, maxima=maxima
    )
