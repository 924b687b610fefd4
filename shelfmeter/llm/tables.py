"""Materialized intermediate tables with size statistics, and joins that broadcast them when they are small enough."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from shelfmeter.operators.skew import salted_join
from shelfmeter.workspace import snapshot

BROADCAST_BYTE_LIMIT = 32 << 20
_ENTRY_OVERHEAD_BYTES = 32
_NARROW_ROWS_PER_FILE = 1 << 20


@dataclass(frozen=True)
class MaterializedTable:
    """A table of `count` rows in shared storage, estimated at `size` bytes as the build side of a hash join."""

    rows: DataFrame
    count: int
    size: int
    figures: Mapping[str, object]

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTE_LIMIT

    def store_beside(self, df: DataFrame, **metrics: Column) -> MaterializedTable:
        """Coalesce `df` to avoid small files, then materialize it with `store`.

        Assumes `df` is narrow and has at most a few times as many rows as this table.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return store(
            df.coalesce(max(parallelism, self.count // _NARROW_ROWS_PER_FILE)),
            **metrics,
        )


def store(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize `df` in shared storage, collecting its row count, size and aggregate `metrics` during the write."""
    all_metrics = {
        "_count": F.count("*"),
        "_size": F.zeroifnull(F.sum(_row_bytes(df.schema))),
        **metrics,
    }
    observation = Observation()
    snapshot_df = snapshot(
        df.observe(
            observation, *(expr.alias(name) for name, expr in all_metrics.items())
        )
    )
    stats = observation.get
    return MaterializedTable(
        snapshot_df,
        stats["_count"],
        stats["_size"],
        {name: stats[name] for name in metrics},
    )


def lookup_join(
    df: DataFrame,
    table: MaterializedTable,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    hint: str = "merge",
) -> DataFrame:
    """Join `df` to `table` on `join_keys`, choosing the join strategy from the table's size.

    A small table is broadcast to avoid shuffling `df`. Otherwise both sides are shuffled using the join strategy
    named by `hint`, and hot keys in `df` are salted to spread them across tasks.
    """
    if table.is_small:
        return df.join(F.broadcast(table.rows), list(join_keys), how)
    return salted_join(df, table.rows.hint(hint), join_keys, how)


def _row_bytes(schema: StructType) -> Column:
    total_bytes = F.lit(_ENTRY_OVERHEAD_BYTES + 8 * len(schema)).cast("bigint")
    for field in schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            total_bytes += F.zeroifnull(
                F.octet_length(F.col(field.name).cast("string"))
            )
    return total_bytes
