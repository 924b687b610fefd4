"""Merge-on-read tables for streaming upserts, whose write cost scales with the changes rather than table size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import materialize_in_memory
from shelfmeter.schemas import BIGINT
from shelfmeter.sources.datasets import Dataset, PartitionPrefix


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table with one row per `keys`. Each batch appends only its changed rows.

    The latest row per key is used or, if the table is `additive`, rows are summed. Merged rows matching the SQL
    predicate `deleted_if` are filtered out. The dataset needs a `batch` column, and its partition columns must be keys.
    Every `compact_every` batches, the partitions changed by those batches are compacted.
    """

    dataset: Dataset
    keys: Sequence[str]
    additive: bool = False
    deleted_if: str = "false"
    compact_every: int = 100

    def read(self, prefixes: Iterable[PartitionPrefix] | None = None) -> DataFrame:
        """Return the current rows under `prefixes`, each with the `batch` that last changed it."""
        value_columns = [
            name
            for name in self.dataset.schema.names
            if name not in (*self.keys, "batch")
        ]
        aggregates = [
            (F.sum(name) if self.additive else F.max_by(name, "batch")).alias(name)
            for name in value_columns
        ]
        merged = (
            self.dataset.read(prefixes)
            .groupBy(*self.keys)
            .agg(*aggregates, F.max("batch").alias("batch"))
        )
        return merged.filter(~F.expr(self.deleted_if)).select(self.dataset.schema.names)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes atomically. Replaying a batch is idempotent."""
        versioned_changes = changes.withColumn(
            "batch", F.lit(batch_id).cast(BIGINT)
        ).select(self.dataset.schema.names)
        self.dataset.append_once(versioned_changes, f"batch-{batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            recent_changes = self.dataset.read().filter(
                F.col("batch") > batch_id - self.compact_every
            )
            changed_partitions = materialize_in_memory(
                recent_changes.select(*self.dataset.partitions).distinct()
            )
            self.dataset.replace(
                self.read(changed_partitions.collect()), changed_partitions
            )
