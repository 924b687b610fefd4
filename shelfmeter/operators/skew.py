"""Handle join skew caused by a single visit or URL having a large share of the events.

Adaptive query execution (AQE) also splits skewed joins, but not when the other side is aggregated by the
join key, when the next step reuses the join's partitioning, or in a stateful stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import local_frame

# Target rows per salt value. A key with more rows than this is treated as hot.
ROWS_PER_SALT = 20_000

# Operators that reuse a join's partitioning run in its tasks, and each sort or hash table holds another copy of the rows.
ROWS_PER_TASK = 250_000

# Limits the number of keys collected and broadcast. Any key beyond the limit has under 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 10_000
_SAMPLE_FRACTION = 0.01


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return the partition count needed for `ROWS_PER_TASK` rows each, or None if default parallelism is enough.

    Triggers a count of `df`. Spark itself sizes partitions by compressed bytes, which can mean millions of narrow rows.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Hash-partition `df` by `keys` into `tasks` partitions. If `tasks` is None, Spark chooses the number."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def is_sampled(column: str) -> Column:
    """Return a predicate that selects a small, deterministic sample of a column's distinct values."""
    return F.xxhash64(column) % round(1 / _SAMPLE_FRACTION) == 0


def has_oversized_key(sample: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any key has more than `ROWS_PER_TASK` rows, from a sample selected by `is_sampled`."""
    return (
        not sample.groupBy(*keys)
        .count()
        .filter(F.col("count") > _SAMPLE_FRACTION * ROWS_PER_TASK)
        .isEmpty()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, keys, how)`, salting hot keys to spread their rows across partitions.

    Hot keys are estimated eagerly from `df` or from `like`, a DataFrame with a similar key distribution such as
    a stream's history. The estimate only affects partitioning, never the result. Falls back to a plain join if
    there are no hot keys, or for a stream without `like`. If given, `tasks` is the minimum number of partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted {how} join would repeat the unmatched rows of the lookup"
        )
    keys, like = list(keys), df if like is None else like
    hot_keys = None if like.isStreaming else _find_hot_keys(like, keys)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if hot_keys is None:
        return join(df, lookup, keys)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            F.broadcast(hot_keys), _key_hash(keys) == F.col("_key_hash"), "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join(salted_df, replicated_lookup, [*keys, "_salt"]).drop("_salt")


def _key_hash(keys: Sequence[str]) -> Column:
    """Return a null-safe hash of the join key that is the same for int and bigint columns."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the `_key_hash` and salt count (`_salts`) of each hot key, or None if there are no hot keys."""
    required_salts = F.ceil(F.count("*") / (_SAMPLE_FRACTION * ROWS_PER_SALT))
    num_salts = F.least(required_salts, F.lit(_MAX_SALTS)).cast("int").alias("_salts")
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    estimates = sample.groupBy(_key_hash(keys).alias("_key_hash")).agg(num_salts)
    hot_keys = (
        estimates.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .take(_MAX_HOT_KEYS)
    )
    return (
        local_frame(df.sparkSession, hot_keys, estimates.schema) if hot_keys else None
    )
