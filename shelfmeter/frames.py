"""Small DataFrame helpers used throughout the library."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmeter.schemas import BIGINT, schema

BROADCAST_ROW_LIMIT = 200_000


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Check whether `df` has at most `limit` rows.

    This triggers a Spark action, so pass something cheap to read: a registry, a task list or a checkpoint.
    """
    return len(df.select().take(limit + 1)) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it passes `is_small`; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if is_small(df, limit) else df


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, unless it already has at least one partition per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so Spark knows its size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_in_memory(df: DataFrame) -> DataFrame:
    """Collect `df` into a local DataFrame. Use for site and period aggregates, which do not grow with traffic."""
    return local_frame(df.sparkSession, df.collect(), df.schema)


def site_frame(spark: SparkSession, site_ids: Iterable[int]) -> DataFrame:
    """Create a DataFrame of site ids with the single column `idsite`."""
    return local_frame(
        spark, [(site_id,) for site_id in site_ids], schema(idsite=BIGINT)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def group_by_hashed_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(aggregates)`, optimized for sort-based aggregation of strings, structs or arrays.

    Spark's sort compares an 8-byte prefix of the first key and compares full rows only on ties. Site ids and
    identifier prefixes nearly always tie, so a hash of the keys is prepended. The groups are unchanged.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_prefix"), *keys)
        .agg(*aggregates)
        .drop("_prefix")
    )


def join_on_hashed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with their hash prepended, to speed up the join's sorts as in `group_by_hashed_keys`.

    The join keys must have the same types on both sides.
    """
    left, right = (df.withColumn("_prefix", F.xxhash64(*keys)) for df in (left, right))
    return left.join(right, ["_prefix", *keys], how).drop("_prefix")


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def value_range(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the min and max of an integer column, or (0, 0) if it has no values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return min_value or 0, max_value or 0


def filter_to_range_of(
    df: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Filter `df` to the range of `column` in `reference_df`. Ids increase over time, so scans skip most files."""
    return df.where(F.col(column).between(*value_range(reference_df, column)))


def warn_each(log: logging.Logger, findings: DataFrame, template: str) -> None:
    """Log a warning for each finding about a site, run or file, formatting `template` with the row's values."""
    for finding in findings.collect():
        log.warning(template.format(**finding.asDict()))
