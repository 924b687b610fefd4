"""Helpers for building stable row keys and nesting document columns to avoid name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_COLUMNS = ["id", "locator"]


def row_key() -> list[Column]:
    """Return two non-null key columns that are stable across scans. Rows with equal `doc_id` and `text` share a key."""
    return [
        F.zeroifnull("doc_id").cast("bigint").alias("id"),
        F.xxhash64("doc_id", "text").alias("locator"),
    ]


def nest_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns of `df` in one struct and select `extra_columns` alongside it, avoiding name collisions."""
    return df.select(F.struct("*").alias("whole_row"), *extra_columns)


def unnest_columns(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and append `extra_columns`."""
    return df.select("whole_row.*", *extra_columns)
