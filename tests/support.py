"""Test helpers for building tables from rows and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmeter.frames import local_frame
from shelfmeter.queries.definitions import build_standalone_sql
from shelfmeter.session import configured
from shelfmeter.sources.tables import TABLE_SCHEMAS


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.pop(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def read_table(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_df(spark, schema_ddl: str, rows) -> DataFrame:
    return local_frame(spark, rows, StructType.fromDDL(schema_ddl))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(element) for element in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(folder, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the tables in `folder` and the library's definitions."""
    return connect_duckdb(folder).execute(build_standalone_sql(sql)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder) -> None:
    cursor = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows_equal(df, cursor.fetchall())


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    assert collect_sorted_rows(df) == [
        tuple(map(_approx, row)) for row in sorted(expected, key=_sort_key)
    ]


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12)
        if isinstance(value, float) and math.isfinite(value)
        else value
    )


def list_data_files(folder) -> set[str]:
    """Return the relative paths of the current Parquet files under `folder`. A rewritten file gets a new name."""
    return {
        str(path.relative_to(folder))
        for path in Path(folder).rglob("*.parquet")
        if "_history" not in path.parts
    }


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    with configured(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield plans
    plans += [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(start_id + 1, run_marker_query())
    ]
