"""Tests for the JDBC reader against a Derby database embedded in the Spark JVM. No server is started."""

import pytest
from pyspark.sql import functions as F

from shelfmeter import DAY, MONTH, Selection, Settings, schemas
from shelfmeter.plans.extract import extract
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.database import TrackerDatabase, read_registry
from tests.support import collect_sorted_rows

URL = "jdbc:derby:memory:tests"
TYPES = {
    schemas.BIGINT: "BIGINT",
    schemas.INT: "INTEGER",
    schemas.TIMESTAMP_NTZ: "TIMESTAMP",
    schemas.TEXT: "CLOB",
}


@pytest.fixture(scope="module")
def tracker(spark, awkward) -> TrackerDatabase:
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{URL};create=true")
    for table in ("log_visits", "log_events", "log_actions", "site_sources"):
        df = awkward.read(table)
        columns_ddl = ", ".join(
            f"{field.name} {TYPES[field.dataType]}" for field in df.schema
        )
        connection.createStatement().execute(
            f"CREATE TABLE {table} ({columns_ddl}, PRIMARY KEY ({df.columns[0]}))"
        )
        timestamp_columns = [
            field.name for field in df.schema if field.dataType == schemas.TIMESTAMP_NTZ
        ]
        df.drop(*timestamp_columns).write.jdbc(URL, table, mode="append")
        for column in timestamp_columns:
            insert_timestamps(connection, table, df.select(df.columns[0], column))
    return TrackerDatabase(URL, connections=3)


def insert_timestamps(connection, table: str, timestamps_df) -> None:
    """Write timestamps row by row, because in a batch Derby shifts values that fall in the JVM time zone's DST gap."""
    key_column, timestamp_column = timestamps_df.columns
    statement = connection.prepareStatement(
        f"UPDATE {table} SET {timestamp_column} = ? WHERE {key_column} = ?"
    )
    for row_id, timestamp in timestamps_df.collect():
        statement.setString(1, str(timestamp))
        statement.setString(2, str(row_id))
        statement.execute()


@pytest.mark.parametrize("chunk_size", [37, 100_000])
def test_read_logs_matches_source_for_any_chunk_size(
    spark, awkward, tracker, chunk_size
):
    actual = tracker.read_logs(spark, chunk_size=chunk_size)
    expected = awkward.logs()
    for table in ("visits", "events", "actions"):
        assert collect_sorted_rows(getattr(actual, table)) == collect_sorted_rows(
            getattr(expected, table)
        )


@pytest.mark.parametrize(
    "grain, selection",
    [(MONTH, Selection([2, 3], 2024, 3)), (DAY, Selection([1], 2024, 3, 1))],
)
def test_database_and_file_sources_extract_same_rows(
    spark, awkward, tracker, tmp_path, grain, selection
):
    archives = [
        Archive.under(spark, str(tmp_path / name)) for name in ("database", "files")
    ]
    for source, archive in zip([tracker, awkward.logs()], archives):
        extract(source, archive, grain, selection, settings=Settings(chunk_size=40))
    assert (
        collect_sorted_rows(archives[0].rows())
        == collect_sorted_rows(archives[1].rows())
        != []
    )


def test_site_and_date_filters_are_pushed_down(spark, tracker):
    logs = tracker.read_logs(spark, [2], Selection(None, 2024, 3).dates())
    assert collect_sorted_rows(logs.visits.select("idsite").distinct()) == [(2,)]
    assert collect_sorted_rows(
        logs.events.select(F.year("server_time"), F.month("server_time")).distinct()
    ) == [(2024, 3)]


def test_read_registry_loads_sites_and_validates_schema(spark, awkward, tracker):
    sites_df = read_registry(spark, URL, "site_sources")
    assert sites_df.dtypes == awkward.sites().dtypes and collect_sorted_rows(
        sites_df
    ) == collect_sorted_rows(awkward.sites())
    with pytest.raises(schemas.SchemaError, match="country_iso"):
        read_registry(spark, URL, "(SELECT idsite FROM site_sources) ids")


def test_unreachable_database_fails_before_any_write(spark, tracker, tmp_path):
    with pytest.raises(ConnectionError):
        extract(
            TrackerDatabase("jdbc:derby:memory:absent"),
            Archive.under(spark, str(tmp_path)),
            MONTH,
        )
    assert not list(tmp_path.iterdir())
