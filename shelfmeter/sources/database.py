"""Read the tracker logs and the site registry from relational databases over JDBC."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfmeter import schemas
from shelfmeter.settings import DEFAULT_CHUNK_SIZE, SettingsError, SettingsFile
from shelfmeter.traffic import Logs
from shelfmeter.workspace import snapshot

_SECTION = "TRACKER_DB"
_TRUE_PREDICATE = "1 = 1"

# Fetch timestamps as strings, since JDBC would convert them using the JVM time zone. Derby does so even when
# casting a whole timestamp, so its date, time and fractional seconds are cast separately.
_TIME_AS_TEXT = "CAST({0} AS CHAR(29))"
_DERBY_TIME_AS_TEXT = (
    "CHAR(DATE({0})) || ' ' || CHAR(TIME({0})) || SUBSTR(CAST({0} AS CHAR(29)), 20)"
)


@dataclass(frozen=True)
class TrackerDatabase:
    """JDBC source for the tracker's log tables. `connections` limits the number of concurrent reads."""

    url: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    visits_table: str = "log_visits"
    events_table: str = "log_events"
    actions_table: str = "log_actions"
    connections: int = 8

    @classmethod
    def from_settings(cls, settings_file: SettingsFile) -> TrackerDatabase:
        options = {
            **settings_file.section(_SECTION),
            "url": settings_file.required(_SECTION, "URL"),
        }
        try:
            return cls(
                **{
                    **options,
                    "connections": int(options.get("connections", cls.connections)),
                }
            )
        except (TypeError, ValueError) as error:
            raise SettingsError(
                f"unusable option in section [{_SECTION}]: {error}"
            ) from error

    def read_logs(
        self,
        spark: SparkSession,
        sites: Sequence[int] | None = None,
        dates: tuple[date, date] | None = None,
        chunk_size: int = DEFAULT_CHUNK_SIZE,
    ) -> Logs:
        """Read the logs needed to extract `sites` over the inclusive range `dates`. None disables either filter.

        Each connection runs one query per table for its own id range, fetching `chunk_size` rows at a time.
        Results are snapshotted to the shared directory, so later steps see the same rows while the tracker keeps
        writing. Events are read first, so the visits and actions they reference are not missed.
        """
        event_filter, visit_filter, action_filter = self._conditions(sites, dates)
        return Logs(
            events=self._read(
                spark, self.events_table, schemas.LOG_EVENTS, event_filter, chunk_size
            ),
            visits=self._read(
                spark, self.visits_table, schemas.LOG_VISITS, visit_filter, chunk_size
            ),
            actions=self._read(
                spark,
                self.actions_table,
                schemas.LOG_ACTIONS,
                action_filter,
                chunk_size,
            ),
        )

    def _conditions(
        self, sites: Sequence[int] | None, dates: tuple[date, date] | None
    ) -> tuple[str, str, str]:
        """Build the SQL predicates pushed down to the database for events, visits and actions."""
        if sites is None and dates is None:
            return _TRUE_PREDICATE, _TRUE_PREDICATE, _TRUE_PREDICATE
        site_filter = (
            _TRUE_PREDICATE
            if sites is None
            else f"idsite IN ({', '.join(str(int(site)) for site in sites)})"
        )

        def date_filter(column: str) -> str:
            if dates is None:
                return _TRUE_PREDICATE
            start, end = (
                f"'{day.isoformat()} 00:00:00'"
                for day in (dates[0], dates[1] + timedelta(days=1))
            )
            return f"{column} >= {start} AND {column} < {end}"

        # Events on other sites still determine which period partitions a selected site's visit is written to.
        in_site_visits = (
            f"idvisit IN (SELECT idvisit FROM {self.visits_table} WHERE {site_filter})"
        )
        from_events = f"FROM {self.events_table} WHERE {date_filter('server_time')}"
        return (
            f"{date_filter('server_time')} AND ({site_filter} OR {in_site_visits})",
            f"{site_filter} AND ({date_filter('visit_last_action_time')} OR idvisit IN (SELECT idvisit {from_events}))",
            f"idaction IN (SELECT idaction_url {from_events} AND {site_filter})",
        )

    def _read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        predicate: str,
        chunk_size: int,
    ) -> DataFrame:
        fields = self._fields(spark, table, schema)
        key = schema.names[0]
        bounds_query = f"SELECT MIN({key}) AS low_id, MAX({key}) AS high_id FROM {table} WHERE {predicate}"
        lower_bound, upper_bound = (
            int(value or 0) for value in self._query(spark, bounds_query).first()
        )
        df = self._query(
            spark,
            f"SELECT {', '.join(map(self._fetched, fields))} FROM {table} WHERE {predicate}",
            partitionColumn=key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
            fetchsize=chunk_size,
        )
        return snapshot(
            df.select(*(_cast_to_declared_type(column, schema) for column in fields))
        )

    def _fetched(self, column: StructField) -> str:
        cast_template = (
            _DERBY_TIME_AS_TEXT if self.url.startswith("jdbc:derby:") else _TIME_AS_TEXT
        )
        return (
            f"{cast_template.format(column.name)} AS {column.name}"
            if _is_timestamp(column)
            else column.name
        )

    def _fields(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> list[StructField]:
        try:
            fields = self._query(spark, f"SELECT * FROM {table}").schema.fields
        except (Py4JJavaError, PySparkException) as error:
            raise ConnectionError(
                f"cannot reach the table {table} in the tracker's database"
            ) from error
        _require_columns(table, [column.name for column in fields], schema)
        return fields

    def _query(self, spark: SparkSession, sql: str, **options: int | str) -> DataFrame:
        return _jdbc_reader(spark, self.url, self.username, self.password).load(
            dbtable=f"({sql}) chosen", **options
        )


def read_registry(
    spark: SparkSession,
    url: str,
    table: str,
    username: str | None = None,
    password: str | None = None,
) -> DataFrame:
    """Read a snapshot of the site registry, so the whole job sees consistent data. `table` may be a subquery."""
    try:
        df = _jdbc_reader(spark, url, username, password).load(dbtable=table)
    except (Py4JJavaError, PySparkException) as error:
        raise ConnectionError(
            f"cannot reach the table {table} in the registry's database"
        ) from error
    _require_columns(table, df.columns, schemas.SITES)
    return snapshot(
        df.select(
            *(
                F.col(col.name).cast(col.dataType).alias(col.name)
                for col in schemas.SITES
            )
        )
    )


def _jdbc_reader(
    spark: SparkSession, url: str, username: str | None, password: str | None
) -> DataFrameReader:
    credentials = {
        name: value
        for name, value in [("user", username), ("password", password)]
        if value
    }
    return spark.read.format("jdbc").options(url=url, **credentials)


def _require_columns(
    table: str, actual_columns: Sequence[str], schema: StructType
) -> None:
    if missing := set(schema.names) - {name.lower() for name in actual_columns}:
        raise schemas.SchemaError(
            f"the table {table} lacks the columns {sorted(missing)}"
        )


def _is_timestamp(column: StructField) -> bool:
    return isinstance(column.dataType, (TimestampType, TimestampNTZType))


def _cast_to_declared_type(column: StructField, schema: StructType) -> Column:
    name = column.name.lower()
    value = F.col(column.name)
    if _is_timestamp(column):
        value = value.cast(schemas.TIMESTAMP_NTZ)
    elif name in schema.names:
        # The tracker stores visitor ids as raw bytes.
        is_binary = isinstance(column.dataType, BinaryType)
        value = (
            F.lower(F.hex(value)) if is_binary else value.cast(schema[name].dataType)
        )
    return value.alias(name, metadata={})
