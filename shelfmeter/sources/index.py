"""Storage for published documents: named indexes and JSON Lines exports."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmeter.frames import (
    broadcast_if_small,
    materialize_in_memory,
    local_frame,
    sum_columns,
)
from shelfmeter.operators.documents import changed_documents, document_schema
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, Grain, Selection
from shelfmeter.schemas import BIGINT, TEXT, SchemaError, schema
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.datasets import Dataset, PartitionPrefix
from shelfmeter.workspace import snapshot

_KEY = ["index_name", "id"]
KEEP_NULLS = {"ignoreNullFields": "false"}


def with_index_name(documents: DataFrame, settings: Settings) -> DataFrame:
    """Add the `index_name` for each row's site. A custom `index_namer` is called once per site, not per row."""
    if settings.index_namer is None:
        return documents.withColumn(
            "index_name", F.format_string(settings.index_template, "idsite")
        )
    documents = snapshot(documents)
    index_names = [
        (site, settings.index_name(site))
        for (site,) in documents.select("idsite").distinct().collect()
    ]
    lookup_df = local_frame(
        documents.sparkSession, index_names, schema(idsite=BIGINT, index_name=TEXT)
    )
    return documents.join(broadcast_if_small(lookup_df), "idsite").select(
        *documents.columns, "index_name"
    )


@dataclass(frozen=True)
class DocumentIndex:
    """A Parquet document store, partitioned by index, site and `grain` period, with upserts by id.

    Sites may share an index; publishing one site does not modify the others' files. A monthly document has the same
    id as the daily document for the first of that month, so store the two grains at different paths.
    """

    spark: SparkSession
    path: str
    settings: Settings = DEFAULT_SETTINGS
    grain: Grain = MONTH

    @property
    def dataset(self) -> Dataset:
        storage_schema = schema(document_schema(self.settings), index_name=TEXT)
        return Dataset(
            self.spark,
            self.path,
            storage_schema,
            ("index_name", *self.grain),
            ("day", "identifier"),
        )

    def create(self) -> DocumentIndex:
        """Save the schema if the index is new. Raise if it was created with different metrics or labels."""
        expected_schema = document_schema(self.settings)
        schema_file = self.dataset.recover().location / "_schema.json"
        if not schema_file.exists():
            schema_file.write_text(expected_schema.json())
        elif (
            StructType.fromJson(json.loads(schema_file.read_text())) != expected_schema
        ):
            raise SchemaError(
                f"the index at {self.path} was created with other metrics or labels"
            )
        return self

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the documents matching `selection`."""
        return self.read_under(selection.prefixes()).filter(selection.has_filed())

    def read_under(self, periods: Iterable[PartitionPrefix]) -> DataFrame:
        """Read the documents in all partitions that overlap `periods`, given as (idsite, year, month, day)."""
        prefixes = [
            (None if site is None else self.settings.index_name(site), site, *rest)
            for site, *rest in periods
        ]
        return self.dataset.read(prefixes).drop("index_name")

    def upsert(self, documents: DataFrame) -> DataFrame:
        """Upsert `documents` by id.

        Returns a write summary per site and date: the `documents` count and the metric totals.
        """
        dataset = self.create().dataset
        with dataset.draft(with_index_name(documents, self.settings)) as staged_write:
            staged_df = staged_write.read()
            aggregations = [
                F.count("*").alias("documents"),
                *sum_columns(self.settings.metric_names),
            ]
            totals = materialize_in_memory(
                staged_df.groupBy("index_name", *DAY).agg(*aggregations)
            )
            if dataset.read(totals.select(*dataset.partitions).collect()).isEmpty():
                staged_write.append()
            else:
                dataset.upsert(staged_df, _KEY)
        return totals.drop("index_name")

    def apply(self, diff_df: DataFrame) -> None:
        """Apply the inserts, updates and deletes from a snapshot of `diff_documents` output."""
        changes = with_index_name(changed_documents(diff_df), self.settings)
        self.create().dataset.upsert(
            changes, _KEY, deleted=F.col("operation") == "delete"
        )


def write_json_documents(documents: DataFrame, path: str) -> None:
    """Write documents as JSON Lines to a new directory, preserving null fields."""
    documents.write.options(**KEEP_NULLS).json(path)


def read_json_documents(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the output of `write_json_documents`, failing on any record that does not match the document schema."""
    return (
        spark.read.schema(document_schema(settings))
        .option("mode", "FAILFAST")
        .json(path)
    )
