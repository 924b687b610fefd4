"""Deduplicate an archive or migrate it to a uniform schema and partition layout. All columns are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import materialize_in_memory, union_all
from shelfmeter.operators.compaction import latest_visits, unique_events
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, Selection
from shelfmeter.plans.documents import Publisher
from shelfmeter.sources.archive import Archive, read_mixed_depths
from shelfmeter.sources.index import DocumentIndex


def compact_archive(
    source: Archive, target: Archive, selection: Selection = SELECT_ALL
) -> None:
    """Overwrite the selected months in `target` with the deduplicated events and visits from `source`.

    Source and target may be the same archive. Compaction is idempotent, and a failure causes no data loss.
    """
    if selection.grain == DAY:
        raise ValueError(
            "a visit's states can lie on different days, so compaction takes whole months"
        )
    for name, deduplicate in {"visits": latest_visits, "events": unique_events}.items():
        stored = (
            source.datasets[name].recover().read(selection.prefixes(), all_columns=True)
        )
        selected = stored.filter(selection.has_filed())
        target.datasets[name].replace(deduplicate(selected), selected.select(*MONTH))


def migrate_archive(source: Archive, target: Archive) -> DataFrame:
    """Copy all rows from an archive with mixed schemas and partition depths into the types and layout of `target`.

    Returns the source `row_count` per dataset, day and `source_depth`.
    """
    if any(
        dataset.location.uri() == target.datasets[name].location.uri()
        for name, dataset in source.datasets.items()
    ):
        raise ValueError("an archive cannot be migrated onto itself")
    reports = []
    for name, dataset in source.datasets.items():
        df = read_mixed_depths(dataset)
        by_day = df.groupBy(F.lit(name).alias("dataset"), *DAY, "source_depth")
        counts = materialize_in_memory(by_day.agg(F.count("*").alias("row_count")))
        target.datasets[name].replace(df.drop("source_depth"), counts.select(*MONTH))
        reports.append(counts)
    return union_all(reports)


def publish_and_migrate_archive(
    publisher: Publisher, index: DocumentIndex, target: Archive
) -> DataFrame:
    """Publish monthly documents from an archive written by another tool, then migrate it to `target`.

    The publisher's archive is not modified, so a failed run is safe to retry. Returns the migration report.
    """
    publisher.publish(index)
    return migrate_archive(publisher.archive, target)
