"""Purge visitors identified as robots by manual labels from the archive and the published metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import (
    broadcast_if_small,
    materialize_in_memory,
    is_small,
    union_all,
)
from shelfmeter.operators.screening import split_by_bloom_filter
from shelfmeter.periods import MONTH
from shelfmeter.plans.documents import Publisher
from shelfmeter.schemas import BIGINT, schema
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.index import DocumentIndex
from shelfmeter.sources.search import SearchCluster
from shelfmeter.workspace import snapshot

log = logging.getLogger(__name__)

_STEP = "purge"


def find_visits_to_purge(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every `idvisit`, labelled or not, of visitors with more robot-labelled than human-labelled visits."""
    visit_visitors = visits.select("idvisit", "idvisitor")
    labelled = _filter_to_visits(
        visit_visitors,
        labels.select(F.col("idvisit").cast(visits.schema["idvisit"].dataType)),
    ).distinct()
    robot_score = F.sum(F.when(F.col("is_robot"), 1).otherwise(-1)).alias("balance")
    robots = snapshot(
        labelled.join(labels, "idvisit")
        .groupBy("idvisitor")
        .agg(robot_score)
        .filter(F.col("balance") > 0)
    )
    return (
        visit_visitors.join(broadcast_if_small(robots), "idvisitor", "left_semi")
        .select("idvisit")
        .distinct()
    )


def purge_robots(
    publisher: Publisher,
    index: DocumentIndex,
    labels: DataFrame,
    folder: str,
    cluster: SearchCluster | None = None,
) -> DataFrame:
    """Quarantine all rows for the visits from `find_visits_to_purge` and update the affected monthly documents.

    Use a separate `folder` for each purge. The visit ids to purge and then an archive of their rows, with all
    columns, are written there before anything is deleted. All later steps are derived from that data, so a failed
    purge can be resumed by rerunning with the same folder. Only site-months with purged rows are rewritten. Returns
    the document diff.
    """
    spark, archive = index.spark, publisher.archive
    quarantine = Archive.under(spark, folder, MONTH)
    purge_list = Dataset(spark, f"{folder}/banned", schema(idvisit=BIGINT))
    purge_list.append_once(
        find_visits_to_purge(archive.visits.recover().read(), labels), _STEP
    )
    robot_visits = purge_list.read()

    purged_months = []
    for name, dataset in archive.datasets.items():
        quarantined = quarantine.datasets[name]
        quarantined.append_once(
            _filter_to_visits(dataset.recover().read(all_columns=True), robot_visits),
            _STEP,
        )
        months = materialize_in_memory(quarantined.read().select(*MONTH).distinct())
        retained_df = _exclude_visits(
            dataset.read(months.collect(), all_columns=True),
            robot_visits,
            dataset.partitions,
        )
        dataset.replace(retained_df, months, regroup=False)
        log.info("Purged the %s of %d site-months", name, len(months.collect()))
        purged_months.append(months)
    return publisher.synchronize_periods(
        index,
        materialize_in_memory(union_all(purged_months).distinct()),
        MONTH,
        cluster,
    )


def _filter_to_visits(df: DataFrame, visits: DataFrame) -> DataFrame:
    """Semi-join `df` with `visits`, using a broadcast or Bloom filter to avoid shuffling most non-matching rows."""
    if is_small(visits):
        return df.join(F.broadcast(visits), "idvisit", "left_semi")
    _, candidates = split_by_bloom_filter(df, visits, "idvisit")
    return candidates.join(visits, "idvisit", "left_semi")


def _exclude_visits(
    df: DataFrame, visits: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Anti-join `df` with `visits`. Output rows are either never shuffled or rebalanced by `partition_cols`."""
    if is_small(visits):
        return df.join(F.broadcast(visits), "idvisit", "left_anti")
    unmatched, candidates = split_by_bloom_filter(df, visits, "idvisit")
    return (
        candidates.join(visits, "idvisit", "left_anti")
        .hint("rebalance", *partition_cols)
        .unionByName(unmatched)
    )
