"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
        or _create_local_folder(spark)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _create_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return TemporaryFolder(spark, f"file://{tempfile.gettempdir()}", "session").path


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder(spark), purpose)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder inside the shared folder. It is deleted when the application ends."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits."""
    folder = _create_temp_folder(spark, "staging")
    try:
        yield folder.path
    finally:
        folder.discard()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder. Intended for small results reused by several steps."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use instead of `checkpoint` for results that grow with the traffic.

    The fixed overhead is higher but the per-row cost is much lower, and Spark gains accurate size statistics
    and column pruning. A join of two snapshots has plain shuffles on both sides, so Spark can split skewed
    partitions, which it cannot do when joining directly to an aggregation on the same key.
    """
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "snapshot")
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a snapshot bound to `spark`, whichever session `rows` came from, and delete it on exit."""
    with staging_folder(spark) as folder:
        yield _write_and_read(spark, rows, folder)


class IterationCheckpoint:
    """A snapshot for iterative algorithms that retains only the latest version."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous version, and then delete that version."""
        previous, self._folder = self._folder, _create_temp_folder(
            rows.sparkSession, "loop"
        )
        snapshot_df = _write_and_read(rows.sparkSession, rows, self._folder.path)
        if previous is not None:
            previous.discard()
        return snapshot_df


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
