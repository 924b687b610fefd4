"""Backfill a streaming job by replaying existing tables in chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfmeter.filesystem import HadoopPath
from shelfmeter.frames import value_range
from shelfmeter.streaming.runner import run_available_now, parquet_stream


class Backfill:
    """Replays tables as file streams, stopping the job after each chunk and resuming from its checkpoint.

    Inputs and the job's checkpoint are stored under `folder`.
    """

    def __init__(self, spark: SparkSession, folder: str, num_chunks: int = 3) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, folder)
        self._instalments = num_chunks
        self._inputs: list[HadoopPath] = []

    def stream(self, df: DataFrame, progress: Column) -> DataFrame:
        """Stage `df` and return it as a stream. `progress`, from 0 to 1, sets when each row arrives in the backfill."""
        folder = self._folder / f"input-{len(self._inputs)}"
        chunk_index = F.least(
            F.floor(progress * self._instalments), F.lit(self._instalments - 1)
        )
        df.withColumn("instalment", chunk_index).write.partitionBy(
            "instalment"
        ).parquet((folder / "waiting").path)
        (folder / "arrived").make_folder()
        self._inputs.append(folder)
        return parquet_stream(self._spark, (folder / "arrived").path, df.schema)

    def run(self, job: DataStreamWriter) -> None:
        for chunk_index in range(self._instalments):
            for folder in self._inputs:
                chunk_path = folder / f"waiting/instalment={chunk_index}"
                if chunk_path.exists():
                    chunk_path.move_to(folder / f"arrived/{chunk_index}")
            run_available_now(self._spark, job, (self._folder / "checkpoint").path)


def progress_by_column(df: DataFrame, column: str) -> Column:
    """Return a `progress` expression that scales a numeric column's range to [0, 1)."""
    min_value, max_value = map(float, value_range(df, column))
    return (F.col(column) - min_value) / (max_value - min_value + 1)


def random_progress() -> Column:
    """Return a `progress` expression that distributes rows, including duplicates, randomly across chunks."""
    return F.rand(seed=0)
