"""Sources, sinks and triggers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfmeter.session import configured
from shelfmeter.sources.datasets import Dataset
from shelfmeter.streaming.change_log import ChangeLog
from shelfmeter.workspace import staged

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_batch_bytes: int = 8 << 30
) -> DataFrame:
    """Read the Parquet files under `folder` recursively as a stream.

    `max_batch_bytes` caps the batch size, which limits the data a hot key can send to one task after an outage.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def append_to(df: DataFrame, dataset: Dataset) -> DataStreamWriter:
    """Append `df` to `dataset` exactly once, using Spark's file sink."""
    writer = df.writeStream.format("parquet").option("path", dataset.create().path)
    return writer.partitionBy(*dataset.partitions)


def foreach_update_batch(
    df: DataFrame, table: Dataset, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Update `table` by calling `handler` with each batch's new or changed rows and the batch id.

    The batch is staged, so `handler` may read it repeatedly. An interrupted batch is replayed after a restart,
    so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _bind_table_to_query(table.recover())
        with staged(table.spark, batch_df) as staged_df:
            handler(staged_df, batch_id)

    table.create()
    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def _bind_table_to_query(table: Dataset) -> None:
    """Bind a table to the running query. Another checkpoint's batch ids would start at 0 and look like replays."""
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    marker_file = table.location / "_stream"
    if not marker_file.exists():
        marker_file.write_text(query_id)
    elif marker_file.read_text() != query_id:
        raise ValueError(f"{table.path} was written under another checkpoint")


def upsert_into(
    df: DataFrame,
    table: ChangeLog,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Apply `transform` to each batch of `df` and upsert the result into `table` exactly once."""
    return foreach_update_batch(
        df,
        table.dataset,
        lambda batch, batch_id: table.upsert(transform(batch), batch_id),
    )


def start(
    spark: SparkSession, job: DataStreamWriter, checkpoint: str, **trigger: bool | str
) -> StreamingQuery:
    """Start or resume a job, using the RocksDB state store unless the session configures another provider."""
    defaults = {
        name: value
        for name, value in _ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    with configured(spark, defaults):
        job = job.trigger(**trigger) if trigger else job
        return job.option("checkpointLocation", checkpoint).start()


def run_available_now(
    spark: SparkSession, job: DataStreamWriter, checkpoint: str
) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    start(spark, job, checkpoint, availableNow=True).awaitTermination()
