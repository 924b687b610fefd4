"""Helpers for running NumPy and Arrow code over DataFrame text columns in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructType

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def derive_columns(
    df: DataFrame,
    source_columns: Sequence[str],
    derived_ddl: str,
    compute: Callable[..., Sequence],
    *,
    keep_sources: bool = False,
) -> DataFrame:
    """Append the columns declared in `derived_ddl` by calling `compute` with one Arrow array per source column.

    Source columns are dropped unless `keep_sources` is set. Any column with the same name as a derived column
    is replaced. All other columns pass through, regardless of their names.
    """
    derived_fields = StructType.fromDDL(derived_ddl).fields
    input_names = [name.lower() for name in df.columns]
    dropped_names = {field.name.lower() for field in derived_fields} | (
        set() if keep_sources else {name.lower() for name in source_columns}
    )
    source_indices = [input_names.index(name.lower()) for name in source_columns]
    variable_width_indices = [
        index
        for index in source_indices
        if isinstance(df.schema[index].dataType, (StringType, BinaryType))
    ]
    passthrough_indices = [
        index for index, name in enumerate(input_names) if name not in dropped_names
    ]
    output_fields = [df.schema[index] for index in passthrough_indices] + derived_fields
    positional_schema = StructType()
    for index, field in enumerate(output_fields):
        positional_schema.add(f"c{index}", field.dataType)
    derived_schema = to_arrow_schema(StructType(derived_fields))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, variable_width_indices):
            derived_batch = record_batch(
                derived_schema,
                compute(*(batch.column(index) for index in source_indices)),
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_indices).columns, *derived_batch.columns],
                positional_schema.names,
            )

    positional_df = df.toDF(*(f"c{index}" for index in range(len(input_names))))
    return (
        _limit_arrow_batch_size(positional_df)
        .mapInArrow(process_batches, positional_schema)
        .toDF(*(field.name for field in output_fields))
    )


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of arrays or lists, one per column in `schema_ddl`."""
    schema = parse_arrow_schema(schema_ddl)
    df = _limit_arrow_batch_size(df)
    return df.mapInArrow(
        lambda batches: (
            record_batch(schema, columns) for columns in transform(batches)
        ),
        schema_ddl,
    )


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size, unless a limit is already configured.

    Both the JVM and Python hold several off-heap copies of a batch, and Spark's default allows 64 MB.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(3 * SLICE_BYTES))
    return df


def parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Parse a Spark DDL string into an Arrow schema. Requires a SparkSession, so it cannot run on executors."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, columns, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[int | str],
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of data in `columns`. Oversized rows are not split."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
            for column in columns
        )
        cumulative_bytes = np.cumsum(row_bytes + _ROW_OVERHEAD_BYTES, dtype=np.int64)
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            if stop > start:
                yield batch.slice(start, stop - start)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating null as empty and replacing malformed UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_pylist()]


def unpack_binary(
    values: pa.Array, dtype: str | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as a flat `dtype` array, along with the offsets that delimit each value."""
    values = as_bytes(values)
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return flat_values, (byte_offsets - byte_offsets[0]) // flat_values.itemsize


def pack_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack a flat array and its offsets into binary values. The inverse of `unpack_binary`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * flat_values.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat_values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
