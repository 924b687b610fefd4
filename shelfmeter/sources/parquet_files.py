"""Read Parquet files with different columns, numeric types and partition depths as one table.

With a single read schema, Spark would silently fill missing columns with nulls and fail on numeric types of a
different width. To avoid this, all footers are read first and files are scanned in groups by schema and partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from shelfmeter.filesystem import HadoopPath, literal_path
from shelfmeter.frames import local_frame, union_all
from shelfmeter.schemas import TEXT, TIMESTAMP_NTZ, SchemaError, schema
from shelfmeter.session import configured

# Up to this many footers, reading on the driver is faster than starting a Spark job.
_FOOTERS_WITHOUT_A_JOB = 64

# Cache of the column types that Spark infers for each footer schema.
_SPARK_TYPES: dict[str, dict[str, DataType]] = {}


@dataclass(frozen=True)
class _FileGroup:
    """Files that share the same columns, data types and partition columns."""

    types: dict[str, DataType]
    partitions: tuple[str, ...]
    paths: list[str]

    def has(self, column: str) -> bool:
        return column in self.types or column in self.partitions

    def as_stored(self, field: StructField) -> StructField:
        stored_type = (
            field.dataType
            if field.name in self.partitions
            else self.types.get(field.name, field.dataType)
        )
        # Reading TIMESTAMP directly as TIMESTAMP_NTZ gives the UTC time. A cast would apply the session time zone.
        return (
            field
            if (stored_type, field.dataType) == (TimestampType(), TIMESTAMP_NTZ)
            else StructField(field.name, stored_type)
        )


def read_files(
    root: HadoopPath,
    folders: Sequence[str],
    declared: StructType,
    optional_columns: Collection[str],
    all_columns: bool,
) -> DataFrame:
    """Read all files in `folders`, which must be at or below `root`. See `Dataset.read` for the output columns."""
    spark = root.spark
    file_groups = _group_files_by_schema(root, folders, declared) if folders else []
    if not file_groups:
        return local_frame(spark, [], declared)
    for group in file_groups:
        if missing := [
            name
            for name in declared.names
            if name not in optional_columns and not group.has(name)
        ]:
            raise SchemaError(f"{group.paths[0]} lacks the columns {missing}")
    if all_columns:
        target = StructType(
            [*declared, *_infer_undeclared_fields(spark, file_groups, declared)]
        )
    else:
        target = StructType(
            [
                field
                for field in declared
                if all(group.has(field.name) for group in file_groups)
            ]
        )

    scans = defaultdict(list)
    for group in file_groups:
        scans[
            StructType(list(map(group.as_stored, target))), group.partitions
        ] += group.paths

    def scan_files(
        stored_schema: StructType, partitions: Sequence[str], paths: Sequence[str]
    ) -> DataFrame:
        reader = spark.read.schema(stored_schema).options(
            **{"basePath": root.path} if partitions else {}
        )
        df = _load(spark, reader, folders if len(scans) == 1 else paths)
        return df.select(
            *(
                _cast_lossless(old, new.dataType)
                for old, new in zip(stored_schema, target)
            )
        )

    return union_all(scan_files(*scan_key, paths) for scan_key, paths in scans.items())


def partition_names(path_segments: Sequence[str]) -> tuple[str, ...]:
    """Extract the partition column names from a file's path segments."""
    return tuple(
        segment.partition("=")[0] for segment in path_segments[:-1] if "=" in segment
    )


def _load(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    # Cap listing parallelism. By default, Spark would launch one task per path.
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        )
    }
    with configured(spark, conf if len(paths) > 1 else {}):
        return reader.parquet(*map(literal_path, paths))


def _group_files_by_schema(
    root: HadoopPath, folders: Sequence[str], declared: StructType
) -> list[_FileGroup]:
    spark, depth = root.spark, root.depth()
    uris = _load(
        spark, spark.read.schema(declared).option("recursiveFileLookup", True), folders
    ).inputFiles()
    paths = defaultdict(list)
    for footer, uri in _read_footers(spark, uris):
        if footer not in _SPARK_TYPES:
            _SPARK_TYPES[footer] = {
                field.name: field.dataType
                for field in _load(spark, spark.read, [unquote(uri)]).schema
            }
        paths[
            footer, partition_names(urlsplit(uri).path.split("/")[depth + 1 :])
        ].append(unquote(uri))
    return [
        _FileGroup(_SPARK_TYPES[footer], partitions, files)
        for (footer, partitions), files in sorted(paths.items())
    ]


def _read_footers(
    spark: SparkSession, uris: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (schema text, URI) per file. Footers not read on executors are read through Hadoop on the driver."""
    footer_groups = (
        _read_footers_on_executors(spark, uris)
        if len(uris) > _FOOTERS_WITHOUT_A_JOB
        else [(None, uris)]
    )
    for footer, group_uris in footer_groups:
        for uri in group_uris:
            yield footer or HadoopPath(spark, unquote(uri)).parquet_schema(), uri


def _read_footers_on_executors(
    spark: SparkSession, uris: Sequence[str]
) -> list[tuple[str | None, list[str]]]:
    def read_partition_footers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, fs_and_root = defaultdict(list), None
            for uri in batch["uri"].to_pylist():
                path = urlsplit(uri).path
                try:
                    fs_and_root = fs_and_root or fs.FileSystem.from_uri(
                        uri.removesuffix(path) + "/"
                    )
                    footer = pq.read_metadata(
                        fs_and_root[1].rstrip("/") + unquote(path),
                        filesystem=fs_and_root[0],
                    )
                    groups[str(footer.schema).partition("\n")[2]].append(uri)
                except (OSError, pa.ArrowException):
                    groups[None].append(uri)
            columns = [
                pa.array(list(groups), pa.string()),
                pa.array(list(groups.values()), pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["footer", "uris"])

    uris_df = local_frame(spark, [(uri,) for uri in uris], schema(uri=TEXT))
    return uris_df.mapInArrow(
        read_partition_footers, "footer string, uris array<string>"
    ).collect()


def _infer_undeclared_fields(
    spark: SparkSession, kinds: Sequence[_FileGroup], declared: StructType
) -> list[StructField]:
    """Return the undeclared columns found in any file, each with the narrowest common type across files."""
    types_by_column = defaultdict(set)
    for group in kinds:
        for name in group.types.keys() - set(declared.names):
            types_by_column[name].add(group.types[name])

    def find_common_type(dtypes: Collection[DataType]) -> DataType:
        return (
            spark.range(0)
            .select(F.coalesce(*(F.lit(None).cast(dtype) for dtype in dtypes)))
            .schema[0]
            .dataType
        )

    return [
        StructField(name, TEXT if TEXT in dtypes else find_common_type(dtypes))
        for name, dtypes in sorted(types_by_column.items())
    ]


def _cast_lossless(field: StructField, target: DataType) -> Column:
    """Cast a column to `target`, failing on any lossy conversion regardless of the session's ANSI mode."""
    value = F.col("`" + field.name.replace("`", "``") + "`")
    if field.dataType == target:
        return value
    converted = value.try_cast(target)
    error_message = F.concat(
        F.lit(f"{field.name} does not fit {target.simpleString()}: "), value.cast(TEXT)
    )
    is_lossless = converted.try_cast(field.dataType).eqNullSafe(value)
    return (
        F.when(is_lossless, converted)
        .otherwise(F.raise_error(error_message))
        .alias(field.name)
    )
