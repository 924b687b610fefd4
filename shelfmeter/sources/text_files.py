"""Read and write text files as (file_name, line_no, line) tables, plus the jobs' CSV and JSON output formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmeter.filesystem import HadoopPath, literal_path
from shelfmeter.frames import local_frame, union_all
from shelfmeter.operators.identifiers import map_file_name
from shelfmeter.schemas import BIGINT, LINES, TEXT, schema
from shelfmeter.workspace import snapshot

MAPPING = schema(identifier=TEXT, record=TEXT)
PAYLOADS = schema(file_name=TEXT, batch_no=BIGINT, requests=ArrayType(TEXT))

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}


def read_lines(
    spark: SparkSession, paths: Sequence[str], base: str | None = None
) -> DataFrame:
    """Read plain and gzip files, or folders of them, into lines numbered from 1 within each file.

    `file_name` is the file's path, relative to `base` if it is under it. Part files from `write_line_files`
    are read as one logical file. The text is materialized once in the shared folder, so that downstream
    stages run in parallel even though gzip files are not splittable.
    """
    prefix = "" if base is None else f"{HadoopPath(spark, base).uri()}/"
    return _with_line_numbers(
        _read_raw_lines(spark, paths), _file_name(F.col("path"), prefix)
    )


def read_map_files(sites: DataFrame, base: str | None = None) -> DataFrame:
    """Read only the map files referenced by `sites`, using their registry names as `file_name`.

    A name is a URI or a path, and relative paths are resolved against `base`. A missing file produces no rows.
    Each existing file gets an extra marker row with a null line.
    """
    spark = sites.sparkSession
    names = set(map(map_file_name, sites.collect())) - {None}
    resolved_paths = {
        name: HadoopPath(spark, base or ".").resolve(name) for name in sorted(names)
    }
    paths = {
        name: literal_path(resolved.path)
        for name, resolved in resolved_paths.items()
        if resolved.exists()
    }
    file_markers = local_frame(spark, [(name, None, None) for name in paths], LINES)
    if not paths:
        return file_markers
    raw_lines = union_all(
        _read_raw_lines(spark, [path]).withColumn("name", F.lit(name))
        for name, path in paths.items()
    )
    return _with_line_numbers(raw_lines, F.col("name")).unionByName(file_markers)


def _read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    text = spark.read.option("recursiveFileLookup", True).text(
        list(paths), lineSep="\n"
    )
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def _with_line_numbers(df: DataFrame, file_name: Column) -> DataFrame:
    lines = snapshot(df.withColumn("row", F.monotonically_increasing_id()))
    split_keys = df.drop("line").columns
    # Row ids are consecutive within a split, so per-split row counts are enough to derive the line numbers.
    splits = lines.groupBy(*split_keys).agg(
        F.max("row").alias("last_row"), F.count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_name").orderBy(F.length("path"), *split_keys)
    line_offset = F.sum("lines").over(file_window) - F.col("last_row")
    split_offsets = splits.withColumn("file_name", file_name).withColumn(
        "shift", line_offset
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return lines.join(snapshot(split_offsets), split_keys).select(
        "file_name", line_no, "line"
    )


def _file_name(uri: Column, prefix: str) -> Column:
    path = F.regexp_replace(_percent_decode(uri), "^file:/+", "file:/")
    partition_value = F.regexp_extract(path, r"/file=([^/]*\.parts)/[^/]+\z", 1)
    # The name was escaped once by `write_line_files` and again by Spark as a partition value.
    original_name = F.regexp_replace(
        _percent_decode(_percent_decode(partition_value)), r"\.parts\z", ""
    )
    relative_path = F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)
    return F.when(partition_value != "", original_name).otherwise(relative_path)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def write_line_files(lines: DataFrame, folder: str) -> None:
    """Write a table of lines as text, with gzip for file names that end in '.gz'.

    Each file becomes a folder of part files in line order, so that large files are written in parallel.
    """
    escaped_name = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
    is_gzip = F.col("file_name").endswith(".gz")
    for subfolder, compression, condition in [
        ("plain", "none", ~is_gzip),
        ("gzip", "gzip", is_gzip),
    ]:
        file_lines = lines.filter(condition).withColumn(
            "file", F.concat(escaped_name, F.lit(".parts"))
        )
        sorted_lines = file_lines.repartitionByRange(
            "file", "line_no"
        ).sortWithinPartitions("file", "line_no")
        sorted_lines.select("file", "line").write.partitionBy("file").text(
            f"{folder}/{subfolder}", compression
        )


def write_mapping(mapping: DataFrame, folder: str) -> None:
    """Write `identifier,record` CSV files with a header. Quoting keeps every value exactly as it is."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    mapping.select(MAPPING.names).write.options(
        **_CSV_DIALECT, **whitespace_options
    ).csv(folder)


def read_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files written by `write_mapping`."""
    return (
        spark.read.schema(MAPPING)
        .options(**_CSV_DIALECT, multiLine=True)
        .csv(folder)
        .fillna("")
    )


def write_payloads(batches: DataFrame, folder: str) -> None:
    """Write batches as JSON Lines, each with its `requests` list, source file name and batch number."""
    batches.select(PAYLOADS.names).write.json(folder)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines files written by `write_payloads`."""
    return spark.read.schema(PAYLOADS).option("mode", "FAILFAST").json(folder)
