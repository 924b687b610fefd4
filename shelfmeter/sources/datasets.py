"""Parquet datasets with a declared schema and partition-level reads and overwrites."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmeter.filesystem import HadoopPath, TemporaryFolder, literal_path
from shelfmeter.frames import join_null_safe
from shelfmeter.schemas import SchemaError
from shelfmeter.session import configured
from shelfmeter.sources import swaps
from shelfmeter.sources.parquet_files import partition_names, read_files

# Values of the leading partition columns, such as (7, 2024) for one site and year. None matches any value.
PartitionPrefix = Sequence[int | str | None]

# Write cost depends on file count as well as data size, so parallelize even small writes across all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}

# Use small input splits: each task sorts its output, and rows are about 10x larger in memory than in Parquet.
_SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory. Writes are partitioned by `partitions` and sorted by `order`.

    Files may omit the schema's `optional` columns. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = ()
    order: Sequence[str] = ()
    optional: Collection[str] = ()

    @property
    def location(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def create(self) -> Dataset:
        """Create the directory if it does not exist, so a new dataset reads as empty."""
        self.location.make_folder()
        return self

    def recover(self) -> Dataset:
        """Complete a write that was interrupted while committing its files. Runs before every write."""
        swaps.finish_swap(self.location)
        return self

    def read(
        self,
        prefixes: Iterable[PartitionPrefix] | None = None,
        *,
        all_columns: bool = False,
    ) -> DataFrame:
        """Read the dataset with its declared schema, allowing mixed numeric widths and partition depths.

        Fails if the dataset does not exist, any file lacks a required column, or a value does not fit its type.
        An optional column missing from any file is dropped, so a job that depends on it also fails.
        With `all_columns`, return the columns of all files, filled with null where a file lacks one.

        Only partitions matching `prefixes` are listed and scanned; a prefix with no data is not an error. If the
        stored partitioning is coarser than a prefix, the result includes extra rows that the caller must filter.
        """
        root = self.location
        if not root.exists():
            raise FileNotFoundError(f"no dataset at {self.path}")
        if swaps.is_swap_pending(root):
            raise OSError(
                f"{self.path} is being changed. If that job has died, run it again or run 'recover'"
            )
        folders = (
            [""]
            if prefixes is None
            else _resolve_partition_folders(root, set(map(tuple, prefixes)))
        )
        return read_files(
            root,
            [(root / folder).path for folder in folders],
            self.schema,
            self.optional,
            all_columns,
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` to the dataset."""
        self._prepare_to_write()
        write_partitioned(df, self.path, self.partitions, self.order)

    def append_once(self, df: DataFrame, write_id: str) -> None:
        """Append `df` atomically and idempotently, skipping the write if `write_id` is already committed."""
        if not swaps.is_swap_complete(self.recover().location, write_id):
            with self.draft(df) as staged_write:
                staged_write.append(write_id)

    def replace(
        self, df: DataFrame, periods: DataFrame, *, regroup: bool = True
    ) -> None:
        """Replace the partitions for `periods` with `df`, leaving all others unchanged. See `StagedWrite.replace`.

        `df` may be derived from this dataset. See `write_partitioned` for `regroup`.
        """
        with self.draft(df, regroup=regroup) as staged_write:
            staged_write.replace(periods)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in `df`, without retaining their history."""
        if not self.partitions:
            raise SchemaError(f"{self.path} has no partitions to overwrite")
        self._prepare_to_write()
        write_partitioned(df, self.path, self.partitions, self.order, "overwrite")

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], deleted: Column | None = None
    ) -> None:
        """Upsert `changes` by `keys`, treating rows that match the `deleted` condition as deletes.

        The operation is idempotent, and only reads and rewrites affected partitions. A key must always map to
        the same partition. `changes` is evaluated several times, so pass a snapshot.
        """
        affected_partitions = changes.select(*self.partitions).distinct()
        upserts = (changes if deleted is None else changes.filter(~deleted)).select(
            self.schema.names
        )
        if self._prepare_to_write():
            unchanged = join_null_safe(
                self.read(affected_partitions.collect()),
                changes.select(*keys),
                keys,
                "left_anti",
            )
            self.replace(unchanged.unionByName(upserts), affected_partitions)
        else:
            self.append(upserts)

    @contextmanager
    def draft(self, df: DataFrame, *, regroup: bool = True) -> Iterator[StagedWrite]:
        """Write `df` to a staging directory. The dataset only changes if the `with` block commits the write."""
        self._prepare_to_write()
        with swaps.draft_folder(self.location) as staging_dir:
            write_partitioned(
                df, staging_dir.path, self.partitions, self.order, regroup=regroup
            )
            yield StagedWrite(self, staging_dir, df.schema)

    def _prepare_to_write(self) -> bool:
        """Recover any interrupted write, validate the layout, and return whether the dataset has data.

        Mixing partition layouts would make the dataset unreadable to other tools.
        """
        root = self.recover().location
        sample = root.first_data_file()
        if sample is None:
            return False
        if (
            not sample
            or partition_names(sample) != tuple(self.partitions)
            or (root / "_spark_metadata").exists()
        ):
            raise SchemaError(
                f"{self.path} is not a batch dataset partitioned by {list(self.partitions)}"
            )
        return True


@dataclass(frozen=True)
class StagedWrite:
    """Data staged in a dataset's partition layout but not yet committed."""

    dataset: Dataset
    folder: TemporaryFolder
    schema: StructType

    def read(self) -> DataFrame:
        return self.dataset.spark.read.schema(self.schema).parquet(
            literal_path(self.folder.path)
        )

    def append(self, write_id: str | None = None) -> None:
        """Commit the staged files by moving them into the dataset."""
        swaps.swap_in(self.dataset.location, self.folder, [], write_id)

    def replace(self, periods: DataFrame) -> None:
        """Commit the staged files, moving the existing data for `periods` to the dataset's history.

        `periods` contains the leading partition columns, where null matches any value.
        """
        root = self.dataset.location
        partition_cols = self.dataset.partitions
        if periods.columns != list(partition_cols[: len(periods.columns)]):
            raise SchemaError(f"{root.path} cannot be replaced by {periods.columns}")
        prefixes = (
            set(map(tuple, periods.distinct().collect())) if root.children() else set()
        )
        if any(prefix[0] is None for prefix in prefixes):
            raise ValueError(f"a period to replace must name its {partition_cols[0]}")
        swaps.swap_in(
            root, self.folder, _resolve_partition_folders(root, prefixes, exact=True)
        )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] = (),
    mode: str = "append",
    *,
    regroup: bool = True,
) -> None:
    """Write partitioned Parquet, with one file per small partition and multiple files per large one.

    Overwrite mode only replaces the partitions present in `df`. Set `regroup=False` to skip the rebalance shuffle
    when rows are already co-located, such as when they were only filtered from files with the same layout.
    """
    output_df = df.hint("rebalance", *partition_cols) if regroup else df
    conf = _PARALLEL_WRITE_CONF if regroup else _SMALL_SPLITS_CONF
    if sort_cols:
        output_df = output_df.sortWithinPartitions(
            *dict.fromkeys([*partition_cols, *sort_cols])
        )
    writer = output_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    with configured(df.sparkSession, conf if partition_cols else {}):
        writer.partitionBy(*partition_cols).parquet(path)


def _resolve_partition_folders(
    parent: HadoopPath, prefixes: set[tuple], exact: bool = False
) -> list[str]:
    """Return non-overlapping directories, relative to `parent`, that cover all rows matching `prefixes`.

    An empty string denotes `parent` itself. With `exact`, raise if the partitioning is too coarse to isolate the rows.
    """
    if not prefixes:
        return []
    if any(all(value is None for value in prefix) for prefix in prefixes):
        return [""]
    names = parent.children()
    if parent.is_file() or any("=" not in name for name in names):
        if exact:
            raise SchemaError(f"{parent.path} can only be replaced as a whole")
        return [""]
    tails = defaultdict(set)
    for value, *tail in prefixes:
        tails[None if value is None else str(value)].add(tuple(tail))
    return [
        f"{name}/{subpath}".rstrip("/")
        for name in names
        for subpath in _resolve_partition_folders(
            parent / name, tails[name.partition("=")[2]] | tails[None], exact
        )
    ]
