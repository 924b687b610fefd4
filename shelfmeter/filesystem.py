"""Directory listings and small control files on any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

import re
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        child = HadoopPath(self.spark, f"{self.path}/{name}")
        child._fs = self._fs
        return child

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    def resolve(self, path: str) -> HadoopPath:
        """Resolve `path` relative to this directory. Absolute paths and URIs are used as is."""
        return (
            HadoopPath(self.spark, path)
            if re.match(r"([A-Za-z][\w+.-]*:)?/", path)
            else self / path
        )

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def children(self) -> list[str]:
        """List the entry names in this directory, excluding those Spark's readers treat as hidden."""
        if self.is_file():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_data_file(self) -> list[str] | None:
        """Return the relative path components of the first data file, if any; empty if this path is a file."""
        if not self.exists():
            return None
        for name in self.children():
            if (child_parts := (self / name).first_data_file()) is not None:
                return [name, *child_parts]
        return [] if self.is_file() else None

    def parquet_schema(self) -> str:
        """Read the schema from this Parquet file's footer as a string."""
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile").fromPath(
            self._path, self._fs.getConf()
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(file)
        ) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)


class TemporaryFolder(HadoopPath):
    """A new, randomly named directory under `parent`, deleted on application exit unless `keep` is called."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.name = f"shelfmeter-{purpose}-{uuid4().hex}"
        self.kept = False
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self.kept = True

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
