"""Write multi-member gzip files and read individual members by byte range.

Spark's built-in readers cannot seek, so tasks access the files through `pyarrow.fs`: HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import hashlib
import zlib
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path. Hadoop leaves local paths unescaped, so they cannot be parsed as URIs."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class MemberWriter:
    """Writes gzip members to a hidden temporary file, then renames it to its content hash.

    A failed task leaves no visible partial file, and a retry writes to the same name. A recorded file name
    therefore always refers to the same bytes.
    """

    def __init__(self, folder: str, level: int) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._hash = hashlib.sha256()
        self._level = level
        self.size = 0

    def add(self, content: bytes) -> tuple[int, int]:
        """Append `content` as a gzip member and return its offset and compressed length."""
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._stream.write(member)
        self._hash.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash, and return the new name."""
        self._stream.close()
        name = self._hash.hexdigest()[:32] + suffix
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


class MemberReader:
    """Reads gzip members from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_filesystem(folder)
        self._name: str | None = None
        self._file: pa.NativeFile | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None
