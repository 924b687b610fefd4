"""Crash-safe dataset updates using folder swaps.

New rows are first staged in full in a draft folder inside the dataset. A manifest records the folders to replace
before anything is moved. The old folders then move to `_history`, and the staged ones replace them. No rows are
deleted. Any process that finds a pending manifest resumes the swap, which can be interrupted any number of times.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from shelfmeter.filesystem import HadoopPath, TemporaryFolder

_DRAFTS = "_drafts"
_HISTORY = "_history"
_NOTE = "_swap.json"


@contextmanager
def draft_folder(root: HadoopPath) -> Iterator[TemporaryFolder]:
    """Yield a staging folder for new rows. It is removed on exit unless an interrupted swap still needs it."""
    folder = TemporaryFolder(root.spark, (root / _DRAFTS).path, "rows")
    try:
        yield folder
    finally:
        if not folder.kept:
            folder.discard()


def swap_in(
    root: HadoopPath,
    draft: TemporaryFolder,
    old_folders: Sequence[str],
    name: str | None = None,
) -> None:
    """Move `old_folders` to history under `name` (timestamped by default), then move the staged files into the dataset."""
    name = name or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{draft.name[-8:]}"
    draft.keep()
    (root / _NOTE).write_text(
        json.dumps({"name": name, "draft": draft.name, "retired": list(old_folders)})
    )
    finish_swap(root)
    draft.discard()


def finish_swap(root: HadoopPath) -> None:
    """Complete the pending swap recorded in the dataset's manifest, if any."""
    if not is_swap_pending(root):
        return
    manifest = json.loads((root / _NOTE).read_text())
    history = root / _HISTORY / manifest["name"]
    for folder in manifest["retired"]:
        if not (history / folder).exists():
            (root / folder).move_to(history / folder)
    _move_into(root / _DRAFTS / manifest["draft"], root)
    (root / _NOTE).move_to(history / _NOTE)


def is_swap_pending(root: HadoopPath) -> bool:
    return (root / _NOTE).exists()


def is_swap_complete(root: HadoopPath, name: str) -> bool:
    """Return whether the named swap has completed."""
    return (root / _HISTORY / name / _NOTE).exists()


def _move_into(source: HadoopPath, target: HadoopPath) -> None:
    existing_names = set(target.children())
    for name in source.children():
        if name in existing_names:
            _move_into(source / name, target / name)
        else:
            (source / name).move_to(target / name)
