"""Numbered table versions with atomic commits.

A version is a folder that becomes visible only once it has a commit marker. Readers see all of its
contents, in every format, at once and never see a partial write. A commit only creates one empty
file, so it is also atomic on object stores.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from civiclake import storage

_VERSION_NAME = re.compile(r"\d{9}")
_CLAIM, _MARKER = "_STARTED", "_COMMITTED"


class VersionStore:
    """Manage the versions stored under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def folder(self, version: int) -> str:
        """Return the folder for a version number."""
        return storage.join_path(self.root, f"{version:09d}")

    def newest_first(self) -> Iterator[str]:
        """Yield the folders of committed versions, newest first."""
        for name in reversed(self._names()):
            folder = storage.join_path(self.root, name)
            if storage.exists(self.spark, storage.join_path(folder, _MARKER)):
                yield folder

    def current(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return next(self.newest_first(), None)

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an error."""
        folder = self.folder(1 + max(map(int, self._names()), default=0))
        # If two concurrent writers pick the same version number, the second fails here.
        storage.touch(self.spark, storage.join_path(folder, _CLAIM))
        yield folder
        storage.touch(self.spark, storage.join_path(folder, _MARKER))

    def superseded(self, keep: int = 2) -> list[str]:
        """List removable folders older than the current one, retaining the last `keep` commits."""
        retained = list(self.newest_first())[: max(keep, 1)]
        folders = (storage.join_path(self.root, name) for name in self._names())
        return [
            folder
            for folder in folders
            if retained and folder < retained[0] and folder not in retained
        ]

    def _names(self) -> list[str]:
        return sorted(
            filter(
                _VERSION_NAME.fullmatch, storage.list_child_names(self.spark, self.root)
            )
        )
