"""Versioned releases of a table built from delivered files, with lineage.

A release is an immutable version at a fixed path. It holds the table in each of its formats and
lists the source deliveries with their hashes, so any figure can be traced back to its inputs.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.operators.common.ranking import with_positions
from civiclake.session import run_concurrently
from civiclake.sources.tables import read_table, save_table
from civiclake.sources.versions import VersionStore

_DELIVERIES = "deliveries.parquet"


def _compute_fingerprint(deliveries: DataFrame, settings: Sequence) -> str:
    """Return a marker file name that identifies a release's inputs, regardless of row order."""
    row_json = F.to_json(F.struct(*sorted(deliveries.columns)), {"timeZone": "UTC"})
    hash_sum = F.sum(
        F.conv(F.substring(F.sha2(row_json, 256), 1, 16), 16, 10).cast("decimal(38)")
    )
    payload = repr([*deliveries.agg(F.count("*"), hash_sum).first(), *settings])
    return f"_INPUTS-{hashlib.sha256(payload.encode()).hexdigest()}"


class Releases:
    """Releases of the table `name` in a folder, numbered from 1. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        formats: Sequence[str] = ("parquet", "csv"),
    ):
        self.spark = spark
        self.name = name
        self.formats = formats
        self.versions = VersionStore(spark, folder)

    def count(self) -> int:
        """Return the current release number, or 0 if there is none. Excludes failed attempts."""
        return len(self._folders())

    def publish(
        self,
        deliveries: DataFrame,
        settings: Sequence,
        build_sorted_df: Callable[[], DataFrame],
    ) -> int:
        """Publish the rows with a `position` column and return the release number.

        If a release with the same `deliveries` and `settings` exists, its number is returned
        without computing the rows. This makes retries and reruns idempotent.
        """
        fingerprint = _compute_fingerprint(deliveries, [*settings, *self.formats])
        for number, folder in enumerate(self._folders(), 1):
            if storage.exists(self.spark, storage.join_path(folder, fingerprint)):
                return number
        df = with_positions(build_sorted_df())
        tables = {f"{self.name}.{fmt}": df for fmt in self.formats} | {
            _DELIVERIES: deliveries
        }
        with self.versions.next() as folder:
            paths = (storage.join_path(folder, name) for name in tables)
            writes = [
                partial(save_table, *pair) for pair in zip(tables.values(), paths)
            ]
            run_concurrently(self.spark, writes)
            storage.touch(self.spark, storage.join_path(folder, fingerprint))
        return self.count()

    def path(self, number: int | None = None, file_format: str | None = None) -> str:
        """Return a release's table path, defaulting to the current release and the first format."""
        table = f"{self.name}.{file_format or self.formats[0]}"
        return storage.join_path(self._folder(number), table)

    def read(
        self, number: int | None = None, file_format: str | None = None
    ) -> DataFrame:
        """Read a release using the schema of its first format."""
        schema = read_table(self.spark, self.path(number)).schema
        return read_table(self.spark, self.path(number, file_format), schema)

    def deliveries(self, number: int | None = None) -> DataFrame:
        """Return the source files a release was built from."""
        return read_table(
            self.spark, storage.join_path(self._folder(number), _DELIVERIES)
        )

    def _folders(self) -> list[str]:
        return list(self.versions.newest_first())[::-1]

    def _folder(self, number: int | None) -> str:
        folders = self._folders()
        number = len(folders) if number is None else number
        if not 1 <= number <= len(folders):
            raise FileNotFoundError(
                f"No release {number} of {self.name} in {self.versions.root}"
            )
        return folders[number - 1]
