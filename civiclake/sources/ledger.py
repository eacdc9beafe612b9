"""Incremental ingestion of a landing folder, with cost proportional to what changed.

A file whose size and modification time match the recorded values is assumed unchanged and is not
opened. All other files are hashed, and are decoded again only if their content differs.
"""

from collections.abc import Callable, Collection
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.functions.expressions import first_true
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.sources.deliveries import DecodeResult, Deliveries
from civiclake.sources.tables import empty_table, save_table
from civiclake.sources.versions import VersionStore

NEW_CONTENT_STATUSES = ("added", "changed")
SAME_CONTENT_STATUSES = ("unchanged", "touched")

_LEDGER_SCHEMA = (
    "path string, content_length bigint, modified_at timestamp, sha256 string,"
    " row_count bigint, reason string, import_run int, withdrawn boolean"
)
_FILES = "files.parquet"
_RECORDS = "records.parquet"


def find_changes(
    files: Deliveries, manifest: DataFrame, rehash: bool = False
) -> DataFrame:
    """Compare files with a manifest of `path`, `content_length`, `modified_at` and `sha256`.

    The result is materialized. It has the current values of those columns, the `name` on disk, the
    manifest row as `earlier`, and the `change`: added, changed, touched (new modification time
    only), unchanged or removed. `rehash` hashes every file, which also detects edits that preserve
    the size and modification time.
    """
    previous = F.col("earlier")
    joined = files.entries.withColumnRenamed("size", "content_length").join(
        manifest.select("path", F.struct("*").alias("earlier")), "path", "full"
    )
    same_size = F.col("content_length").eqNullSafe(previous.content_length)
    same_mtime = F.col("modified_at").eqNullSafe(previous.modified_at)
    is_removed = F.col("name").isNull()
    reuse_hash = same_size & same_mtime & F.lit(not rehash)
    digest = F.when(reuse_hash, previous.sha256).when(
        ~is_removed, files.folder.sha256()
    )
    change_conditions = {
        "removed": is_removed,
        "added": previous.isNull(),
        "changed": ~same_size | (F.col("sha256") != previous.sha256),
        "touched": ~same_mtime,
    }
    hashed = joined.repartition(files.folder.tasks, "path", "name").withColumn(
        "sha256", digest
    )
    return storage.stage(
        hashed.withColumn("change", first_true(change_conditions, "unchanged"))
    )


def filter_changed_files(files: Deliveries, changes: DataFrame) -> Deliveries:
    """Return the files that `find_changes` classified as added or changed."""
    changed = changes.where(F.col("change").isin(*NEW_CONTENT_STATUSES))
    entries = changed.select(
        "path", "name", F.col("content_length").alias("size"), "modified_at"
    )
    return Deliveries(files.folder, entries)


class IncrementalImport:
    """An incrementally maintained table of a folder's records, equivalent to a full reload.

    Each run that detects a change adds a version with the newly decoded records and a ledger that
    maps every file to the `import_run` holding its records. Both are committed atomically, so a
    failed run leaves the import unchanged and the next run picks up its changes.

    Records of a changed or removed file are soft-deleted by marking the file `withdrawn` in the
    ledger. Once half of a run's records are withdrawn, the rest are compacted into the new run and
    the old run is no longer read. Nothing is physically deleted: see `unused_folders`. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        decode: Callable[[Deliveries], DecodeResult],
    ):
        self.spark = spark
        self.versions = VersionStore(spark, root)
        self.decode = decode

    def sync(self, files: Deliveries, rehash: bool = False) -> DataFrame:
        """Sync with a complete file listing; files missing from it are removed from the import.

        Returns each file's `change`, hash, size, `row_count` and rejection `reason`, if any.
        """
        previous_ledger = self._ledger()
        changes = find_changes(files, previous_ledger.where("NOT withdrawn"), rehash)
        if (
            not self.versions.current()
            or not changes.where("change != 'unchanged'").isEmpty()
        ):
            self._commit(
                self.decode(filter_changed_files(files, changes)),
                changes,
                previous_ledger,
            )
        outcomes = (
            self._ledger().where("NOT withdrawn").select("path", "row_count", "reason")
        )
        report = changes.select("path", "change", "sha256", "content_length")
        return report.join(outcomes, "path", "left").fillna({"row_count": 0})

    def read(self) -> DataFrame:
        """Return the records of all files as of the last committed run."""
        if not self.versions.current():
            raise FileNotFoundError(
                f"Nothing has been imported to {self.versions.root}"
            )
        return self._records(self._runs_in_use(), self._ledger())

    def unused_folders(self) -> list[str]:
        """List old run folders that `read` no longer needs; a retention policy may delete them."""
        in_use = set(map(self.versions.folder, self._runs_in_use()))
        return [
            folder
            for folder in self.versions.superseded(keep=1)
            if folder not in in_use
        ]

    def _ledger(self) -> DataFrame:
        if current := self.versions.current():
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
                storage.join_path(current, _FILES)
            )
        return empty_table(self.spark, _LEDGER_SCHEMA)

    def _runs_in_use(self) -> set[int]:
        """Return runs with records, plus the latest run, which has the schema even if empty."""
        runs = (
            self._ledger()
            .where("row_count > 0")
            .agg(F.collect_set("import_run"))
            .first()[0]
        )
        return (
            {*runs, _parse_run_number(current)}
            if (current := self.versions.current())
            else set()
        )

    def _records(self, runs: Collection[int], ledger: DataFrame) -> DataFrame:
        paths = (storage.join_path(self.versions.folder(run), _RECORDS) for run in runs)
        records = self.spark.read.parquet(*paths)
        join_keys = ["path", "import_run"]
        tombstones = ledger.where("withdrawn").select(*join_keys, "withdrawn")
        # One file may hold most of the rows, so a plain shuffle on path could be skewed.
        flagged = adaptive_lookup(records, tombstones, join_keys, records.columns[:3])
        return (
            flagged.where("withdrawn IS NULL")
            .select(records.columns)
            .drop("import_run")
        )

    def _commit(
        self, decoded: DecodeResult, changes: DataFrame, ledger: DataFrame
    ) -> None:
        records, change = decoded.table(), F.col("change")
        stale_entries = changes.where(change.isin("changed", "removed")).select(
            "earlier.*"
        )
        retained_entries = (
            changes.where(change.isin(*SAME_CONTENT_STATUSES))
            .select(
                F.col("earlier")
                .withField("modified_at", F.col("modified_at"))
                .alias("file")
            )
            .select("file.*")
            .union(
                stale_entries.where("row_count > 0").withColumn(
                    "withdrawn", F.lit(True)
                )
            )
            .union(ledger.where("withdrawn"))
        )
        if runs_to_compact := _find_runs_to_compact(retained_entries):
            records = records.unionByName(
                self._records(runs_to_compact, retained_entries)
            )
        with self.versions.next() as folder:
            run = F.lit(_parse_run_number(folder))
            is_compacted = F.col("import_run").isin(runs_to_compact)
            records_path = storage.join_path(folder, _RECORDS)
            save_table(records.withColumn("import_run", run), records_path)
            decoded_files = (
                changes.where(change.isin(*NEW_CONTENT_STATUSES))
                .join(
                    self.spark.read.parquet(records_path).groupBy("path").count(),
                    "path",
                    "left",
                )
                .join(decoded.refused.select("path", "reason"), "path", "left")
                .withColumn("row_count", F.zeroifnull("count"))
                .withColumns({"import_run": run, "withdrawn": F.lit(False)})
            )
            other_files = retained_entries.where(
                ~(is_compacted & F.col("withdrawn"))
            ).withColumn(
                "import_run", F.when(is_compacted, run).otherwise(F.col("import_run"))
            )
            all_files = other_files.union(decoded_files.select(other_files.columns))
            save_table(all_files, storage.join_path(folder, _FILES))


def _parse_run_number(folder: str) -> int:
    return int(PurePosixPath(folder).name)


def _find_runs_to_compact(ledger: DataFrame) -> list[int]:
    """Return the runs in which at least half of the records are withdrawn."""
    net_row_count = F.sum(
        F.when(F.col("withdrawn"), -F.col("row_count")).otherwise(F.col("row_count"))
    )
    runs = (
        ledger.where("row_count > 0")
        .groupBy("import_run")
        .agg(net_row_count.alias("surplus"))
    )
    return [run.import_run for run in runs.where("surplus <= 0").collect()]
