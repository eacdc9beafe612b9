"""A merge-on-read Parquet table with atomic merges whose cost scales with the size of the change.

Each merge writes only its own rows to a new numbered folder, then adds a commit marker. Readers see
only committed folders, so an interrupted merge leaves the previous table readable. Reads combine
the latest snapshot with later deltas, and compaction stores that result as the next snapshot. When
too many deltas accumulate, they are compacted into one folder; the snapshot is rewritten only once
they are at least as large as it is. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civiclake import storage

_STEP_NAME = re.compile(r"(\d{9})-(?:changes(?:-from-(\d{9}))?|snapshot)")
_COMMIT_MARKER = "_COMMITTED"


def _first_merge_number(step: str) -> str:
    """Return the number of the earliest merge included in a step."""
    step_number, first_number = _STEP_NAME.fullmatch(step).groups()
    return first_number or step_number


class MergeTable:
    """A stored table with a `combine` function that reduces old and new rows to the current state.

    `combine` must give the same result whether it is applied to all rows at once or to its own
    previous output plus the newer rows. The same holds for `combine_receipts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        combine_receipts: Callable[[DataFrame], DataFrame] = lambda receipts: receipts,
    ):
        self.spark = spark
        self.path = str(path)
        self.combine = combine
        self.compact_after = compact_after
        self.combine_receipts = combine_receipts

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._live_steps())

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        steps = self._live_steps()
        df = self._read(steps, "rows")
        if df is None:
            raise FileNotFoundError(f"Nothing has been merged into {self.path}")
        return (
            df
            if len(steps) == 1 and steps[0].endswith("snapshot")
            else self.combine(df)
        )

    def receipts(self) -> DataFrame | None:
        """Return the receipts of all committed merges, or None if there are none."""
        return self._receipts(self._live_steps())

    def merge(self, changes: DataFrame, receipts: DataFrame | None = None) -> None:
        """Atomically commit `changes` along with `receipts` that identify their inputs.

        Receipts let a non-idempotent job, such as a count, skip inputs it has already merged.
        """
        self._commit("changes", changes, receipts)
        if len(steps := self._live_steps()) > self.compact_after:
            self._gather(steps)

    def compact(self) -> None:
        """Compact pending changes into a snapshot, which can be read without a shuffle."""
        if any(not step.endswith("snapshot") for step in self._live_steps()):
            self._commit("snapshot", self.read(), self.receipts())

    def superseded(self) -> list[str]:
        """List folders that new readers no longer use; a retention policy may delete them."""
        live = self._live_steps()
        unused = (
            step
            for step in self._steps()
            if live and step < live[0] and step not in live
        )
        return [storage.join_path(self.path, step) for step in unused]

    def _gather(self, steps: list[str]) -> None:
        """Compact recent steps, back to the oldest one no larger than all newer steps combined."""
        sizes = [
            storage.get_disk_usage(self.spark, storage.join_path(self.path, step))[1]
            for step in steps
        ]
        eligible_indices = [i for i, size in enumerate(sizes) if size <= sum(sizes[:i])]
        steps_to_compact = steps[: 1 + max([1, *eligible_indices])]
        if steps_to_compact == steps:
            self.compact()
        else:
            kind = f"changes-from-{_first_merge_number(steps_to_compact[-1])}"
            self._commit(
                kind,
                self._read(steps_to_compact, "rows"),
                self._receipts(steps_to_compact),
            )

    def _steps(self) -> list[str]:
        return sorted(
            filter(
                _STEP_NAME.fullmatch, storage.list_child_names(self.spark, self.path)
            )
        )

    def _live_steps(self) -> list[str]:
        """List committed steps not superseded by compaction, newest first, back to the snapshot."""
        live = []
        for step in reversed(self._steps()):
            if live and step >= _first_merge_number(live[-1]):
                continue
            if storage.exists(
                self.spark, storage.join_path(self.path, step, _COMMIT_MARKER)
            ):
                live.append(step)
                if step.endswith("snapshot"):
                    break
        return live

    def _read(self, steps: list[str], subfolder: str) -> DataFrame | None:
        folders = [storage.join_path(self.path, step, subfolder) for step in steps]
        folders = [folder for folder in folders if storage.exists(self.spark, folder)]
        return self.spark.read.parquet(*folders) if folders else None

    def _receipts(self, steps: list[str]) -> DataFrame | None:
        receipts = self._read(steps, "receipts")
        return None if receipts is None else self.combine_receipts(receipts)

    def _commit(self, kind: str, df: DataFrame, receipts: DataFrame | None) -> None:
        number = 1 + max((int(step.split("-")[0]) for step in self._steps()), default=0)
        folder = storage.join_path(self.path, f"{number:09d}-{kind}")
        df.write.parquet(storage.join_path(folder, "rows"))
        if receipts is not None:
            receipts.write.parquet(storage.join_path(folder, "receipts"))
        storage.touch(self.spark, storage.join_path(folder, _COMMIT_MARKER))
