"""A Parquet table maintained by merging batches of upserts and deletes."""

import time
from collections import deque
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from kinfold.operators.changes import get_latest_records
from kinfold.operators.frames import extend
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import Folder

BatchRange = tuple[int, int]


class KeyedTable:
    """A merge-on-read table with one row per key, so applying a batch costs no more than writing it.

    Rows are deduplicated by key, keeping the highest `order` value (by default, the most recently merged row). If that
    row fails the `live` predicate, it is a tombstone. Tombstones are hidden from reads but retained, so that an older,
    late-arriving row cannot restore a deleted key.

    Compaction is tiered, as in an LSM tree: each batch is a level-0 run, and every `fan_in` runs of a level are
    compacted into one run of the next. Read and write amplification therefore grow logarithmically with the number of
    batches. Superseded runs written by this instance are deleted after `keep_for`, so in-flight reads can finish.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        *,
        order: str = "_batch",
        live: str = "true",
        fan_in: int = 16,
        keep_for: timedelta = timedelta(hours=1),
    ):
        self._folder = folder
        self._keys = list(keys)
        self._order = order
        self._live = live
        self._fan_in, self._keep_for = fan_in, keep_for
        self._own: set[BatchRange] = set()
        self._superseded: deque[tuple[float, BatchRange]] = deque()

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch with at most one row per key. Batch IDs must increase; replaying a batch is a no-op."""
        runs = self._runs()
        if runs and batch_id <= runs[-1][1]:
            return
        run = self._write(extend(df, _batch=f"{batch_id}L"), (0, batch_id))
        while (
            len(level_runs := [other for other in runs if other[0] == run[0]] + [run])
            >= self._fan_in
        ):
            run = self._write(self._winners(level_runs), (run[0] + 1, batch_id))
            self._superseded.extend(
                (time.monotonic(), old_run)
                for old_run in level_runs
                if old_run in self._own
            )
            self._own.difference_update(level_runs)
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0]
            >= self._keep_for.total_seconds()
        ):
            self._run_folder(self._superseded.popleft()[1]).delete()

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed batch."""
        if not (runs := self._runs()):
            raise FileNotFoundError(
                f"no batch has been merged into {self._folder.path}"
            )
        return self._winners(runs).filter(self._live).drop("_batch")

    def _runs(self) -> list[BatchRange]:
        """Return the (level, last batch ID) of each run not yet compacted into a higher level, oldest first."""
        runs = []
        for level in reversed(self._folder.numbered("level")):
            runs += [
                (level, batch_id)
                for batch_id in self._level(level).batches()
                if not runs or batch_id > runs[-1][1]
            ]
        return runs

    def _winners(self, runs: list[BatchRange]) -> DataFrame:
        reader = self._folder.spark.read.option("recursiveFileLookup", True)
        df = reader.parquet(*(self._run_folder(run).path for run in runs))
        return df if len(runs) == 1 else get_latest_records(df, self._keys, self._order)

    def _write(self, df: DataFrame, run: BatchRange) -> BatchRange:
        self._level(run[0]).append(df, run[1])
        self._own.add(run)
        return run

    def _level(self, level: int) -> BatchLog:
        return BatchLog(self._folder / f"level={level}")

    def _run_folder(self, run: BatchRange) -> Folder:
        return self._level(run[0]).batch_folder(run[1])
