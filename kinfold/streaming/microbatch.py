"""Multiplex streams with different schemas into one query and split them again in each micro-batch."""

import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinfold.operators.frames import aggregate_by_keys, union_with_label
from kinfold.operators.skew import Timeline
from kinfold.session import SHUFFLE_PARTITIONS_SETTING, setting
from kinfold.sources.tables import map_concurrently
from kinfold.sources.topics import BatchWriter

# Batches up to this size run faster in a single partition, which avoids shuffles.
SMALL_BATCH_ROWS = 5_000
# The next stage reads and caches each task's output as a single partition, at roughly 200 bytes per row.
ROWS_PER_TASK = 250_000


class SeqRange(NamedTuple):
    """The minimum `seq`, maximum `seq` and row count of a set of rows."""

    first: int | None
    last: int | None
    rows: int


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union named streams, labeling each row's source in `part`. Every stream must have a `seq` column."""
    return union_with_label(
        "part",
        {
            name: df.selectExpr("seq", f"struct(*) AS {name}")
            for name, df in streams.items()
        },
    )


class MicroBatch:
    """A cached micro-batch of the output of `union_streams`.

    `batch[name]` returns the rows of one input stream (a part). `spans` maps each non-empty part to its `SeqRange`.
    """

    def __init__(self, rows: DataFrame, batch_id: int):
        self.number = batch_id
        self.spans: dict[str, SeqRange] = {}
        self._rows = rows
        self._cached = []
        self._outputs = []
        self._replaced: dict[str, DataFrame] = {}

    def __getitem__(self, part: str) -> DataFrame:
        if part in self._replaced:
            df = self._replaced[part]
        else:
            df = self._rows.filter(
                f"part = '{part}'" if part in self.spans else "false"
            ).select(f"{part}.*")
        return df.coalesce(1) if self._size() <= SMALL_BATCH_ROWS else df

    def process(self, handler: Callable[["MicroBatch"], None]) -> None:
        """Call `handler` unless the batch only updates state. Batch 0 is always handled so that the outputs exist."""
        try:
            stats_df = aggregate_by_keys(
                self.cache(self._rows),
                ["part"],
                first="min(seq)",
                last="max(seq)",
                rows="count(*)",
            )
            for part, *stats in stats_df.collect():
                self.spans[part] = _to_seq_range(stats)
            with self._enough_tasks():
                if self.spans or self.number == 0:
                    handler(self)
                if self._outputs:
                    sinks, dfs = zip(*self._outputs)
                    map_concurrently(
                        lambda rows, sink: sink(rows, self.number), dfs, sinks
                    )
        finally:
            for df in reversed(self._cached):
                df.unpersist()

    def replace(self, part: str, rows: DataFrame) -> None:
        """Replace the contents of `part` with `rows` and cache them."""
        seq_range = _to_seq_range(
            self.cache(rows).selectExpr("min(seq)", "max(seq)", "count(*)").first()
        )
        self._replaced[part] = rows if seq_range.rows else rows.filter("false")
        self.spans.pop(part, None)
        if seq_range.rows:
            self.spans[part] = seq_range

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist `rows` until the batch ends. Partitions lost with an executor are recomputed."""
        self._cached.append(rows.persist())
        return rows

    def write(self, *outputs: tuple[BatchWriter, DataFrame]) -> None:
        """Queue (sink, DataFrame) writes. All writes for the batch run concurrently after the handler returns."""
        self._outputs.extend(outputs)

    def timeline(self, rows: DataFrame) -> Timeline:
        """Build a timeline by `key` and `seq` for rows derived from this batch. Small batches skip skew detection."""
        return Timeline.of(rows, "key", "seq", about=self._size())

    def _enough_tasks(self) -> AbstractContextManager:
        """Increase shuffle partitions for a large batch. Streaming otherwise fixes them at the state partition count."""
        spark = self._rows.sparkSession
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        scale_factor = math.ceil(self._size() / (num_partitions * ROWS_PER_TASK))
        return (
            setting(spark, SHUFFLE_PARTITIONS_SETTING, scale_factor * num_partitions)
            if scale_factor > 1
            else nullcontext()
        )

    def _size(self) -> int:
        return sum(seq_range.rows for seq_range in self.spans.values())


def _to_seq_range(stats: Iterable) -> SeqRange:
    return SeqRange(*(None if value is None else int(value) for value in stats))
