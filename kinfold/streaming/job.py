"""A long-running job made up of streaming queries that share a checkpoint root folder."""

import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinfold.session import SHUFFLE_PARTITIONS_SETTING, setting
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import Folder, is_local
from kinfold.sources.topics import BatchWriter
from kinfold.streaming.handover import IntermediateLog
from kinfold.streaming.microbatch import MicroBatch, union_streams

COMMIT_INTERVAL = "1 second"
IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"
MAX_WAIT = timedelta(seconds=5)
POLL_SECONDS = 0.2
GRACE_SECONDS = 20
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
TASK_BYTES_SETTING = "spark.kinfold.replayTaskBytes"
# Batches are cached uncompressed, at several times their size on disk.
DEFAULT_TASK_BYTES = 8 << 20

# Keep state on disk in RocksDB, upload only the changelog on commit, and throttle file listing in idle stages.
# Tracking the state row count would cost a read per write, and per-batch caches are too short-lived to compress.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# In local mode, Hadoop spawns a process for each rename and checksum file, and per-query class loaders would make
# Spark recompile the same code for every stage.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()


class StageBuffer(Protocol):
    """A stage component that buffers rows until more input arrives."""

    def open(self) -> None:
        """Flush all currently buffered rows."""

    def open_if_stuck(self, max_wait: timedelta) -> None:
        """Flush all currently buffered rows if none have been released for `max_wait`."""


class StreamJob:
    """A job made up of stages, each a streaming query with its own checkpoint under `folder`.

    Stages pass results downstream through logs in the same folder. Rebuilding the job on an existing folder resumes it.
    With an empty folder, the job gets a new `identity`, starts without state and reads from the earliest message.

    `state_partitions` cannot change after the first start, so choose it for the expected state size. It defaults to
    `spark.sql.shuffle.partitions`, or to the number of cores in local mode when that is unset.
    """

    def __init__(self, folder: Folder, state_partitions: int | None = None):
        self.folder = folder
        self.gates: list[StageBuffer] = []
        self._state_partitions = state_partitions
        self._stages: list[DataStreamWriter] = []
        self._inputs: dict[str, list[IntermediateLog]] = {}
        if state_partitions:
            self.pin("partitions", {"state_partitions": state_partitions})

    @property
    def identity(self) -> str:
        return self._first_recorded("identity", {"value": uuid.uuid4().hex})["value"]

    @property
    def task_bytes(self) -> int:
        """The target input bytes per task while the job catches up, subject to Parquet row group sizes."""
        return int(
            self.folder.spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
        )

    def pin(self, name: str, settings: dict) -> None:
        """Persist `settings` on first use, and raise if they differ from those the saved state was built with."""
        saved_settings = self._first_recorded(name, settings)
        if saved_settings != settings:
            raise ValueError(
                f"{self.folder.path} was started with {saved_settings} and cannot resume with {settings}"
            )

    def log(self, name: str, reader: str) -> BatchLog:
        """Register and return an intermediate log whose batches are deleted once stage `reader` has consumed them."""
        self._inputs.setdefault(reader, []).append(
            IntermediateLog(self.folder / "logs" / name)
        )
        return self._inputs[reader][-1]

    def quarantine(self, name: str) -> BatchLog:
        """Return the named quarantine log of rejected messages or changes, each with a `reason`."""
        return BatchLog(self.folder / "quarantine" / name)

    def checkpoint(self, stage: str) -> Folder:
        return self.folder / "checkpoints" / stage

    def add(self, stage: str, stream_df: DataFrame, sink: BatchWriter) -> None:
        """Add a stage that writes each micro-batch of `stream_df` to `sink`. Add upstream stages first."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            for log in self._inputs.get(stage, []):
                log.reader_reached(batch_id)
            sink(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
        self._stages.append(
            writer.option("checkpointLocation", self.checkpoint(stage).path)
        )

    def add_parts(
        self,
        stage: str,
        streams: Mapping[str, DataFrame],
        handler: Callable[[MicroBatch], None],
    ) -> None:
        """Add a stage that reads several named streams."""
        self.add(
            stage,
            union_streams(streams),
            lambda batch_df, batch_id: MicroBatch(batch_df, batch_id).process(handler),
        )

    def run_available(self, *, complete: bool = False) -> None:
        """Process all available input through every stage, then stop.

        Set `complete` when no source lags behind another, so that buffered rows can be flushed.
        """
        with self.running() as catch_up:
            catch_up(complete)

    @contextmanager
    def running(self) -> Iterator[Callable[[bool], None]]:
        """Run the stages within the block and yield a `catch_up(complete)` function that waits like `run_available`."""

        def catch_up(complete: bool) -> None:
            for query in queries:
                query.processAllAvailable()
            if complete and self.gates:
                for buffer in self.gates:
                    buffer.open()
                catch_up(False)

        # A file stream reads the split size from the session that created it on every batch.
        split_size_override = setting(
            self.folder.spark, MAX_PARTITION_BYTES_SETTING, self.task_bytes
        )
        # The available-now trigger lists its sources only once, so it would miss the state written by a batch.
        with split_size_override, self._started(IMMEDIATE_TRIGGER_INTERVAL) as queries:
            yield catch_up

    def run_until(
        self,
        stop_event: threading.Event,
        interval: str = COMMIT_INTERVAL,
        max_wait: timedelta = MAX_WAIT,
    ) -> None:
        """Commit every `interval` until `stop_event` is set or a stage fails.

        Rows waiting on an idle source are flushed after `max_wait`. On shutdown, in-flight batches get a grace period
        to finish. An interrupted batch is replayed when the job resumes.
        """
        with self._started(interval) as queries:
            while not stop_event.wait(POLL_SECONDS):
                for query in queries:
                    if not query.isActive:
                        query.awaitTermination()
                        return
                for buffer in self.gates:
                    buffer.open_if_stuck(max_wait)
            deadline = time.monotonic() + GRACE_SECONDS
            for query in queries:
                while query.status["isTriggerActive"] and time.monotonic() < deadline:
                    time.sleep(POLL_SECONDS)
                query.stop()

    @contextmanager
    def _started(self, interval: str) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            with self._settings():
                # Only the first stage uses the trigger interval. Later stages run as soon as input is available.
                for writer in self._stages:
                    queries.append(
                        writer.trigger(
                            processingTime=(
                                IMMEDIATE_TRIGGER_INTERVAL if queries else interval
                            )
                        ).start()
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()

    @contextmanager
    def _settings(self) -> Iterator[None]:
        """Temporarily apply the job's Spark settings. Each query copies the session config when it starts."""
        spark = self.folder.spark
        local_defaults = LOCAL_DEFAULTS | {
            SHUFFLE_PARTITIONS_SETTING: spark.sparkContext.defaultParallelism
        }
        defaults = STREAM_DEFAULTS | (local_defaults if is_local(spark) else {})
        overrides = (
            {SHUFFLE_PARTITIONS_SETTING: self._state_partitions}
            if self._state_partitions
            else {}
        )
        with _SETTINGS_LOCK:
            original_conf = {
                name: spark.conf.get(name, None) for name in defaults | overrides
            }
            applied_conf = {
                name: value
                for name, value in defaults.items()
                if original_conf[name] is None
            } | overrides
            for name, value in applied_conf.items():
                spark.conf.set(name, value)
            try:
                yield
            finally:
                for name in applied_conf:
                    spark.conf.unset(name)
                    if original_conf[name] is not None:
                        spark.conf.set(name, original_conf[name])

    def _first_recorded(self, name: str, value: dict) -> dict:
        saved_value = self.folder.read_note(f"_{name}.json")
        if saved_value is None:
            self.folder.write_note(f"_{name}.json", value)
        return saved_value or value
