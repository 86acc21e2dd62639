"""Ordered replay of stored logs whose files are unsorted."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import StructType

from kinfold.operators.frames import extend, union_by_name
from kinfold.operators.skew import binary_search_sql
from kinfold.sources.storage import Folder, allocate_folder
from kinfold.sources.tables import map_concurrently, read_table
from kinfold.streaming.job import StreamJob

BATCH_BYTES_SETTING = "spark.kinfold.instalmentBytes"
DEFAULT_BYTES_PER_CORE = 128 << 20


class LogReplayer:
    """Replays stored logs into a streaming job in `seq` order, in micro-batches of bounded size.

    Spark's file source can only limit a batch by whole files, which would deliver an unsorted log out of order.
    Instead, all of a job's logs are range-partitioned at the same `seq` boundaries into batches totalling about
    `spark.kinfold.instalmentBytes` each, which are released one at a time. Rows with `seq` at or below `after` are
    filtered out before anything is copied.

    Each batch is split into files no larger than roughly the job's `task_bytes`.
    """

    def __init__(self, spark: SparkSession, after: int | None = None):
        self._spark, self._after = spark, after
        self._folder = allocate_folder(spark, "replay")
        self._logs: dict[str, DataFrame] = {}
        self._bytes: dict[str, int] = {}

    def source(self, log: Folder, schema: StructType | str) -> Folder:
        """Register `log` for replay and return the folder that the job should stream it from."""
        if log.name not in self._logs:
            self._logs[log.name] = read_table(log, schema).filter(
                "true" if self._after is None else f"seq > {self._after}"
            )
            self._bytes[log.name] = log.size()
        return (self._folder / "released" / log.name).create()

    def run(self, job: StreamJob) -> None:
        """Run the job until it has consumed all logs, then delete the staged copies."""
        cores = self._spark.sparkContext.defaultParallelism
        batch_bytes = int(
            self._spark.conf.get(
                BATCH_BYTES_SETTING, str(cores * DEFAULT_BYTES_PER_CORE)
            )
        )
        boundaries = self._cuts(math.ceil(sum(self._bytes.values()) / batch_bytes))
        files_per_core = {
            name: size // ((len(boundaries) + 1) * cores * job.task_bytes) + 1
            for name, size in self._bytes.items()
        }
        map_concurrently(
            lambda df, name: self._stage(
                df, name, boundaries, files_per_core[name] * cores
            ),
            self._logs.values(),
            files_per_core,
        )
        self._release(0)
        with job.running() as catch_up:
            for batch_index in range(1, len(boundaries) + 1):
                catch_up(False)
                self._release(batch_index)
            catch_up(True)
        self._folder.delete()

    def _cuts(self, num_batches: int) -> list[int]:
        """Return the starting `seq` of every batch after the first, based on approximate quantiles."""
        quantiles = [i / num_batches for i in range(1, num_batches)]
        seq_df = union_by_name(log.select("seq") for log in self._logs.values())
        return quantiles and sorted(
            set(seq_df.agg(percentile_approx("seq", quantiles)).first()[0] or [])
        )

    def _stage(
        self, df: DataFrame, name: str, boundaries: list[int], files_per_batch: int
    ) -> None:
        batched_df = extend(
            df,
            instalment=binary_search_sql(
                f"array({', '.join(map(str, boundaries))})", len(boundaries), "seq"
            ),
        )
        partition_id = expr(
            f"instalment * {files_per_batch} + pmod(hash(seq), {files_per_batch})"
        )
        repartitioned_df = batched_df.repartitionById(
            (len(boundaries) + 1) * files_per_batch, partition_id
        )
        repartitioned_df.write.partitionBy("instalment").parquet(
            (self._folder / "staged" / name).path
        )

    def _release(self, batch_index: int) -> None:
        for name, df in self._logs.items():
            staged_dir, released_dir = (
                self._folder / subdir / name / f"instalment={batch_index}"
                for subdir in ("staged", "released")
            )
            if not staged_dir.exists():
                df.limit(0).write.parquet(staged_dir.path)
            staged_dir.rename(released_dir)
