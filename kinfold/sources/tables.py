"""Read and write Parquet tables with explicit schemas."""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinfold.sources.storage import Folder, allocate_scratch_folder

# Maximum number of output partitions per input split when repartitioning.
MAX_FAN_OUT = 8
UNLIMITED_FILE_AGE = "365000d"


def read_table(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder."""
    return folder.spark.read.schema(schema).parquet(folder.path)


def stream_table(folder: Folder, schema: StructType | str, **options) -> DataFrame:
    """Read a Parquet file or folder as a stream, starting from the oldest file.

    `options` are passed to Spark's file source; `maxFilesPerTrigger` and `maxBytesPerTrigger` limit the batch size.
    Unless `maxFileAge` is set, new files are read regardless of age, which requires Spark to track every file name.
    """
    # The file source only accepts a directory or a glob, so match a single file with a glob.
    path = (
        (folder.parent / f"{{{folder.name}}}").path if folder.is_file() else folder.path
    )
    options = {"recursiveFileLookup": True, "maxFileAge": UNLIMITED_FILE_AGE} | options
    return folder.spark.readStream.schema(schema).options(**options).parquet(path)


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write `rows` as a new table and return a DataFrame that reads from it."""
    rows.write.parquet(folder.path)
    return read_table(folder, rows.schema)


def write_tables(
    tables: Mapping[str, DataFrame], output_folder: Folder
) -> dict[str, DataFrame]:
    """Write new tables concurrently to `output_folder/<name>` and return DataFrames that read from them."""
    return dict(
        zip(
            tables,
            map_concurrently(
                write_table, tables.values(), [output_folder / name for name in tables]
            ),
        )
    )


def replace_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Create or replace the table in `folder` with `rows` and return a DataFrame that reads from it.

    The old table stays in place until the new one is fully written. It is then moved to a sibling folder with the
    prefix `_replaced`, so that a bad run can be rolled back.
    """
    suffix = f"{folder.name}-{uuid.uuid4().hex}"
    staging_folder = folder.parent / f"_pending-{suffix}"
    rows.write.parquet(staging_folder.path)
    if folder.exists():
        folder.rename(folder.parent / f"_replaced-{suffix}")
    staging_folder.rename(folder)
    return read_table(folder, rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared scratch storage, for plans that read them more than once.

    Unlike a cache, the copy survives executor loss, and each reader scans only the columns it needs. An enclosing
    `scratch_scope` deletes it on exit.
    """
    return write_table(rows, allocate_scratch_folder(rows.sparkSession))


def map_concurrently(
    action: Callable, dfs: Collection[DataFrame], *iterables: Iterable
) -> list:
    """Like `map`, but run the Spark action in concurrent threads that inherit the job group and scratch scope."""
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(df.sparkSession)(action),
                df,
                *args,
            )
            for df, *args in zip(dfs, *iterables)
        ]
        return [future.result() for future in futures]


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition an input that would leave at least half of the cores idle. Larger inputs are not shuffled."""
    input_partitions = rows.rdd.getNumPartitions()
    target_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        MAX_FAN_OUT * input_partitions,
    )
    return (
        rows.repartition(target_partitions, *columns)
        if target_partitions >= 2 * input_partitions > 0
        else rows
    )
