"""Folder operations on Hadoop-compatible file systems, and scratch storage that survives executor loss."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list["Folder"]] = ContextVar("scratch_in_scope")


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self.path.rpartition("/")[0] if "/" in self.path else "."
        )

    def exists(self) -> bool:
        file_system, hadoop_path = self._resolve()
        return file_system.exists(hadoop_path)

    def is_file(self) -> bool:
        file_system, hadoop_path = self._resolve()
        return file_system.isFile(hadoop_path)

    def create(self) -> "Folder":
        file_system, hadoop_path = self._resolve()
        file_system.mkdirs(hadoop_path)
        return self

    def numbered(self, prefix: str) -> list[int]:
        """Return the number N of each subfolder named `prefix=N`, in ascending order."""
        file_system, hadoop_path = self._resolve()
        if not file_system.exists(hadoop_path):
            return []
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.listStatus(hadoop_path)
        )
        listing = self.spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(map(int, re.findall(rf"/{prefix}=(\d+)[,}}]", listing)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, hadoop_path = self._resolve()
        return file_system.getContentSummary(hadoop_path).getLength()

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a small JSON metadata file to the folder. Spark readers skip names that start with an underscore."""
        staging_file = self / f"_pending-{uuid.uuid4().hex}"
        file_system, hadoop_path = staging_file._resolve()
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(bytearray(json.dumps(metadata), "ascii"))
        staging_file.rename(self / name)

    def read_note(self, name: str) -> dict | None:
        """Read a metadata file written by `write_note`, or return None if it does not exist."""
        file_system, hadoop_path = (self / name)._resolve()
        if not file_system.exists(hadoop_path):
            return None
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def rename(self, target: "Folder") -> None:
        file_system, hadoop_path = self._resolve()
        if target.exists() or not file_system.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete the folder recursively. Only use this on folders that the caller created in the current run."""
        file_system, hadoop_path = self._resolve()
        file_system.delete(hadoop_path, True)

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def allocate_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder under the cluster's shared folder, `spark.checkpoint.dir`."""
    return (
        Folder(spark, _get_shared_root(spark)) / f"kinfold-{label}-{uuid.uuid4().hex}"
    )


def allocate_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new folder for an intermediate result. The enclosing `scratch_scope`, if any, deletes it on exit."""
    folder = allocate_folder(spark, "scratch")
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders allocated in the block, including via `map_concurrently`, on exit or failure.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scratch_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.delete()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    return Path(tempfile.mkdtemp(prefix="kinfold-")).resolve().as_uri()
