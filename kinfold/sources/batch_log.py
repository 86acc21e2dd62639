"""An append-only Parquet log with one folder per numbered batch."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinfold.sources.storage import Folder
from kinfold.sources.tables import stream_table

METADATA_FILE = "_note.json"


class BatchLog:
    """An exactly-once sink for `foreachBatch` and scheduled jobs.

    Each batch is committed atomically by writing it to a hidden staging folder and renaming that folder.
    Batches that are replayed after a failure are deduplicated by batch ID.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(
        self, df: DataFrame, batch_id: int, metadata: dict | None = None
    ) -> None:
        """Commit `df` together with optional `metadata`, unless the batch is already committed."""
        if self.holds(batch_id):
            # Evaluate the batch anyway: upstream stateful operators only save their state when it is computed.
            df.write.format("noop").mode("append").save()
            return
        staging_folder = self.folder / f"_pending-{uuid.uuid4().hex}"
        df.write.parquet(staging_folder.path)
        if metadata is not None:
            staging_folder.write_note(METADATA_FILE, metadata)
        staging_folder.rename(self.batch_folder(batch_id))

    def holds(self, batch_id: int) -> bool:
        return self.batch_folder(batch_id).exists()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self.folder.numbered("batch")

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if the log is empty."""
        return max(self.batches(), default=-1)

    def note(self, batch_id: int) -> dict | None:
        return self.batch_folder(batch_id).read_note(METADATA_FILE)

    def batch_folder(self, batch_id: int) -> Folder:
        # Zero-pad the ID so that lexicographic file listings are in batch order.
        return self.folder / f"batch={batch_id:012d}"

    def read(
        self,
        schema: StructType | str | None = None,
        batches: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the given batches, or all by default. Without a `schema`, at least one batch must exist."""
        folders = (
            [self.folder.create()]
            if batches is None
            else map(self.batch_folder, batches)
        )
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(
            *(folder.path for folder in folders)
        )

    def read_last(self) -> DataFrame:
        """Read the latest batch, for logs in which each batch supersedes the previous one."""
        return self.read(batches=[self.last_batch()])

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read the log as a stream. A log batch is never split across micro-batches."""
        # Batches are written in arrival order, so Spark can safely stop tracking old files.
        return stream_table(self.folder.create(), schema, maxFileAge="7d")
