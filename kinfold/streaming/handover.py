"""An intermediate log that passes data from one stage of a job to the next."""

from pyspark.sql import DataFrame

from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import Folder

# Data in the log during the reader's micro-batch n is consumed by micro-batch n + 1 at the latest. That micro-batch
# is committed by the time n + 2 starts, and a restart no longer accesses its files once n + 3 has started.
READER_LAG_BATCHES = 3


class IntermediateLog(BatchLog):
    """A single-reader log that deletes the batches written by this instance once they have been consumed.

    The reader lists the log on every trigger, so retaining every batch would slow the job down over time. Batches
    left by earlier runs are not deleted.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._own: list[int] = []
        self._present_at: dict[int, list[int]] = {}

    def append(
        self, df: DataFrame, batch_id: int, metadata: dict | None = None
    ) -> None:
        is_new = not self.holds(batch_id)
        super().append(df, batch_id, metadata)
        if is_new:
            self._own.append(batch_id)

    def reader_reached(self, reader_batch_id: int) -> None:
        """Delete consumed batches. Call this from within the reader's micro-batch, when it is not listing the log."""
        self._present_at.setdefault(reader_batch_id, list(self._own))
        for batch_id in self._present_at.pop(reader_batch_id - READER_LAG_BATCHES, []):
            if batch_id in self._own:
                self._own.remove(batch_id)
                self.batch_folder(batch_id).delete()
