"""Scheduled job that merges change feeds into a document store."""

from pyspark.sql import DataFrame

from kinfold.operators.frames import aggregate_by_keys, union_with_label
from kinfold.operators.store import merge
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import scratch_scope

# Above this ratio of changes to stored documents, so many documents are affected that filtering to them saves little.
INCREMENTAL_MAX_CHANGES_PER_DOCUMENT = 0.5


def merge_into_store(
    initial_store: DataFrame,
    parent_changes: DataFrame,
    child_changes: DataFrame,
    snapshots: BatchLog,
    *,
    child_key: str,
) -> DataFrame:
    """Merge pending changes into the store and return the live documents from the latest committed snapshot.

    Each run with pending changes commits a new snapshot to `snapshots`, along with the high-water mark of
    each feed. Reruns are therefore idempotent, and `initial_store` is read only on the first run.
    """
    last_batch_id = snapshots.last_batch()
    high_water_marks = snapshots.note(last_batch_id) if last_batch_id >= 0 else {}
    feeds = {"parents": parent_changes, "children": child_changes}
    feeds = {
        name: (
            df.filter(f"seq > {high_water_marks[name]}")
            if name in high_water_marks
            else df
        )
        for name, df in feeds.items()
    }
    seq_df = union_with_label(
        "feed", {name: df.select("seq") for name, df in feeds.items()}
    )
    pending_stats = aggregate_by_keys(
        seq_df, ["feed"], seq="max(seq)", changes="count(*)"
    ).collect()
    if pending_stats or last_batch_id < 0:
        store_df = snapshots.read_last() if last_batch_id >= 0 else initial_store
        few_changes = (
            sum(row.changes for row in pending_stats)
            <= INCREMENTAL_MAX_CHANGES_PER_DOCUMENT * store_df.count()
        )
        with scratch_scope():
            merged_df = merge(
                store_df, *feeds.values(), child_key=child_key, few_changes=few_changes
            )
            snapshots.append(
                merged_df,
                last_batch_id + 1,
                high_water_marks | {row.feed: row.seq for row in pending_stats},
            )
    return snapshots.read_last().filter("listed AND parent IS NOT NULL").drop("listed")
