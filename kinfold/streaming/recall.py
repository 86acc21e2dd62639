"""Helpers that carry state across micro-batches so that batch operators can run incrementally.

For each key in a batch, the key's latest earlier change is loaded from state and added to the batch, flagged as
`recalled`. An operator that looks at a key's previous change then sees the same row as it would in the full log.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame

from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.skew import Timeline, salted_lookup_join
from kinfold.sources.batch_log import BatchLog
from kinfold.streaming.microbatch import MicroBatch, SeqRange

logger = logging.getLogger(__name__)


def union_with_state(
    batch: MicroBatch, changes: DataFrame, state_part: str
) -> tuple[DataFrame, Timeline]:
    """Union `changes` with the state rows in `batch[state_part]`, and return the result with its timeline."""
    combined_df = union_by_name(
        [extend(changes, recalled="false"), extend(batch[state_part], recalled="true")]
    )
    return combined_df, batch.timeline(combined_df)


def compute_next_state(rows: DataFrame, column: str) -> DataFrame:
    """Reduce `union_with_state` output to each updated key's latest change, with `column` from its latest upsert."""
    latest_df = aggregate_by_keys(
        rows,
        ["key"],
        last="max_by(struct(seq, changed_at, op, recalled), seq)",
        kept=f"max_by({column}, IF({column} IS NULL, NULL, seq))",
    )
    return (
        latest_df.filter("NOT last.recalled")
        .selectExpr("key", "last.*", f"kept AS {column}")
        .drop("recalled")
    )


def filter_in_order_changes(
    batch: MicroBatch,
    changes: DataFrame,
    input_part: str,
    state_part: str,
    quarantine: BatchLog,
) -> DataFrame:
    """Return the `changes` derived from `input_part` whose `seq` exceeds the one stored for their key in `state_part`.

    A change with the stored `seq` is a duplicate. One with a lower `seq` is either out of order or a late redelivery.
    These cases are indistinguishable without per-message state, so both are written to `quarantine`.
    """
    input_range, state_range = (
        batch.spans.get(name, SeqRange(None, None, 0))
        for name in (input_part, state_part)
    )
    if (
        None in (input_range.first, state_range.last)
        or state_range.last < input_range.first
    ):
        return changes
    # Wrap the key in a struct for a null-safe join, since the legacy rules allow null keys.
    stored_seq_df = batch[state_part].selectExpr(
        "struct(key) AS _id", "seq AS _reached"
    )
    deduplicated_df = extend(changes.dropDuplicates(["key", "seq"]), _id="struct(key)")
    joined_df = batch.cache(
        salted_lookup_join(deduplicated_df, stored_seq_df, "_id", "left")
    )
    late_df = joined_df.filter("seq < _reached").select(*changes.columns)
    batch.write(
        (partial(set_aside, quarantine), extend(late_df, reason="'out_of_order'"))
    )
    return joined_df.filter("_reached IS NULL OR seq > _reached").select(
        *changes.columns
    )


def set_aside(quarantine: BatchLog, rows: DataFrame, number: int) -> None:
    """Log a warning and append `rows`, which must be distinct, to `quarantine`, skipping any `seq` already there.

    The quarantine stores its maximum `seq` in the batch metadata and is only read if some row is at or below it.
    """
    count, min_seq, max_seq = rows.selectExpr(
        "count(*)", "min(seq)", "max(seq)"
    ).first()
    if not count or quarantine.holds(number):
        return
    logger.warning("%d rows are set aside in %s", count, quarantine.folder.path)
    if (previous_batch_id := quarantine.last_batch()) >= 0:
        high_water_mark = quarantine.note(previous_batch_id)["last_seq"]
        if min_seq <= high_water_mark:
            existing_df = quarantine.read(rows.select("seq").schema).filter(
                f"seq BETWEEN {min_seq} AND {max_seq}"
            )
            rows = rows.join(existing_df, "seq", "anti")
            max_seq = max(max_seq, high_water_mark)
    quarantine.append(rows, number, {"last_seq": int(max_seq)})
