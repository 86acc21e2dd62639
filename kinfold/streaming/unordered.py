"""Builds documents from change streams that may arrive out of order.

A child belongs to the parent given by its latest change. Its position within that parent is the `seq` of its first
change after the *barrier*: the latest change that is not an upsert into that parent. A late change can advance the
barrier to any point between two changes, so every position after the barrier must be retained. The child's state keeps
the latest positions in `recent`, which for most children is all of them. Older positions spill to an overflow log,
which is read only when a barrier falls within their range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.skew import salted_lookup_join
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.topics import BatchWriter
from kinfold.streaming.assembly import Assembly, touches
from kinfold.streaming.job import StreamJob
from kinfold.streaming.memory import Memory
from kinfold.streaming.microbatch import MicroBatch

PLACEMENT_TAG = "place"
MAX_RECENT_POSITIONS = 64
MAX_BROADCAST_CHILDREN = 100_000


def emit_unordered_documents(
    job: StreamJob, parents: DataFrame, children: DataFrame, sink: BatchWriter
) -> None:
    """After each batch, emit every document it may have changed, as if all changes so far were applied in `seq` order.

    `seq` must be a BIGINT. A batch reads and writes one state entry for each of its children and each of their parents.
    """
    state_template_df = children.selectExpr(
        "key",
        "seq",
        "changed_at",
        "parent_key",
        "row",
        "seq AS barrier",
        "seq AS pos",
        "array(seq) AS recent",
    )
    placement_state = Memory(job, PLACEMENT_TAG, "places", state_template_df.schema)
    overflow_log = BatchLog(job.folder / "positions")
    assembly = Assembly(job, parents, children, any_order=True)

    def route_changes(batch: MicroBatch) -> None:
        changes = batch["children"]
        state_df = batch["places"]
        positions_df = union_by_name(
            [
                changes.select("key", "seq"),
                state_df.selectExpr("key", "explode(recent) AS seq"),
            ]
        )
        placements_df = _with_older_positions(
            batch,
            batch.cache(_place(changes, state_df, positions_df)),
            positions_df,
            overflow_log,
        )
        routed_df = touches(
            batch["parents"], _route_child_moves(placements_df), batch.number
        )
        batch.write(
            (placement_state.save, placements_df), (assembly.inbox.append, routed_df)
        )

    job.add_parts(
        PLACEMENT_TAG,
        {
            "parents": parents,
            "children": children,
            "places": placement_state.recall(children),
        },
        route_changes,
    )
    assembly.send_documents(sink)


def _place(
    changes: DataFrame, state_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Compute the state of each changed child without reading the overflow log.

    `stays` lists the child's latest change per parent. `split` is true if the barrier has advanced into the range of
    positions that were already evicted from `recent`.
    """
    per_parent_df = aggregate_by_keys(
        union_by_name([changes.drop("op"), state_df]),
        ["key", "parent_key"],
        last="max_by(struct(seq, changed_at, row), seq)",
        barrier="max(barrier)",
        pos="max(pos)",
        listed_from="max(array_min(recent))",
    )
    # The barrier is the latest change under any parent except the current one. Deletes count as a separate parent.
    per_child_df = aggregate_by_keys(
        per_parent_df,
        ["key"],
        home="max_by(struct(parent_key, last), last.seq)",
        barrier="greatest(max(barrier), get(sort_array(collect_set(last.seq), false), 1))",
        stays="collect_list(struct(parent_key, last.seq, last.changed_at))",
        pos="max(pos)",
        listed_from="max(listed_from)",
    )
    # Spark also applies the rank limit before the shuffle, so a hot child key does not overload a single task.
    ranked_df = extend(
        positions_df, age="dense_rank() OVER (PARTITION BY key ORDER BY seq DESC)"
    )
    recent_df = aggregate_by_keys(
        ranked_df.filter(f"age <= {MAX_RECENT_POSITIONS}"),
        ["key"],
        recent="collect_set(seq)",
    )
    joined_df = extend(
        per_child_df.join(recent_df, "key"),
        recent=f"filter(recent, seq -> {_after_barrier_sql('seq')})",
    )
    return joined_df.selectExpr(
        "key",
        "home.parent_key",
        "home.last.*",
        "barrier",
        f"least(array_min(recent), IF({_after_barrier_sql('pos')}, pos, NULL)) AS pos",
        "recent",
        "stays",
        "pos <= barrier AND barrier < listed_from AS split",
    )


def _with_older_positions(
    batch: MicroBatch,
    placements_df: DataFrame,
    positions_df: DataFrame,
    overflow_log: BatchLog,
) -> DataFrame:
    """Resolve `pos` for children whose `recent` list is full, and append the evicted positions to `overflow_log`."""
    at_capacity_df = placements_df.filter(
        f"size(recent) = {MAX_RECENT_POSITIONS}"
    ).selectExpr("key", "barrier", "array_min(recent) AS listed_from", "split")
    bound_exprs = "min(IF(split, barrier, NULL))", "max(IF(split, listed_from, NULL))"
    count, min_seq, max_seq = at_capacity_df.selectExpr(
        "count(*)", *bound_exprs
    ).first()
    if not count:
        return placements_df
    use_broadcast = count <= MAX_BROADCAST_CHILDREN

    def filter_overflow_positions(df: DataFrame) -> DataFrame:
        joined_df = (
            df.join(broadcast(at_capacity_df), "key")
            if use_broadcast
            else salted_lookup_join(df, at_capacity_df, "key")
        )
        return joined_df.filter(
            f"{_after_barrier_sql('seq')} AND seq < listed_from"
        ).select("key", "seq")

    evicted_df = batch.cache(filter_overflow_positions(positions_df).distinct())
    if evicted_df.count():
        batch.write((overflow_log.append, evicted_df))
    stored_dfs = (
        []
        if min_seq is None
        else [
            filter_overflow_positions(
                overflow_log.read(positions_df.schema).filter(
                    f"seq BETWEEN {min_seq} AND {max_seq}"
                )
            )
        ]
    )
    earliest_df = aggregate_by_keys(
        union_by_name([evicted_df, *stored_dfs]), ["key"], earliest="min(seq)"
    )
    return extend(
        placements_df.join(
            broadcast(earliest_df) if use_broadcast else earliest_df, "key", "left"
        ),
        pos="least(pos, earliest)",
    )


def _route_child_moves(placements_df: DataFrame) -> DataFrame:
    """Return routed rows that upsert each changed child into its current parent and remove it from its other parents."""
    per_parent_df = placements_df.selectExpr(
        "key", "parent_key AS home", "row", "pos", "inline(stays)"
    ).filter("parent_key IS NOT NULL")
    current_parent_exprs = {
        name: f"IF(parent_key = home, {name}, NULL)" for name in ("row", "pos")
    }
    return extend(per_parent_df, **current_parent_exprs, step="0").drop("home")


def _after_barrier_sql(position: str) -> str:
    return f"(barrier IS NULL OR {position} > barrier)"
