"""Re-key child changes by parent.

A delete has no reliable foreign key, and a move references only the new parent. Both must be routed to the
parent referenced by the child's previous upsert.
"""

from pyspark.sql import DataFrame

from kinfold.operators.changes import is_snapshot, with_previous_state
from kinfold.operators.frames import aggregate_by_keys, extend
from kinfold.operators.skew import Timeline, running_last_non_null


def with_previous_parent(children: DataFrame, timeline: Timeline) -> DataFrame:
    """Deduplicate child changes and add `previous_op` and `previous_parent`, the parent key of the previous upsert."""
    return with_previous_state(
        children, timeline, previous_parent=running_last_non_null("parent_key")
    )


def route(
    children: DataFrame, *, compat: bool = False, timeline: Timeline | None = None
) -> DataFrame:
    """Route child changes to parents: a put for the parent an upsert references, a removal for the parent it leaves.

    Under the legacy rules (`compat`), tombstones are ignored and a move leaves a stale copy in the old parent. Extra
    columns are passed through.
    """
    timeline = timeline or Timeline.of(children, "key", "seq")
    routed_df = route_with_previous_parent(
        with_previous_parent(
            children.filter("op <> 'TOMBSTONE'") if compat else children, timeline
        ),
        compat=compat,
    )
    return recompute_steps(routed_df, timeline) if compat else routed_df


def route_with_previous_parent(
    enriched_df: DataFrame, *, compat: bool = False
) -> DataFrame:
    """Route the output of `with_previous_parent`. With `compat`, `step` and `pos` are valid only after `recompute_steps`."""
    is_removal = "op = 'DELETE'" if compat else "NOT (parent_key <=> previous_parent)"
    exploded_df = extend(enriched_df, puts="explode(array(true, false))")
    routed_df = extend(
        exploded_df.filter(
            f"IF(puts, op = 'UPSERT', previous_parent IS NOT NULL AND {is_removal})"
        ),
        parent_key="IF(puts, parent_key, previous_parent)",
        row="IF(puts, row, NULL)",
        pos="seq",
    )
    was_there = (
        "false" if compat else "previous_op = 'UPSERT' AND previous_parent = parent_key"
    )
    return _with_steps(routed_df, was_there).drop(
        "op", "puts", "previous_op", "previous_parent"
    )


def recompute_steps(routed_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Recompute `step` and `pos` from earlier rows of the same child and parent, as a child may be in several parents."""
    windowed_df = timeline.within("parent_key").before(
        routed_df, was_there=running_last_non_null("row IS NOT NULL")
    )
    return _with_steps(windowed_df, was_there="was_there").drop("was_there")


def members(routed_df: DataFrame) -> DataFrame:
    """Return the latest state and position of each child in every parent it has belonged to."""
    return aggregate_by_keys(
        routed_df,
        ["parent_key", "key"],
        seq="max(seq)",
        pos="max(pos)",
        row="max_by(row, seq)",
    )


def place(
    children: DataFrame, *, compat: bool = False, settled: bool = False
) -> DataFrame:
    """Convert child changes to membership rows using the cheapest strategy the input allows.

    A snapshot (a table without `seq`) has one row per child, and children are ordered by key. Set `settled` only for
    an upsert-only log in which no child changes parent, so routing can be skipped.
    """
    if is_snapshot(children):
        return children.selectExpr("parent_key", "key", "seq", "key AS pos", "row")
    if settled:
        return aggregate_by_keys(
            children,
            ["parent_key", "key"],
            seq="max(seq)",
            pos="min(seq)",
            row="max_by(row, seq)",
        )
    return members(route(children, compat=compat))


def _with_steps(routed_df: DataFrame, was_there: str) -> DataFrame:
    step_expr = f"CAST(row IS NOT NULL AS INT) - CAST(({was_there}) IS TRUE AS INT)"
    return extend(routed_df, step=step_expr, pos=f"IF({step_expr} = 1, pos, NULL)")
