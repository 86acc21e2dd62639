"""Differences between two document snapshots."""

from pyspark.sql import DataFrame

from kinfold.operators.changes import get_latest_records
from kinfold.operators.frames import aggregate_by_keys, union_by_name
from kinfold.operators.routing import place
from kinfold.operators.skew import Timeline, running_max
from kinfold.sources.tables import materialize

SIDES = ("old", "new")


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `key`, `change_type` and the new document for each live document that differs between `old` and `new`."""
    old, new = (
        df.filter("op = 'UPSERT'").selectExpr(
            "key", f"struct(parent, children) AS {side}"
        )
        for side, df in zip(SIDES, (old, new))
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type"
    return (
        old.join(new, "key", "full")
        .filter("NOT (old <=> new)")
        .selectExpr("key", change_type, "new.*")
    )


def flatten_documents(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Return all documents as flat rows: child memberships, plus one row per live parent with `parent` and a null `key`."""
    live_parents = get_latest_records(parents.select("key", "seq", "row")).filter(
        "row IS NOT NULL"
    )
    return union_by_name(
        [
            place(children).drop("seq"),
            live_parents.selectExpr("key AS parent_key", "row AS parent"),
        ]
    )


def diff_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summarize how each live document differs between two `flatten_documents` outputs, without building child lists.

    Unchanged documents are omitted.
    """
    counts = _count_changes_per_parent(materialize(_match_old_and_new(old, new)))
    in_both = "in_old AND in_new"
    differences = counts.filter("in_old OR in_new").selectExpr(
        "parent_key AS key",
        f"CASE WHEN {in_both} THEN 'changed' WHEN in_new THEN 'added' ELSE 'removed' END AS change_type",
        f"NOT ({in_both}) OR parent_differs AS parent_changed",
        "IF(in_new, new_count - IF(in_old, kept, 0), 0) AS children_added",
        "IF(in_old, old_count - IF(in_new, kept, 0), 0) AS children_removed",
        f"IF({in_both}, updated, 0) AS children_updated",
        f"{in_both} AND overtaken > 0 AS reordered",
    )
    return differences.filter(
        "parent_changed OR reordered OR children_added + children_removed + children_updated > 0"
    )


def _match_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row of comparison flags and positions for each child and parent present on either side."""
    combined = union_by_name(
        df.selectExpr("parent_key", "key", f"struct(pos, row, parent) AS {side}")
        for side, df in zip(SIDES, (old, new))
    )
    return aggregate_by_keys(
        combined,
        ["parent_key", "key"],
        **{side: f"any_value({side}, true)" for side in SIDES},
    ).selectExpr(
        "parent_key",
        "key",
        *(f"{side}.pos AS {side}_pos" for side in SIDES),
        *(f"{side}.row IS NOT NULL AS {side}_child" for side in SIDES),
        *(f"{side}.parent IS NOT NULL AS {side}_parent" for side in SIDES),
        "NOT (old.row <=> new.row) AS child_differs",
        "NOT (old.parent <=> new.parent) AS parent_differs",
    )


def _count_changes_per_parent(pairs: DataFrame) -> DataFrame:
    """Count changes per parent. `overtaken` counts retained children that now precede a sibling they used to follow."""
    is_retained = "old_child AND new_child"
    retained = pairs.filter(is_retained)
    with_max_position = Timeline.of(retained, "parent_key", "old_pos", "key").before(
        retained, furthest=running_max("struct(new_pos, key)")
    )
    return aggregate_by_keys(
        union_by_name([with_max_position, pairs.filter(f"NOT ({is_retained})")]),
        ["parent_key"],
        **{
            f"in_{side}": f"bool_or({side}_parent) AND count({side}_pos) > 0"
            for side in SIDES
        },
        **{f"{side}_count": f"count_if({side}_child)" for side in SIDES},
        kept=f"count_if({is_retained})",
        updated=f"count_if({is_retained} AND child_differs)",
        overtaken="count_if(furthest > struct(new_pos, key))",
        parent_differs="bool_or(parent_differs)",
    )
