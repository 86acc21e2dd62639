"""Temporal views of a changelog: validity intervals, parent memberships, before/after images and as-of state."""

from pyspark.sql import DataFrame

from kinfold.functions.sql import literal, quoted, struct_of
from kinfold.operators.changes import effective, with_previous_row
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.routing import route, with_previous_parent
from kinfold.operators.skew import Timeline, running_last_non_null
from kinfold.sources.tables import materialize


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return one row per distinct version of a key, with its validity interval (SCD Type 2)."""
    timeline = Timeline.of(changes, "key", "seq")
    windowed_df = timeline.after(
        effective(changes, timeline),
        ending=running_last_non_null("struct(seq, changed_at)"),
    )
    return windowed_df.filter("op = 'UPSERT'").selectExpr(
        "key",
        "seq AS from_seq",
        "ending.seq AS to_seq",
        "changed_at AS from_time",
        "ending.changed_at AS to_time",
        "row",
    )


def stays(children: DataFrame) -> DataFrame:
    """Return one row per continuous interval in which a child belongs to a parent, with upsert count and end reason."""
    timeline = Timeline.of(children, "key", "seq")
    projected_df = extend(
        children, row="parent_key", cause="IF(op = 'UPSERT', 'MOVE', op)"
    )
    routed_df = route(projected_df, timeline=timeline)
    sessionized_df = timeline.within("parent_key").through(
        routed_df, from_seq=running_last_non_null("pos")
    )
    return aggregate_by_keys(
        sessionized_df,
        ["key", "from_seq", "parent_key"],
        to_seq="max(IF(step = -1, seq, NULL))",
        ended_by="max(IF(step = -1, cause, NULL))",
        upserts="count(row)",
    )


def with_change_images(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add `previous_row` and `changed_fields`. A missing row is treated as all nulls."""
    changed_field_exprs = (
        f"IF(previous_row.{quoted(name)} <=> row.{quoted(name)}, NULL, {literal(name)})"
        for name in changes.schema["row"].dataType.names
    )
    return extend(
        with_previous_row(changes),
        changed_fields=f"array_compact(array({', '.join(changed_field_exprs)}))",
    )


def with_parent_state(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Return each child change with its parent key and `parent`, the parent's latest change as of that point.

    The as-of join uses a union and a window per parent, which avoids generating row pairs only to discard them.
    """
    enriched_df = with_previous_parent(children, Timeline.of(children, "key", "seq"))
    child_events = materialize(
        enriched_df.selectExpr(
            "seq", "key", "coalesce(parent_key, previous_parent) AS parent_key"
        )
    )
    parent_events = parents.selectExpr(
        "seq",
        "key AS parent_key",
        "false AS from_child",
        "struct(seq, op, row) AS state",
    )
    events = union_by_name([extend(child_events, from_child="true"), parent_events])
    timeline = Timeline.of(events, "parent_key", "seq", "from_child")
    windowed_df = timeline.through(
        timeline.without_heavy_copies(events), parent=running_last_non_null("state")
    )
    return windowed_df.filter("from_child").select("seq", "key", "parent_key", "parent")


def derive_child_changes(
    documents: DataFrame, *, child_key: str, fields: list[str]
) -> DataFrame:
    """Diff consecutive versions of each document into child-level changes: added, updated or removed.

    Children are matched on `child_key` and compared on `fields`. For duplicate keys the last array
    element is used, and children with a null key are ignored.
    """
    images = with_previous_row(extend(documents, row="row.children")).selectExpr(
        "key", "seq", "stack(2, false, previous_row, true, row) AS (is_new, list)"
    )
    row_expr = struct_of({name: f"child.{quoted(name)}" for name in fields})
    exploded_df = images.selectExpr(
        "key", "seq", "is_new", "posexplode(list) AS (place, child)"
    ).selectExpr(
        "key",
        "seq",
        "is_new",
        "place",
        f"child.{quoted(child_key)} AS child_key",
        f"{row_expr} AS row",
    )
    image_pairs = aggregate_by_keys(
        exploded_df.filter("child_key IS NOT NULL"),
        ["key", "seq", "child_key"],
        old="max_by(row, IF(is_new, NULL, place))",
        new="max_by(row, IF(is_new, place, NULL))",
    )
    return image_pairs.filter("NOT (old <=> new)").selectExpr(
        "seq",
        "child_key AS key",
        "key AS parent_key",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'updated' END AS change_type",
        "coalesce(new, old) AS row",
    )
