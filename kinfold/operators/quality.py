"""Data quality checks that detect incorrect or at-risk documents."""

from pyspark.sql import DataFrame

from kinfold.functions.json_values import json_type
from kinfold.functions.sql import literal, quoted, utc_date
from kinfold.operators.changes import (
    get_latest_records,
    get_latest_children,
    with_previous_state,
)
from kinfold.operators.decode import decode_mixed
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.routing import members, route
from kinfold.operators.skew import (
    HotKeys,
    Timeline,
    find_hot_keys,
    running_max,
    salted_lookup_join,
    running_last_non_null,
)
from kinfold.records import EVENT_TYPE_FIELD, TAG_FIELD, RecordType
from kinfold.sources.tables import materialize


def count_daily_outcomes(messages: DataFrame, record_type: RecordType) -> DataFrame:
    """Count messages and value bytes per UTC day and outcome: keyless, malformed, or the change operation."""
    outcomes = union_by_name(
        [
            extend(
                decode_mixed(messages, record_type), outcome="coalesce(op, 'malformed')"
            ),
            extend(messages.filter("msg_key IS NULL"), outcome="'keyless'"),
        ]
    )
    message_sizes = outcomes.selectExpr(
        "seq",
        f"{utc_date('sent_at')} AS sent_date",
        "outcome",
        "octet_length(msg_value) AS size",
    )
    return aggregate_by_keys(
        message_sizes.distinct(),
        ["sent_date", "outcome"],
        messages="count(*)",
        value_bytes="coalesce(sum(size), 0)",
    )


def profile_field_usage(messages: DataFrame, record_type: RecordType) -> DataFrame:
    """Profile the fields and JSON types in valid upserts, flagging whether each field is in the row schema."""
    upserts = decode_mixed(messages, record_type, keep_body=True).filter(
        "op = 'UPSERT'"
    )
    message_schemas = upserts.selectExpr(
        "seq",
        f"transform(map_entries(body), m -> struct(m.key AS field_name, {json_type('m.value')} AS json_type)) AS shape",
    )
    fields = message_schemas.dropDuplicates(["seq"]).selectExpr("seq", "inline(shape)")
    return aggregate_by_keys(
        fields.filter(
            f"field_name NOT IN ({literal(TAG_FIELD)}, {literal(EVENT_TYPE_FIELD)})"
        ),
        ["field_name", "json_type"],
        known=f"field_name IN ({', '.join(map(literal, record_type.row.names))})",
        messages="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )


def find_mismatched_ids(changes: DataFrame, id_field: str) -> DataFrame:
    """Find live keys whose row ID is null or differs from the key. `collides` flags IDs shared with another live row."""
    projected_df = changes.selectExpr(
        "key", "seq", "op", f"row.{quoted(id_field)} AS row_id"
    )
    live_rows = materialize(
        get_latest_records(projected_df).filter("op = 'UPSERT'").drop("op")
    )
    duplicate_ids = aggregate_by_keys(live_rows, ["row_id"], holders="count(*)").filter(
        "holders > 1"
    )
    mismatched_df = salted_lookup_join(
        live_rows.filter("NOT (row_id <=> key)"), duplicate_ids, "row_id", "left"
    )
    return mismatched_df.selectExpr(
        "key", "seq", "row_id", "holders IS NOT NULL AS collides"
    )


def stale_keys(decoded: DataFrame) -> DataFrame:
    """Find keys whose latest messages are malformed, with the count `missed` since `last_valid_seq`.

    `document_key` identifies the affected document: a parent's own key, or the parent key of a child's last upsert.
    """
    is_child = "parent_key" in decoded.columns
    document_key_column = "parent_key" if is_child else "key"
    keyed_df = materialize(
        decoded.filter("key IS NOT NULL").selectExpr(
            "key", "seq", "error", f"{document_key_column} AS named"
        )
    )
    last_valid_df = aggregate_by_keys(
        keyed_df.filter("error IS NULL"),
        ["key"],
        last_valid_seq="max(seq)",
        last_named="max_by(named, IF(named IS NULL, NULL, seq))",
    )
    rejected_df = salted_lookup_join(
        keyed_df.filter("error IS NOT NULL").select("key", "seq").distinct(),
        last_valid_df,
        "key",
        "left",
    )
    return aggregate_by_keys(
        rejected_df.filter("(seq > last_valid_seq) IS NOT FALSE"),
        ["key", "last_valid_seq"],
        missed="count(*)",
        document_key="any_value(last_named)" if is_child else "key",
    )


def find_orphans(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Find live children with no live parent, with the `reason`: never_seen, deleted or tombstoned."""
    live_children = get_latest_records(
        children.select("key", "seq", "parent_key")
    ).filter("parent_key IS NOT NULL")
    joined_df = salted_lookup_join(
        live_children,
        _get_parent_states(parents),
        "parent_key",
        "left",
        hot=_find_hot_parents(children),
    )
    reason_expr = "CASE op WHEN 'DELETE' THEN 'deleted' WHEN 'TOMBSTONE' THEN 'tombstoned' ELSE 'never_seen' END"
    return joined_df.filter("NOT (op <=> 'UPSERT')").selectExpr(
        "key", "parent_key", "seq", f"{reason_expr} AS reason"
    )


def find_purgeable_keys(
    parents: DataFrame, children: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of deleted parents and of the children, live or deleted, whose last upsert references one."""
    deleted_parents = (
        _get_parent_states(parents).filter("op <> 'UPSERT'").select("parent_key")
    )
    latest_upserts = get_latest_records(
        children.filter("op = 'UPSERT'").select("key", "seq", "parent_key")
    )
    purgeable_children = salted_lookup_join(
        latest_upserts,
        deleted_parents,
        "parent_key",
        "semi",
        hot=_find_hot_parents(children),
    )
    return deleted_parents.selectExpr("parent_key AS key"), purgeable_children.select(
        "key"
    )


def find_stale_child_copies(children: DataFrame) -> DataFrame:
    """Find stale child copies that remain in documents only under the legacy rules, with the `cause` of each."""
    timeline = Timeline.of(children, "key", "seq")
    legacy_members = (
        members(route(children, compat=True, timeline=timeline))
        .filter("row IS NOT NULL")
        .drop("pos")
    )
    latest_children = get_latest_children(
        children.drop("row", "changed_at")
    ).selectExpr("key", "op", "parent_key AS last_parent")
    stale_df = salted_lookup_join(
        legacy_members, latest_children, "key", hot=timeline.hot
    ).filter("op <> 'UPSERT' OR last_parent <> parent_key")
    return stale_df.selectExpr(
        "parent_key",
        "key",
        "IF(last_parent = parent_key, 'tombstoned', 'moved') AS cause",
        "seq",
        "row",
    )


def find_lifecycle_anomalies(children: DataFrame) -> DataFrame:
    """Find child changes that violate the insert, update, delete, tombstone lifecycle.

    `children` must include `claimed_parent`: the foreign key as sent in the message, even for deletes.
    """
    windowed_df = with_previous_state(
        children,
        Timeline.of(children, "key", "seq"),
        previous_parent=running_last_non_null("parent_key"),
        latest_time=running_max("changed_at"),
    )
    anomaly_expr = """CASE WHEN op <> 'UPSERT' AND previous_parent IS NULL THEN 'unseen_delete'
        WHEN op = 'DELETE' AND previous_op <> 'UPSERT' THEN 'repeated_delete'
        WHEN op = 'DELETE' AND claimed_parent <> previous_parent THEN 'wrong_parent'
        WHEN op = 'UPSERT' AND previous_op <> 'UPSERT' THEN 'revived'
        WHEN changed_at < latest_time THEN 'late' END"""
    return windowed_df.selectExpr(
        "seq", "key", f"{anomaly_expr} AS anomaly", "previous_parent"
    ).filter("anomaly IS NOT NULL")


def _get_parent_states(parents: DataFrame) -> DataFrame:
    return get_latest_records(parents.select("key", "seq", "op")).selectExpr(
        "key AS parent_key", "op"
    )


def _find_hot_parents(children: DataFrame) -> HotKeys:
    return find_hot_keys(children.filter("op = 'UPSERT'"), "parent_key")
