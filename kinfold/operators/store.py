"""Operators on a store of materialized documents (`key`, `parent`, `children`) with no change history.

A null `parent` marks a deleted document. Children are identified only by their `child_key` field.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from kinfold.functions.lists import sort_by_rank, collect_ranked
from kinfold.functions.sql import literal, quoted
from kinfold.operators.changes import get_latest_records
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.routing import place
from kinfold.operators.skew import salted_lookup_join
from kinfold.sources.tables import materialize

# Maximum number of updated-key hashes to broadcast. Each hash is eight bytes, regardless of the key type.
MAX_BROADCAST_HASHES = 4_000_000


def flatten(store: DataFrame) -> DataFrame:
    """Explode live documents into one row per child with a 1-based `pos`. A childless document gets `pos` 0."""
    exploded_df = store.filter("parent IS NOT NULL").selectExpr(
        "key", "parent", "posexplode_outer(children) AS (pos, child)"
    )
    return extend(exploded_df, pos="coalesce(pos + 1, 0)")


def merge(
    store: DataFrame,
    parents: DataFrame,
    children: DataFrame,
    *,
    child_key: str,
    few_changes: bool = False,
) -> DataFrame:
    """Merge parent and child changes into the store and return the result.

    A stored child keeps its position if all its changes are upserts that reference its document, and is removed
    otherwise. Inserted children are appended after the retained ones. To support later incremental merges, the
    result also keeps incomplete documents: children without a parent, and parents that never had a
    child, for which `listed` is false.

    Only the keys of stored children are joined to the changes. The documents themselves are shuffled once and
    updated in place. With `few_changes`, the affected documents are selected first and the rest skip the shuffle;
    the result is the same.
    """
    stored_df = extend(
        store, listed="listed IS NOT FALSE" if "listed" in store.columns else "true"
    )
    updates = _compute_child_edits(store, children, child_key).join(
        get_latest_records(parents), "key", "full"
    )
    joined_df = (
        _join_updates(stored_df, updates)
        if few_changes
        else stored_df.join(updates, "key", "full")
    )
    # A null `pos` sorts stored children, in their existing order, before all inserted children.
    unchanged_children = """transform(
        array_except(transform(children, (child, place) -> place), coalesce(edited, array())),
        place -> struct(struct(NULL AS pos, place AS place, NULL AS key) AS rank, children[place] AS value))"""
    ranked_children = (
        f"concat(coalesce({unchanged_children}, array()), coalesce(placed, array()))"
    )
    return joined_df.selectExpr(
        "key",
        "IF(op IS NULL, parent, row) AS parent",
        sort_by_rank(ranked_children, children.schema["row"].dataType) + " AS children",
        "listed IS TRUE OR placed IS NOT NULL AS listed",
    )


def audit_key_integrity(
    store: DataFrame, *, parent_key: str, child_key: str, foreign_key: str
) -> DataFrame:
    """Report key integrity violations in live documents as `key`, `pos` (0 for the parent) and `problem`.

    The keyword arguments name the parent's key field and the child's key and foreign key fields.
    """
    documents = store.filter("parent IS NOT NULL")
    mismatched_parents = documents.filter(f"NOT (parent.{quoted(parent_key)} <=> key)")
    children = documents.selectExpr(
        "key", "posexplode(children) AS (place, child)"
    ).selectExpr(
        "key",
        "place + 1 AS pos",
        f"child.{quoted(child_key)} AS id",
        f"child.{quoted(foreign_key)} AS named",
    )
    children_with_id = children.filter("id IS NOT NULL")
    shared_ids = (
        aggregate_by_keys(children_with_id, ["id"], is_shared="min(key) <> max(key)")
        .filter("is_shared")
        .select("id")
    )
    violations = {
        "parent_id": extend(mismatched_parents, pos="0"),
        "no_id": children.filter("id IS NULL"),
        "foreign_parent": children.filter("NOT (named <=> key)"),
        "repeated_id": extend(
            children_with_id, first="min(pos) OVER (PARTITION BY key, id)"
        ).filter("pos > first"),
        "shared_child": salted_lookup_join(children_with_id, shared_ids, "id", "semi"),
    }
    return union_by_name(
        df.selectExpr("key", "pos", f"{literal(name)} AS problem")
        for name, df in violations.items()
    )


def _join_updates(stored_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Full outer join on `key`. Unchanged documents skip the shuffle unless there are too many updates to broadcast."""
    updates = materialize(updates)
    if updates.count() > MAX_BROADCAST_HASHES:
        return stored_df.join(updates, "key", "full")
    # Cast to the stored key type, since equal values of different numeric widths hash differently.
    cast_key = col("key").try_cast(stored_df.schema["key"].dataType)
    key_hashes = broadcast(updates.select(xxhash64(cast_key).alias("_hash")))
    matched_df, unmatched_df = (
        stored_df.join(key_hashes, xxhash64("key") == col("_hash"), how)
        for how in ("semi", "anti")
    )
    return union_by_name([matched_df.join(updates, "key", "full"), unmatched_df])


def _compute_child_edits(
    store: DataFrame, children: DataFrame, child_key: str
) -> DataFrame:
    """Return, per document, the indexes of changed stored children (`edited`) and the ranked rows to add (`placed`)."""
    changed_children = aggregate_by_keys(
        children,
        ["key"],
        only_parent="IF(bool_and(op = 'UPSERT') AND min(parent_key) = max(parent_key), min(parent_key), NULL)",
        row="max_by(row, seq)",
    )
    stored_child_keys = store.selectExpr(
        "key AS parent_key", f"posexplode(children.{quoted(child_key)}) AS (place, key)"
    )
    edits = salted_lookup_join(
        stored_child_keys.filter("key IS NOT NULL"), changed_children, "key"
    ).selectExpr(
        "parent_key", "key", "place", "IF(only_parent = parent_key, row, NULL) AS row"
    )
    inserts = place(children).join(
        edits.filter("row IS NOT NULL"), ["parent_key", "key"], "anti"
    )
    edits_by_parent = aggregate_by_keys(
        union_by_name([edits, inserts]),
        ["parent_key"],
        edited="collect_list(place)",
        placed=collect_ranked("row", "struct(pos, place, key)", "row IS NOT NULL"),
    )
    return edits_by_parent.withColumnRenamed("parent_key", "key")
