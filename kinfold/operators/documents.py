"""Nested documents: each parent's current row joined with the ordered list of its children."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.functions.lists import collect_ordered_rows
from kinfold.operators.changes import is_snapshot, get_latest_records
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.routing import place
from kinfold.operators.skew import Timeline, salted_lookup_join, total
from kinfold.sources.tables import materialize


def build_documents(
    parents: DataFrame,
    children: DataFrame | Mapping[str, DataFrame],
    *,
    compat: bool = False,
    settled: bool = False,
    keep_childless: bool = False,
) -> DataFrame:
    """Build the final document of each parent, including deleted ones, from parent and child change logs.

    If `children` maps names to logs, each log becomes a separate list column. Children are shuffled twice (by their
    own key, then by parent key) and parents once. See `place` and `assemble_documents` for the options.
    """
    child_logs = children if isinstance(children, Mapping) else {"children": children}
    collections = {
        name: collect(place(log, compat=compat, settled=settled))
        for name, log in child_logs.items()
    }
    return assemble_documents(
        _get_latest_changes(parents), collections, keep_childless=keep_childless
    )


def live(documents: DataFrame) -> DataFrame:
    """Filter out deleted documents."""
    return documents.filter("op = 'UPSERT'")


def collect(memberships: DataFrame) -> DataFrame:
    """Aggregate child memberships into one row per parent: `key`, `seq` and `children` in insertion order.

    A parent whose children have all been removed keeps an empty list. Partial aggregation drops removed
    children before the shuffle, so a task receives no more data for a parent than its document holds.
    Use `paginate_documents` for parents whose children do not fit in one row.
    """
    children_sql = collect_ordered_rows(
        "struct(pos, key)", memberships.schema["row"].dataType
    )
    return aggregate_by_keys(
        memberships, ["parent_key"], seq="max(seq)", children=children_sql
    ).withColumnRenamed("parent_key", "key")


def assemble_documents(
    parents: DataFrame,
    collections: Mapping[str, DataFrame],
    *,
    keep_childless: bool = False,
) -> DataFrame:
    """Join each parent's latest change with one or more named outputs of `collect`.

    Every input has one row per key, so the joins have no fan-out or skew. Parents that never had a
    child are dropped unless `keep_childless` is set, in which case `had_children` is false for them.
    """
    joined = parents.selectExpr("key", "seq", "op", "row AS parent")
    for name, collection in collections.items():
        child_lists = collection.selectExpr(
            "key AS _key", "seq AS _seq", f"children AS {name}"
        )
        joined = joined.join(child_lists, expr("key = _key"), "left")
        joined = extend(joined, seq="greatest(seq, _seq)").drop("_key", "_seq")
    had_children = " OR ".join(f"{name} IS NOT NULL" for name in collections)
    joined = (
        extend(joined, had_children=had_children)
        if keep_childless
        else joined.filter(had_children)
    )
    return extend(
        joined,
        **{
            name: f"IF(op = 'UPSERT', coalesce({name}, array()), NULL)"
            for name in collections
        },
    )


def summarize_documents(
    parents: DataFrame, children: DataFrame, /, **measures: str
) -> DataFrame:
    """Return the latest change of each parent that ever had a child, with `child_count` and sums over its children.

    Each measure is a SQL expression over a child's `row`; empty sums are 0. No child list is built and
    child order is irrelevant, so plain aggregations are sufficient.
    """
    referenced_parents = children.filter("op = 'UPSERT'").select("parent_key")
    child_measures = children.selectExpr(
        "key",
        "seq",
        "parent_key",
        *(f"{value} AS {name}" for name, value in measures.items()),
    )
    live_children = get_latest_records(child_measures).filter("parent_key IS NOT NULL")
    sums = {name: f"coalesce(sum({name}), 0)" for name in measures}
    totals = aggregate_by_keys(
        union_by_name([live_children, referenced_parents]),
        ["parent_key"],
        child_count="count(seq)",
        **sums,
    )
    return _get_latest_changes(parents).join(
        totals.withColumnRenamed("parent_key", "key"), "key"
    )


def paginate_documents(
    parents: DataFrame, children: DataFrame, page_size: int
) -> DataFrame:
    """Split live documents into pages with `key`, 1-based `page`, `page_count`, `parent` and `children`.

    A parent's full child list is never built in a single task, regardless of its length.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one child")
    memberships = materialize(place(children).drop("seq"))
    timeline = Timeline.of(memberships, "parent_key", "pos", "key")

    def page_number_sql(position: str) -> str:
        return f"CAST((greatest({position}, 1) - 1) DIV {page_size} + 1 AS INT)"

    # A removed child is assigned to the preceding child's page, so an emptied list still gets one page.
    numbered = timeline.through(
        memberships, place=total("CAST(row IS NOT NULL AS BIGINT)")
    )
    pages = aggregate_by_keys(
        extend(numbered, page=page_number_sql("place")),
        ["parent_key", "page"],
        children=collect_ordered_rows("place", memberships.schema["row"].dataType),
    )
    headers = live(_get_latest_changes(parents)).selectExpr(
        "key AS parent_key", "row AS parent"
    )
    headers = headers.join(
        aggregate_by_keys(
            memberships, ["parent_key"], page_count=page_number_sql("count(row)")
        ),
        "parent_key",
    )
    joined = salted_lookup_join(pages, headers, "parent_key", hot=timeline.hot)
    return joined.selectExpr(
        "parent_key AS key", "page", "page_count", "parent", "children"
    )


def select_affected_history(
    parents: DataFrame,
    children: DataFrame,
    new_parents: DataFrame,
    new_children: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Filter the full parent and child logs to the history needed to rebuild the documents the new changes may affect.

    Each key set is materialized before use so that Spark knows its size: a small set is broadcast to filter
    the logs during the scan, and only a large one causes a shuffle.
    """
    parent_timeline, child_timeline = (
        Timeline.of(log, "key", "seq") for log in (parents, children)
    )
    parents, children = parent_timeline.without_heavy_copies(
        parents
    ), child_timeline.without_heavy_copies(children)
    changed_child_keys = materialize(new_children.select("key").distinct())
    links = children.filter("op = 'UPSERT'").select("key", "parent_key", "seq")
    linked_parent_keys = salted_lookup_join(
        links, changed_child_keys, "key", "semi", hot=child_timeline.hot
    ).select("parent_key")
    affected_parent_keys = materialize(
        union_by_name(
            [linked_parent_keys, new_parents.selectExpr("key AS parent_key")]
        ).distinct()
    )
    affected_child_keys = materialize(
        salted_lookup_join(links, affected_parent_keys, "parent_key", "semi")
        .select("key")
        .distinct()
    )
    return (
        salted_lookup_join(
            parents,
            affected_parent_keys.toDF("key"),
            "key",
            "semi",
            hot=parent_timeline.hot,
        ),
        materialize(
            salted_lookup_join(
                children, affected_child_keys, "key", "semi", hot=child_timeline.hot
            )
        ),
    )


def _get_latest_changes(parents: DataFrame) -> DataFrame:
    return (
        parents
        if is_snapshot(parents)
        else get_latest_records(parents.select("key", "seq", "op", "row"))
    )
