"""Batch jobs that build order documents and their intermediate results from the typed change feeds."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinfold.operators.changes import by_source_time, get_latest_children
from kinfold.operators.diff import diff_documents, flatten_documents
from kinfold.operators.documents import (
    build_documents,
    collect,
    live,
    paginate_documents,
    summarize_documents,
)
from kinfold.operators.routing import place, route
from kinfold.plans.shop import (
    LINE_FEED,
    LINE_FIELDS,
    ShopTables,
    select_live_order_documents,
    select_order_documents,
    flatten_routed_lines,
)

DEFAULT_AS_OF_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def latest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each line. Deleted lines retain their last known order id."""
    lines = get_latest_children(ShopTables(spark, data_dir).changes(LINE_FEED))
    return lines.selectExpr(
        "key AS line_id",
        "parent_key AS order_id",
        "seq",
        "op = 'UPSERT' AS live",
        *LINE_FIELDS
    )


def route_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key line changes by order, routing deletes and moves to the line's previous order."""
    return flatten_routed_lines(route(ShopTables(spark, data_dir).changes(LINE_FEED)))


def line_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's current lines in insertion order, whether or not the order exists."""
    return collect(place(ShopTables(spark, data_dir).changes(LINE_FEED))).selectExpr(
        "key AS order_id", "children"
    )


def nested_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order with its lines nested."""
    return select_live_order_documents(
        build_documents(*ShopTables(spark, data_dir).feeds())
    )


def deleted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose document is published as null, with the number of lines retained if each is recreated."""
    deleted = summarize_documents(
        *ShopTables(spark, data_dir).feeds(["id"], ["id"])
    ).filter("op <> 'UPSERT'")
    return deleted.selectExpr(
        "key AS order_id", "op", "seq", "child_count AS kept_lines"
    )


def documents_with_childless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a document for every live order, including orders that never had a line."""
    documents = live(
        build_documents(*ShopTables(spark, data_dir).feeds(), keep_childless=True)
    )
    return documents.selectExpr(
        "key AS order_id", "parent", "children", "had_children AS had_lines"
    )


def paged_documents(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate documents so that orders with many lines stay within message and row size limits."""
    return select_order_documents(
        paginate_documents(*ShopTables(spark, data_dir).feeds(), page_size),
        "page",
        "page_count",
    )


def documents_as_of(
    spark: SparkSession, data_dir: str, *, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Build a point-in-time snapshot of the documents from changes made before `moment`, including late arrivals."""
    return select_live_order_documents(
        build_documents(
            *_filter_changed_before(ShopTables(spark, data_dir).feeds(), moment)
        )
    )


def document_diff(
    spark: SparkSession, data_dir: str, *, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return the additions, removals and updates between the snapshot at `moment` and the current documents."""
    feeds = ShopTables(spark, data_dir).feeds()
    return diff_documents(
        flatten_documents(*_filter_changed_before(feeds, moment)),
        flatten_documents(*feeds),
    ).selectExpr(
        "key AS order_id",
        "change_type",
        "parent_changed",
        "children_added AS lines_added",
        "children_removed AS lines_removed",
        "children_updated AS lines_updated",
        "reordered",
    )


def event_time_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents by event time rather than arrival order, so a late, stale version cannot overwrite a newer one."""
    return select_live_order_documents(
        build_documents(*map(by_source_time, ShopTables(spark, data_dir).feeds()))
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, total units and total amount for each current document."""
    feeds = ShopTables(spark, data_dir).feeds(["orderstatus"], ["price", "quantity"])
    totals = summarize_documents(
        *feeds, units="row.quantity", amount="row.price * row.quantity"
    )
    return live(totals).selectExpr(
        "key AS order_id",
        "row.orderstatus",
        "child_count AS line_count",
        "units",
        "amount",
    )


def _filter_changed_before(feeds: list[DataFrame], moment: datetime) -> list[DataFrame]:
    return [changes.filter(col("changed_at") < moment) for changes in feeds]
