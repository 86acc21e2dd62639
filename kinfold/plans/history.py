"""History and audit jobs for orders and lines."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.components import group_linked_parents
from kinfold.operators.daily import compute_daily_totals
from kinfold.operators.history import (
    stays,
    build_validity_intervals,
    with_change_images,
    with_parent_state,
)
from kinfold.plans.shop import LINE_FEED, ORDER_FEED, ORDER_FIELDS, ShopTables
from kinfold.sources.storage import allocate_folder
from kinfold.sources.tables import write_table


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 order history table, with one validity interval per distinct version."""
    versions = build_validity_intervals(ShopTables(spark, data_dir).changes(ORDER_FEED))
    history = versions.selectExpr(
        "key AS order_id", "from_seq", "to_seq", "from_time", "to_time", *ORDER_FIELDS
    )
    return write_table(history, allocate_folder(spark, "history"))


def line_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each line belonged to an order, and the reason each interval ended."""
    return stays(ShopTables(spark, data_dir).changes(LINE_FEED)).selectExpr(
        "key AS line_id",
        "from_seq",
        "parent_key AS order_id",
        "to_seq",
        "ended_by",
        "upserts",
    )


def line_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line change with its before and after images and the names of the changed fields."""
    lines = ShopTables(spark, data_dir).changes(
        LINE_FEED.only("order_id", "product", "price", "quantity")
    )
    return with_change_images(lines).selectExpr(
        "seq",
        "key AS line_id",
        "op",
        "previous_row AS before_row",
        "row AS after_row",
        "changed_fields",
    )


def lines_with_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each line change to its order's state, to find edits to shipped or deleted orders."""
    state_expr = "CASE WHEN parent IS NULL THEN 'absent' WHEN parent.op = 'UPSERT' THEN 'live' ELSE 'deleted' END"
    return with_parent_state(
        *ShopTables(spark, data_dir).feeds(["orderstatus"])
    ).selectExpr(
        "seq",
        "key AS line_id",
        "parent_key AS order_id",
        "parent.seq AS order_seq",
        f"{state_expr} AS order_state",
        "parent.row.orderstatus",
    )


def daily_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day document, line and unit counts per order status."""
    feeds = ShopTables(spark, data_dir).feeds(["orderstatus"], ["quantity"])
    totals = compute_daily_totals(
        *feeds, category="row.orderstatus", units="row.quantity"
    )
    return totals.selectExpr(
        "day AS book_date",
        "category AS orderstatus",
        "document_count",
        "child_count AS line_count",
        "units",
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders linked by moved lines. Each can be replayed, repaired or migrated alone."""
    groups = group_linked_parents(ShopTables(spark, data_dir).changes(LINE_FEED))
    return groups.selectExpr("key AS order_id", "group_key AS group_id", "group_size")
