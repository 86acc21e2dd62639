"""Initial document loads from warehouse tables, applying the same job to other schemas, keys and nesting depths."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.changes import to_changes, get_latest_records
from kinfold.operators.documents import build_documents
from kinfold.plans.shop import ShopTables


def customer_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer documents with nested orders."""
    shop = ShopTables(spark, data_dir)
    orders = _read_customer_order_changes(shop, "o_orderdate", "o_orderpriority")
    return build_documents(_read_customer_changes(shop), orders).selectExpr(
        "key AS c_custkey", "parent", "children"
    )


def customer_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer documents with nested events. A resent event may be reassigned to another customer."""
    shop = ShopTables(spark, data_dir)
    events = to_changes(
        shop.warehouse("events"),
        key="event_id",
        parent_key="user_id",
        seq="struct(ts, event_id, user_id, event_type, value)",
        row=["event_id", "ts", "event_type", "value"],
    )
    return build_documents(_read_customer_changes(shop), events).selectExpr(
        "key AS c_custkey", "parent", "children"
    )


def composite_key_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order documents keyed by a string order number, with nested lines that have a two-column composite key."""
    shop = ShopTables(spark, data_dir)
    orders = to_changes(
        shop.warehouse("orders"),
        key="'O-' || o_orderkey",
        row=["o_orderdate", "o_orderstatus"],
    )
    lines = to_changes(
        shop.warehouse("lineitem").filter("l_linenumber IS NOT NULL"),
        key="struct(l_orderkey, l_linenumber)",
        parent_key="'O-' || l_orderkey",
        seq="struct(l_shipdate, l_linenumber, l_partkey, l_extendedprice, l_quantity)",
        row=["l_linenumber", "l_partkey", "l_extendedprice", "l_quantity"],
    )
    return build_documents(orders, lines, settled=True).selectExpr(
        "key AS ordernumber", "parent", "children"
    )


def two_collection_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer documents with two independent child collections: orders and events."""
    shop = ShopTables(spark, data_dir)
    events = shop.warehouse("events").select("event_id", "ts", "user_id", "event_type")
    events = to_changes(
        get_latest_records(events, ["event_id"], "struct(ts, user_id, event_type)"),
        key="event_id",
        parent_key="user_id",
        row=["event_id", "ts", "event_type"],
    )
    collections = {
        "order_list": _read_customer_order_changes(shop),
        "event_list": events,
    }
    return build_documents(_read_customer_changes(shop), collections).selectExpr(
        "key AS c_custkey", "parent.c_name", *collections
    )


def three_level_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three-level documents (customer, orders, lines) by nesting order documents as children."""
    shop = ShopTables(spark, data_dir)
    lines = shop.warehouse("lineitem").filter("l_linenumber IS NOT NULL")
    lines = lines.select(
        "l_orderkey", "l_linenumber", "l_shipdate", "l_partkey", "l_quantity"
    )
    lines = to_changes(
        get_latest_records(
            lines,
            ["l_orderkey", "l_linenumber"],
            "struct(l_shipdate, l_partkey, l_quantity)",
        ),
        key="l_linenumber",
        parent_key="l_orderkey",
        row=["l_linenumber", "l_partkey", "l_quantity"],
    )
    orders = to_changes(
        shop.warehouse("orders"), key="o_orderkey", row=["o_custkey", "o_orderstatus"]
    )
    order_documents = to_changes(
        build_documents(orders, lines),
        key="key",
        parent_key="parent.o_custkey",
        row=["key AS o_orderkey", "parent.o_orderstatus", "children AS line_list"],
    )
    documents = build_documents(_read_customer_changes(shop), order_documents)
    return documents.selectExpr(
        "key AS c_custkey", "parent.c_name", "children AS order_list"
    )


def _read_customer_changes(shop: ShopTables) -> DataFrame:
    fields = ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
    return to_changes(shop.warehouse("customer"), key="c_custkey", row=fields)


def _read_customer_order_changes(shop: ShopTables, *extra_fields: str) -> DataFrame:
    fields = ["o_orderkey", "o_orderstatus", "o_totalprice", *extra_fields]
    return to_changes(
        shop.warehouse("orders"), key="o_orderkey", parent_key="o_custkey", row=fields
    )
