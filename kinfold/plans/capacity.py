"""Capacity planning reports for sizing state, messages and workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from kinfold.functions.sql import utc_date
from kinfold.operators.changelog import Changelog
from kinfold.operators.frames import aggregate_by_keys, extend, union_with_label
from kinfold.operators.sketches import (
    estimate_distinct_growth,
    find_heavy_hitters,
    approx_percentiles,
)
from kinfold.plans.shop import LINE_FEED, TOPICS, ShopTables


def costliest_documents(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the orders that are most expensive to publish, given that every change republishes the whole document."""
    costs = aggregate_by_keys(
        Changelog.of(*ShopTables(spark, data_dir).feeds(["id"], ["id"])).versions(),
        ["key"],
        versions="count(*)",
        lines_sent="coalesce(sum(child_count), 0)",
        peak_lines="coalesce(max(child_count), 0)",
    )
    rank_expr = "row_number() OVER (ORDER BY lines_sent DESC, key) AS place"
    top_orders = costs.orderBy(desc("lines_sent"), "key").limit(top)
    return top_orders.selectExpr(
        "key AS order_id", rank_expr, "versions", "lines_sent", "peak_lines"
    )


def approx_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily active lines and the cumulative number of lines and orders held in state."""
    line_changes = (
        ShopTables(spark, data_dir).changes(LINE_FEED).filter("changed_at IS NOT NULL")
    )
    growth_df = estimate_distinct_growth(
        extend(line_changes, change_date=utc_date("changed_at")),
        "change_date",
        {"lines": "key", "orders": "parent_key"},
    )
    return growth_df.selectExpr(
        "change_date", "lines_active AS active_lines", "lines_so_far", "orders_so_far"
    )


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size percentiles of change messages and published documents, for setting message size limits."""
    tables = ShopTables(spark, data_dir)
    sizes_by_topic = {
        name: tables.topic(name)
        .read()
        .selectExpr("seq", "BIGINT(octet_length(msg_value)) AS size")
        .distinct()
        for name in [*TOPICS, "document_topic"]
    }
    estimates = approx_percentiles(
        union_with_label("topic", sizes_by_topic), "topic", "size", [500, 900, 990, 999]
    )
    return estimates.withColumnsRenamed(
        {"estimate": "value_bytes", "maximum": "max_bytes"}
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Estimate which lines and orders account for at least `share` of all line upserts."""
    upserts = ShopTables(spark, data_dir).changes(LINE_FEED).filter("op = 'UPSERT'")
    return find_heavy_hitters(
        upserts, {"line": "key", "order": "parent_key"}, share
    ).toDF("key_type", "id", "upserts")
