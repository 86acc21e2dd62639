"""Data quality reports for the topics and feeds, and a job that purges deleted orders."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import quality
from kinfold.operators.frames import union_with_label
from kinfold.operators.skew import find_hot_keys, salted_lookup_join
from kinfold.plans.shop import (
    FEED_OP_EXPR,
    FEEDS,
    LINE_FEED,
    LINE_FIELDS,
    TOPICS,
    Feed,
    ShopTables,
)
from kinfold.sources.storage import allocate_folder
from kinfold.sources.tables import map_concurrently, write_table


def classify_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw messages by outcome (upsert, delete, tombstone or reject) per topic and day."""
    shop = ShopTables(spark, data_dir)
    outcomes = {
        name: quality.count_daily_outcomes(shop.topic(name).read(), record_type)
        for name, record_type in TOPICS.items()
    }
    return union_with_label("topic", outcomes)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, including those that the schemas drop."""
    shop = ShopTables(spark, data_dir)
    usage = {
        name: quality.profile_field_usage(shop.topic(name).read(), record_type)
        for name, record_type in TOPICS.items()
    }
    return union_with_label("topic", usage)


def key_row_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live orders and lines whose row id differs from their message key, which consumers would misidentify."""
    shop = ShopTables(spark, data_dir)
    mismatches = map_concurrently(
        lambda changes: quality.find_mismatched_ids(changes, "id"),
        [shop.topic_changes(n) for n in TOPICS],
    )
    return union_with_label("topic", dict(zip(TOPICS, mismatches))).withColumnRenamed(
        "key", "key_id"
    )


def stale_after_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and lines whose latest messages were malformed, so their documents may be stale."""
    shop = ShopTables(spark, data_dir)
    stale_per_topic = map_concurrently(
        quality.stale_keys, [shop.decoded(name) for name in TOPICS]
    )
    stale = union_with_label("topic", dict(zip(TOPICS, stale_per_topic)))
    return stale.withColumnsRenamed({"key": "key_id", "document_key": "order_id"})


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live lines that appear in no document because their order never arrived or was deleted."""
    orphans = quality.find_orphans(*ShopTables(spark, data_dir).feeds())
    return orphans.withColumnsRenamed({"key": "line_id", "parent_key": "order_id"})


def compat_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale line copies that remain in documents under legacy semantics but not under the corrected ones."""
    stale_copies = quality.find_stale_child_copies(
        ShopTables(spark, data_dir).changes(LINE_FEED)
    )
    return stale_copies.selectExpr(
        "parent_key AS order_id",
        "key AS line_id",
        "cause",
        "seq AS copy_seq",
        *LINE_FIELDS,
    )


def change_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line changes that violate the expected lifecycle, such as deletes of unknown lines."""
    lines = LINE_FEED.changes(
        ShopTables(spark, data_dir).table(LINE_FEED), "order_id AS claimed_parent"
    )
    anomalies = quality.find_lifecycle_anomalies(lines).replace(
        "wrong_parent", "wrong_order", subset="anomaly"
    )
    return anomalies.withColumnsRenamed(
        {"key": "line_id", "previous_parent": "known_order_id"}
    )


def purge_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of both feeds without deleted orders and their lines, and return the remaining changes."""
    shop = ShopTables(spark, data_dir)
    output = allocate_folder(spark, "purged")

    def purge_feed(keys: DataFrame, feed: Feed) -> DataFrame:
        rows = feed.valid_rows(shop.table(feed))
        hot_keys = find_hot_keys(rows, feed.key)
        retained = salted_lookup_join(
            rows.dropDuplicates(["seq"]),
            keys.toDF(feed.key),
            feed.key,
            "anti",
            hot=hot_keys,
        )
        written = write_table(retained.select(*rows.columns), output / feed.name)
        return written.selectExpr("seq", f"{feed.key} AS id", f"{FEED_OP_EXPR} AS op")

    purged_feeds = map_concurrently(
        purge_feed, quality.find_purgeable_keys(*shop.feeds()), FEEDS
    )
    return union_with_label(
        "feed", {feed.name: df for feed, df in zip(FEEDS, purged_feeds)}
    )
