"""Jobs that publish, index and consume order document logs."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import MICROS_PER_SECOND
from kinfold.jobs.ingest import read_changes, read_document_changes
from kinfold.jobs.publish import publish, publish_delta
from kinfold.operators.changelog import Changelog
from kinfold.operators.changes import to_snapshot, get_seq_midpoint
from kinfold.operators.documents import build_documents
from kinfold.operators.encode import encode_documents, restore_documents
from kinfold.operators.history import derive_child_changes
from kinfold.plans.shop import (
    FEEDS,
    LINE_FIELDS,
    ORDER_DOCUMENT,
    SOURCE_EXPR,
    ShopTables,
    select_order_documents,
)
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import allocate_folder, scratch_scope
from kinfold.sources.tables import write_table


def publish_document_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every document version, one per triggering message, with tombstones for deleted orders."""
    with scratch_scope():
        changelog = _build_topic_changelog(spark, data_dir)
        versions = changelog.with_children(
            changelog.versions().select("key", "seq", "from_child", "op", "parent")
        )
        records = encode_documents(versions, ORDER_DOCUMENT).selectExpr(
            "msg_key", "msg_value", SOURCE_EXPR, "seq"
        )
        log = write_table(records, allocate_folder(spark, "changelog"))
    return select_order_documents(
        restore_documents(log, ORDER_DOCUMENT), "source", "seq"
    )


def coalesced_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically coalesce the changelog to each order's latest version per second of event time."""
    changelog = _build_topic_changelog(spark, data_dir)
    versions = changelog.with_children(changelog.last_per_interval(MICROS_PER_SECOND))
    return select_order_documents(versions, "commit_time", "seq", "versions")


def document_version_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version number, trigger and line count of every published version, without the document body."""
    versions = Changelog.of(
        *ShopTables(spark, data_dir).feeds(["id"], ["id"])
    ).numbered()
    return versions.selectExpr(
        "key AS order_id",
        "version",
        SOURCE_EXPR,
        "seq",
        "op <> 'UPSERT' AS deleted",
        "child_count AS line_count",
    )


def tap_published_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final documents and return the write metrics."""
    documents = build_documents(*ShopTables(spark, data_dir).feeds())
    counts = publish(
        documents,
        ORDER_DOCUMENT,
        lambda records: write_table(records, allocate_folder(spark, "published")),
    )
    return spark.sql(
        "VALUES (BIGINT(?), BIGINT(?), BIGINT(?), BIGINT(?))", args=list(counts)
    ).toDF("records", "deleted_documents", "empty_documents", "line_count")


def publish_document_delta(
    spark: SparkSession, data_dir: str, *, since: int | None = None
) -> DataFrame:
    """Publish only the documents affected by changes after position `since` (default: the feeds' `seq` midpoint)."""
    shop = ShopTables(spark, data_dir)
    log = BatchLog(allocate_folder(spark, "delta"))
    since = get_seq_midpoint(*map(shop.table, FEEDS)) if since is None else since
    return select_order_documents(
        publish_delta(*shop.feeds(), ORDER_DOCUMENT, log, since=since), "seq"
    )


def read_document_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each order's latest document from an externally published log."""
    return to_snapshot(_read_document_topic_changes(spark, data_dir)).selectExpr(
        "key AS order_id", "seq", "row.*"
    )


def document_topic_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive line-level changes from consecutive document versions, for consumers that only have the document log."""
    documents = _read_document_topic_changes(spark, data_dir)
    changes = derive_child_changes(
        documents, child_key="id", fields=["product", "price", "quantity"]
    )
    return changes.selectExpr(
        "seq", "key AS line_id", "parent_key AS order_id", "change_type", *LINE_FIELDS
    )


def _build_topic_changelog(spark: SparkSession, data_dir: str) -> Changelog:
    topics = ShopTables(spark, data_dir).topics()
    quarantine = allocate_folder(spark, "quarantine")
    return Changelog.of(*read_changes(*topics, ORDER_DOCUMENT, quarantine))


def _read_document_topic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = ShopTables(spark, data_dir).topic("document_topic")
    return read_document_changes(
        topic, ORDER_DOCUMENT, allocate_folder(spark, "quarantine")
    )
