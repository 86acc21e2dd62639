"""Jobs that operate on the store of materialized order documents."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs.merge import merge_into_store
from kinfold.operators.encode import encode_documents
from kinfold.operators.frames import extend
from kinfold.operators.store import audit_key_integrity, flatten
from kinfold.plans.shop import ORDER_DOCUMENT, ShopTables, select_order_documents
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import allocate_folder
from kinfold.sources.tables import write_table


def merge_into_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feeds into the stored documents, without needing the history that produced the store."""
    shop = ShopTables(spark, data_dir)
    snapshots = BatchLog(allocate_folder(spark, "store"))
    return select_order_documents(
        merge_into_store(shop.store(), *shop.feeds(), snapshots, child_key="id")
    )


def publish_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a result log from the store, with a tombstone (null value) for each deleted document."""
    records = encode_documents(
        extend(ShopTables(spark, data_dir).store(), order_id="key"), ORDER_DOCUMENT
    )
    log = write_table(records, allocate_folder(spark, "published"))
    return log.selectExpr(
        "order_id", "msg_key", "msg_value IS NULL AS deleted", "msg_value"
    )


def flatten_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored documents to one row per line, for relational consumers."""
    return flatten(ShopTables(spark, data_dir).store()).selectExpr(
        "key AS order_id",
        "pos",
        "parent.ordernumber",
        "parent.orderdate",
        "parent.orderstatus",
        "child.id AS line_id",
        "child.product",
        "child.price",
        "child.quantity",
    )


def audit_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key integrity violations in the store: mismatched parent or foreign keys, and null, duplicate or shared line ids."""
    violations = audit_key_integrity(
        ShopTables(spark, data_dir).store(),
        parent_key="id",
        child_key="id",
        foreign_key="order_id",
    )
    violations = violations.replace(
        {"foreign_parent": "foreign_order", "shared_child": "shared_line"},
        subset="problem",
    )
    return violations.withColumnRenamed("key", "order_id")
