"""Jobs that decode, validate, compact and encode the raw topics."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs.ingest import compact_topic, decoder, split_topic, write_quarantine
from kinfold.operators.changes import to_snapshot
from kinfold.operators.decode import (
    decode_envelopes,
    decode_images,
    decode_keys,
    decode_mixed_compat,
    decode_plain,
)
from kinfold.operators.encode import encode_changes
from kinfold.operators.frames import union_with_label
from kinfold.plans.shop import LINE, LINE_FIELDS, ORDER, ORDER_FEED, TOPICS, ShopTables
from kinfold.sources.storage import allocate_folder
from kinfold.sources.tables import write_table

OP_OR_ERROR = "coalesce(op, 'ERROR') AS op"


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format and typed id of every message key, so that different encodings of an id compare equal."""
    shop = ShopTables(spark, data_dir)
    keys = {
        name: decode_keys(shop.topic(name).read(), record_type)
        for name, record_type in TOPICS.items()
    }
    return union_with_label(
        "topic",
        {
            name: _select_deduplicated(df, "key_form", "key AS id")
            for name, df in keys.items()
        },
    )


def decode_order_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic's valid messages into typed changes, classified by operation."""
    return _select_deduplicated(
        ShopTables(spark, data_dir).topic_changes("order_topic"),
        "key AS order_id",
        "op",
        "row.*",
    )


def decode_line_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the line topic's valid messages into typed changes, classified by operation."""
    return _select_deduplicated(
        ShopTables(spark, data_dir).topic_changes("line_topic"),
        "key AS line_id",
        "op",
        "row.*",
    )


def decode_plain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic as plain tagged rows, with an error reason for each rejected message."""
    decoded = decode_plain(
        ShopTables(spark, data_dir).topic("order_topic").read(), ORDER
    )
    return _select_deduplicated(
        decoded, "key AS order_id", OP_OR_ERROR, "error AS reason", "row.*"
    )


def decode_envelope_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic as envelopes only, flagging deletes that result solely from a missing payload."""
    decoded = decode_envelopes(
        ShopTables(spark, data_dir).topic("order_topic").read(), ORDER
    )
    return _select_deduplicated(decoded, OP_OR_ERROR, "has_payload", "row.*")


def decode_lines_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the line topic with legacy semantics, including their zero defaults and unintended deletes."""
    decoded = decode_mixed_compat(
        ShopTables(spark, data_dir).topic("line_topic").read(), LINE
    )
    return _select_deduplicated(
        decoded, "IF(error IS NULL, key, NULL) AS line_id", OP_OR_ERROR, "row.*"
    )


def split_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the tagged topic into tables of order changes, line changes and rejects, and return the rows written."""
    topic = ShopTables(spark, data_dir).topic("tagged_topic")
    tables = split_topic(
        topic, {"order": ORDER, "line": LINE}, allocate_folder(spark, "split")
    )
    tables = {
        name: df.withColumnRenamed("row", f"{name}_row") for name, df in tables.items()
    }
    return union_with_label("record_type", tables).selectExpr(
        "seq", "record_type", "key AS key_id", "op", "order_row", "line_row"
    )


def quarantine_malformed(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine malformed messages from both topics with their error reason, or fail on any if `strict`."""
    shop = ShopTables(spark, data_dir)
    decode = decoder(strict=strict)
    decoded = {
        name: decode(shop.topic(name).read(), record_type)
        for name, record_type in TOPICS.items()
    }
    return write_quarantine(decoded, allocate_folder(spark, "quarantine")).drop(
        "sent_at"
    )


def recover_unflattened_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert line messages with before and after images into standard change records."""
    decoded = decode_images(
        ShopTables(spark, data_dir).topic("line_topic").read(), LINE
    )
    return _select_deduplicated(
        decoded,
        "key AS line_id",
        OP_OR_ERROR,
        "previous_parent_key AS previous_order_id",
        "row.order_id",
        *LINE_FIELDS,
    )


def encode_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed order changes as a keyed, tagged JSON log that the main job can read."""
    messages = encode_changes(
        ShopTables(spark, data_dir).changes(ORDER_FEED).dropDuplicates(["seq"]), ORDER
    )
    return write_table(messages, allocate_folder(spark, "encoded")).drop("sent_at")


def read_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order topic as a snapshot of each order's latest valid message, retaining delete markers."""
    snapshot = to_snapshot(ShopTables(spark, data_dir).topic_changes("order_topic"))
    return snapshot.selectExpr("key AS order_id", "seq", "op", "row.*")


def compact_line_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the line topic to the latest valid message per line, dropping tombstoned lines."""
    output = allocate_folder(spark, "compacted")
    compacted = compact_topic(
        ShopTables(spark, data_dir).topic("line_topic"),
        LINE,
        output / "line_topic",
        output / "quarantine",
    )
    return compacted.selectExpr(
        "key AS line_id", "seq", "sent_at", "msg_key", "msg_value"
    )


def _select_deduplicated(decoded: DataFrame, *columns: str) -> DataFrame:
    """Select `seq` and `columns`, then deduplicate on `seq`. This runs after decoding, when rows are narrowest."""
    return decoded.selectExpr("seq", *columns).dropDuplicates(["seq"])
