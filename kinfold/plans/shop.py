"""Record types and tables for the shop dataset."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from kinfold.operators.changes import to_changes, is_valid_change
from kinfold.operators.decode import decode_mixed, select_valid_changes
from kinfold.operators.documents import live
from kinfold.records import DocumentType, RecordType
from kinfold.sources.storage import Folder
from kinfold.sources.tables import read_table, stream_table
from kinfold.sources.topics import MESSAGE_SCHEMA, FolderTopic

KEY_SCHEMA = StructType().add("id", LongType())
ORDER = RecordType(
    tag="shop.Order",
    row=StructType()
    .add("id", LongType())
    .add("ordernumber", StringType())
    .add("orderdate", TimestampType())
    .add("orderstatus", StringType()),
    key_tag="shop.Id",
    key=KEY_SCHEMA,
)
LINE = RecordType(
    tag="shop.OrderLine",
    row=StructType()
    .add("id", LongType())
    .add("order_id", LongType())
    .add("product", StringType())
    .add("price", DoubleType())
    .add("quantity", IntegerType()),
    key_tag="shop.Id",
    key=KEY_SCHEMA,
    foreign_key={"id": "order_id"},
)
ORDER_DOCUMENT = DocumentType(ORDER, LINE)
TOPICS = {"order_topic": ORDER, "line_topic": LINE}

FEED_OP_EXPR = "coalesce(op, 'UPSERT')"
ORDER_FIELDS = ("row.ordernumber", "row.orderdate", "row.orderstatus")
LINE_FIELDS = ("row.product", "row.price", "row.quantity")
SOURCE_EXPR = "IF(from_child, 'line', 'order') AS source"


@dataclass(frozen=True)
class Feed:
    """A change data capture (CDC) table of typed rows. Its `key` column maps to the record's `id` field."""

    name: str
    key: str
    record: RecordType
    fields: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        base_schema = (
            StructType()
            .add("seq", LongType())
            .add("changed_at", TimestampType())
            .add(self.key, LongType())
        )
        return StructType(
            [
                *base_schema.add("op", StringType()),
                *(field for field in self.record.row if field.name != "id"),
            ]
        )

    def only(self, *fields: str) -> "Feed":
        """Return a copy of the feed projected to `fields`, so other columns are neither read nor shuffled."""
        return replace(self, fields=fields)

    def valid_rows(self, table: DataFrame) -> DataFrame:
        return table.filter(is_valid_change(**self._roles()))

    def changes(self, table: DataFrame, *extra_columns: str) -> DataFrame:
        row_exprs = [
            f"{self.key} AS id" if name == "id" else name
            for name in self.fields or self.record.row.names
        ]
        return to_changes(
            table,
            seq="seq",
            changed_at="changed_at",
            row=row_exprs,
            extra=extra_columns,
            **self._roles(),
        )

    def _roles(self) -> dict:
        return {
            "key": self.key,
            "op": FEED_OP_EXPR,
            "parent_key": self.record.foreign_key.get("id"),
        }


ORDER_FEED = Feed("order_changes", "order_id", ORDER)
LINE_FEED = Feed("line_changes", "line_id", LINE)
FEEDS = (ORDER_FEED, LINE_FEED)
LOG_SCHEMAS = dict.fromkeys(TOPICS, MESSAGE_SCHEMA) | {
    feed.name: feed.schema for feed in FEEDS
}


class ShopTables:
    """Reads the shop's tables from a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = Folder(spark, data_dir)

    def path(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.path(name))

    def topics(self) -> list[FolderTopic]:
        """Return the raw order topic and the raw line topic."""
        return [self.topic(name) for name in TOPICS]

    def decoded(self, name: str) -> DataFrame:
        return decode_mixed(self.topic(name).read(), TOPICS[name])

    def topic_changes(self, name: str) -> DataFrame:
        return select_valid_changes(self.decoded(name))

    def table(self, feed: Feed) -> DataFrame:
        return read_table(self.path(feed.name), feed.schema)

    def changes(self, feed: Feed) -> DataFrame:
        return feed.changes(self.table(feed))

    def feeds(
        self, order_fields: Sequence[str] = (), line_fields: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Return the valid order changes and line changes, optionally projected to the given fields."""
        return [
            self.changes(ORDER_FEED.only(*order_fields)),
            self.changes(LINE_FEED.only(*line_fields)),
        ]

    def stream(self, feed: Feed) -> DataFrame:
        return feed.changes(stream_table(self.path(feed.name), feed.schema))

    def streams(
        self, order_fields: Sequence[str] = (), line_fields: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Return the same changes as `feeds`, as streaming DataFrames."""
        return [
            self.stream(ORDER_FEED.only(*order_fields)),
            self.stream(LINE_FEED.only(*line_fields)),
        ]

    def warehouse(self, name: str) -> DataFrame:
        """Read a warehouse table, such as `customer` or `orders`."""
        return self._folder.spark.read.parquet(self.path(name).path)

    def store(self) -> DataFrame:
        """Read the stored documents."""
        schema = f"order_id BIGINT, parent {ORDER.row.simpleString()}, children ARRAY<{LINE.row.simpleString()}>"
        return read_table(self.path("stored_documents"), schema).withColumnRenamed(
            "order_id", "key"
        )


def select_order_documents(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Project documents to `order_id`, any `extra_columns`, `parent` and `children`."""
    return documents.selectExpr("key AS order_id", *extra_columns, "parent", "children")


def select_live_order_documents(documents: DataFrame) -> DataFrame:
    """Filter out deleted documents and apply `select_order_documents`."""
    return select_order_documents(live(documents))


def flatten_routed_lines(routed: DataFrame) -> DataFrame:
    """Flatten routed line changes into rows with a `PUT` or `REMOVE` action."""
    action_expr = "IF(row IS NULL, 'REMOVE', 'PUT') AS action"
    return routed.selectExpr(
        "seq", "parent_key AS order_id", "key AS line_id", action_expr, *LINE_FIELDS
    )
