"""Streaming jobs for orders and lines. Each job runs until it has consumed the stored logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs.publish import current_documents
from kinfold.operators.changelog import FlushPolicy
from kinfold.operators.changes import get_seq_midpoint
from kinfold.operators.documents import build_documents
from kinfold.operators.encode import restore_documents
from kinfold.operators.frames import union_with_label
from kinfold.plans.shop import (
    FEEDS,
    LINE,
    LINE_FEED,
    LINE_FIELDS,
    LOG_SCHEMAS,
    ORDER_DOCUMENT,
    ORDER_FEED,
    ORDER_FIELDS,
    SOURCE_EXPR,
    ShopTables,
    select_order_documents,
    flatten_routed_lines,
)
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.storage import Folder, allocate_folder
from kinfold.sources.tables import read_table
from kinfold.sources.topics import ResultLog
from kinfold.streaming.documents import DocumentStream, document_table
from kinfold.streaming.feeds import TopicFeed
from kinfold.streaming.ingest import (
    ingest_partitioned_by_day,
    mirror,
    emit_effective_changes,
    route_children,
)
from kinfold.streaming.job import StreamJob
from kinfold.streaming.maintain import maintain
from kinfold.streaming.monitors import (
    emit_hourly_counts,
    emit_category_totals,
    track_late_parents,
)
from kinfold.streaming.replay import LogReplayer


class ShopReplay(ShopTables):
    """Replays the shop's logs past position `after`, in `seq` order, into a new `job` with its own `output` folder."""

    def __init__(self, spark: SparkSession, data_dir: str, after: int | None = None):
        super().__init__(spark, data_dir)
        folder = allocate_folder(spark, "stream")
        self._replay = LogReplayer(spark, after)
        self.job = StreamJob(folder / "progress")
        self.output = folder / "output"

    def path(self, name: str) -> Folder:
        return self._replay.source(super().path(name), LOG_SCHEMAS[name])

    def run(self) -> None:
        self._replay.run(self.job)


def maintain_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on both raw topics and return the current documents from its result log."""
    return select_order_documents(
        current_documents(_run_main_job(spark, data_dir), ORDER_DOCUMENT)
    )


def maintain_order_documents_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with legacy semantics, for consumers that need backward-compatible documents."""
    return select_order_documents(
        current_documents(_run_main_job(spark, data_dir, compat=True), ORDER_DOCUMENT)
    )


def rebuild_by_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, rerun it from empty state on the same result log, and return each run's documents."""
    log = _run_main_job(spark, data_dir)
    _run_main_job(spark, data_dir, log)
    documents = current_documents(log, ORDER_DOCUMENT, per=["run"])
    return documents.selectExpr("run", "key AS order_id", "parent", "children")


def stream_document_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one document version per triggering message, for consumers that need every intermediate version."""
    records = _run_main_job(spark, data_dir, every_version=True).read()
    return select_order_documents(
        restore_documents(records, ORDER_DOCUMENT), SOURCE_EXPR, "seq"
    )


def stream_timed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each order's versions and flush them after one second or once 10 KiB of changes are pending.

    Returns the full log. `versions` is the number of versions coalesced into each record.
    """
    records = _run_main_job(spark, data_dir, flush=FlushPolicy()).read()
    return select_order_documents(
        restore_documents(records, ORDER_DOCUMENT), SOURCE_EXPR, "seq", "versions"
    )


def backfill_then_stream(
    spark: SparkSession, data_dir: str, *, cut: int | None = None
) -> DataFrame:
    """Backfill changes up to `cut` (default: the feeds' `seq` midpoint) in batch, then stream the rest."""
    batch_tables = ShopTables(spark, data_dir)
    cut = get_seq_midpoint(*map(batch_tables.table, FEEDS)) if cut is None else cut
    shop = ShopReplay(spark, data_dir, after=cut)
    history = [changes.filter(f"seq <= {cut}") for changes in batch_tables.feeds()]
    table = document_table(shop.output)
    table.merge(build_documents(*history), 0)
    stream = DocumentStream(shop.job, *shop.streams())
    stream.start_from(*history)
    stream.send_documents(
        lambda documents, batch_id: table.merge(documents, batch_id + 1)
    )
    shop.run()
    return select_order_documents(table.read())


def stream_document_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both change streams and upsert the results into a document table that can be queried at any time."""
    shop = ShopReplay(spark, data_dir)
    table = document_table(shop.output)
    DocumentStream(shop.job, *shop.streams()).send_documents(table.merge)
    shop.run()
    return select_order_documents(table.read())


def stream_expire_idle_state(
    spark: SparkSession, data_dir: str, *, idle: timedelta = timedelta(days=7)
) -> DataFrame:
    """Maintain the document table, evicting state for deleted lines and orders after an `idle` TTL in event time.

    Returns the orders and lines whose latest change is still in the job's state when it finishes.
    """
    shop = ShopReplay(spark, data_dir)
    stream = DocumentStream(shop.job, *shop.streams(), forget_after=idle)
    stream.send_documents(document_table(shop.output).merge)
    shop.run()
    return union_with_label(
        "kind", dict(zip(["order", "line"], stream.remembered()))
    ).selectExpr(
        "kind",
        "key AS id",
        "op <> 'UPSERT' AS deleted",
        "seq AS last_seq",
        "changed_at AS idle_since",
    )


def stream_line_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's list of lines from the stream and return the latest list emitted per order."""
    shop = ShopReplay(spark, data_dir)
    table = KeyedTable(shop.output, ["key"])
    DocumentStream.without_parents(shop.job, shop.stream(LINE_FEED)).send_collections(
        table.merge
    )
    shop.run()
    return table.read().selectExpr("key AS order_id", "children")


def stream_land_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every decoded change from the raw line topic exactly once, partitioned by day."""
    shop = ShopReplay(spark, data_dir)
    lines = TopicFeed(shop.job, shop.topic("line_topic"), LINE)
    columns = [
        "seq",
        "changed_at",
        "key AS line_id",
        "op",
        "row.order_id",
        *LINE_FIELDS,
    ]
    ingest_partitioned_by_day(shop.job, lines, shop.output, columns)
    shop.run()
    ingested = read_table(
        shop.output,
        f"{lines.layout.selectExpr(*columns).schema.toDDL()}, sent_date DATE",
    )
    return ingested.select(
        "seq", "sent_date", "line_id", "op", "order_id", "product", "price", "quantity"
    )


def stream_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streaming line changes to their orders and return the full output log."""
    shop = ShopReplay(spark, data_dir)
    log = BatchLog(shop.output)
    route_children(shop.job, shop.stream(LINE_FEED), log.append)
    shop.run()
    return flatten_routed_lines(log.read())


def stream_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and no-op line changes from the stream to avoid republishing unchanged documents."""
    shop = ShopReplay(spark, data_dir)
    log = BatchLog(shop.output)
    emit_effective_changes(shop.job, shop.stream(LINE_FEED), log.append)
    shop.run()
    return log.read().selectExpr(
        "seq", "key AS line_id", "op", "row.order_id", *LINE_FIELDS
    )


def stream_order_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source order table from its change stream, tolerating redelivered and out-of-order changes."""
    shop = ShopReplay(spark, data_dir)
    table = mirror(shop.job, shop.stream(ORDER_FEED), shop.output)
    shop.run()
    return table.read().selectExpr("key AS order_id", "seq", *ORDER_FIELDS)


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running document, line and unit counts per order status and return the latest published totals."""
    shop = ShopReplay(spark, data_dir)
    totals = BatchLog(shop.output)
    streams = shop.streams(["orderstatus"], ["quantity"])
    emit_category_totals(
        shop.job, *streams, totals, category="row.orderstatus", units="row.quantity"
    )
    shop.run()
    return totals.read_last().toDF(
        "orderstatus", "document_count", "line_count", "units"
    )


def stream_hourly_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upserts, deletes and tombstones per feed and hour to detect stalls and mass deletes."""
    shop = ShopReplay(spark, data_dir)
    rates = BatchLog(shop.output)
    emit_hourly_counts(
        shop.job, {feed.name: shop.stream(feed) for feed in FEEDS}, rates
    )
    shop.run()
    return rates.read_last().drop("last_seq")


def stream_waiting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track orders that arrived after their lines, or that have lines but have not arrived yet."""
    shop = ShopReplay(spark, data_dir)
    table = track_late_parents(shop.job, *shop.streams(), shop.output)
    shop.run()
    return table.read().selectExpr(
        "parent_key AS order_id",
        "first_child_seq AS first_line_seq",
        "parent_seq AS order_seq",
        "waiting_children AS waiting_lines",
        "waiting_since",
        "arrived_at",
    )


def _run_main_job(
    spark: SparkSession, data_dir: str, log: ResultLog | None = None, **options
) -> ResultLog:
    shop = ShopReplay(spark, data_dir)
    log = log or ResultLog(shop.output)
    maintain(shop.job, *shop.topics(), ORDER_DOCUMENT, log, **options)
    shop.run()
    return log
