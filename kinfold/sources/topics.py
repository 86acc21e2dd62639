"""Topics of keyed JSON messages, backed by Parquet files or Kafka."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import literal
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import Folder
from kinfold.sources.tables import read_table, spread, stream_table

MESSAGE_SCHEMA = "seq BIGINT, sent_at TIMESTAMP_LTZ, msg_key STRING, msg_value STRING"
RECORD_SCHEMA = "msg_offset BIGINT, msg_partition INT, appended_at TIMESTAMP_LTZ, msg_key BINARY, msg_value BINARY"

BatchWriter = Callable[[DataFrame, int], None]


class Topic(Protocol):
    """A message log that can be read from the earliest message."""

    name: str

    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...


class TopicSink(Protocol):
    """A log to which records (`seq`, `msg_key`, `msg_value`) are published."""

    def writer(self, job_id: str) -> BatchWriter:
        """Return a function that publishes batches for the given job."""


def require_distinct_names(parent_topic: Topic, child_topic: Topic) -> None:
    """Raise if the topics share a name, since jobs store progress and quarantined records by topic name."""
    if parent_topic.name == child_topic.name:
        raise ValueError(
            f"the parent and the child topic need different names, not both {parent_topic.name}"
        )


class FolderTopic:
    """A topic stored as a Parquet file or an append-only folder. `options` are passed to Spark's file stream source."""

    def __init__(self, folder: Folder, **options):
        self.name = folder.name.removesuffix(".parquet")
        self._folder, self._options = folder, options

    def read(self) -> DataFrame:
        # Compressed JSON is small on disk but slow to parse, so size-based splits tend to give too few partitions.
        return spread(read_table(self._folder, MESSAGE_SCHEMA), "seq")

    def stream(self) -> DataFrame:
        return stream_table(self._folder, MESSAGE_SCHEMA, **self._options)


def record_position_sql(timestamp_col: str, partition_col: str, offset_col: str) -> str:
    """Build a SQL expression for a `seq` that orders broker records by append time, partition and offset.

    Offsets are not comparable across partitions, and different serializations of one key land in different partitions.
    The result has 14 digits for the epoch milliseconds, 5 for the partition and 19 for the offset.
    """
    return f"CAST(unix_millis({timestamp_col}) * {10**24}BD + {partition_col} * {10**19}BD + {offset_col} AS DECIMAL(38, 0))"


class RecordArchive:
    """A partitioned topic that a consumer has archived as Parquet with `RECORD_SCHEMA`."""

    def __init__(self, folder: Folder, **options):
        self.name = folder.name.removesuffix(".parquet")
        self._folder, self._options = folder, options

    def read(self) -> DataFrame:
        return self._messages(
            spread(read_table(self._folder, RECORD_SCHEMA), "msg_offset")
        )

    def stream(self) -> DataFrame:
        return self._messages(
            stream_table(self._folder, RECORD_SCHEMA, **self._options)
        )

    def _messages(self, records_df: DataFrame) -> DataFrame:
        return records_df.selectExpr(
            f"{record_position_sql('appended_at', 'msg_partition', 'msg_offset')} AS seq",
            "appended_at AS sent_at",
            "CAST(msg_key AS STRING) AS msg_key",
            "CAST(msg_value AS STRING) AS msg_value",
        )


class ResultLog:
    """An append-only folder of published records, partitioned by run and batch.

    A resumed job keeps its job ID and appends to its existing run; a job that starts from scratch creates a new run.
    """

    OWNER = "_owner.json"

    def __init__(self, folder: Folder):
        self.folder = folder

    def writer(self, job_id: str) -> BatchWriter:
        run_ids = self.folder.numbered("run")
        for run_id in reversed(run_ids):
            if self._run_folder(run_id).read_note(self.OWNER) == {"identity": job_id}:
                return BatchLog(self._run_folder(run_id)).append
        new_run_folder = self._run_folder(max(run_ids, default=0) + 1)
        new_run_folder.write_note(self.OWNER, {"identity": job_id})
        return BatchLog(new_run_folder).append

    def read(self) -> DataFrame:
        """Read all records with their `run` and `batch` columns. Publish order is (`run`, `batch`, `seq`)."""
        return self.folder.spark.read.parquet(self.folder.path)

    def _run_folder(self, run_id: int) -> Folder:
        return self.folder / f"run={run_id}"


class BrokerTopic:
    """A partitioned topic accessed through Spark's `kafka` data source. The connector must be on the classpath.

    `seq` is computed by `record_position_sql`, so the topic should use `LogAppendTime` timestamps. Producers that have
    a global sequence number can instead send it, as a decimal string, in the header named by `seq_header`.
    """

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        seq_header: str | None = None,
        **options,
    ):
        self.name = name
        self._spark, self._seq_header = spark, seq_header
        kafka_options = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **kafka_options,
        }
        self.write_options = {"topic": name, **kafka_options}

    def read(self) -> DataFrame:
        return self.messages(
            self._spark.read.format(self.FORMAT).options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        return self.messages(
            self._spark.readStream.format(self.FORMAT)
            .options(**self.read_options)
            .load()
        )

    def writer(self, job_id: str) -> BatchWriter:
        """Return an at-least-once writer. Duplicates are harmless to consumers that keep the latest record per key."""

        def write_batch(df: DataFrame, batch_id: int) -> None:
            self.records(df).write.format(self.FORMAT).options(
                **self.write_options
            ).save()

        return write_batch

    def messages(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message columns."""
        seq_expr = record_position_sql("timestamp", "`partition`", "`offset`")
        if self._seq_header:
            header_expr = f"try_element_at(filter(headers, header -> header.key = {literal(self._seq_header)}), -1).value"
            error_message = literal(
                f"a message of {self.name} lacks the header {self._seq_header}"
            )
            seq_expr = f"coalesce(CAST(CAST({header_expr} AS STRING) AS BIGINT), raise_error({error_message}))"
        return records_df.selectExpr(
            f"{seq_expr} AS seq",
            "timestamp AS sent_at",
            "CAST(key AS STRING) AS msg_key",
            "CAST(value AS STRING) AS msg_value",
        )

    def records(self, df: DataFrame) -> DataFrame:
        """Convert output records to the Kafka sink schema. Multiple versions of a key are sent in order."""
        if "from_child" in df.columns:
            df = df.repartition("msg_key").sortWithinPartitions("seq", "from_child")
        return df.selectExpr(
            "CAST(msg_key AS BINARY) AS key", "CAST(msg_value AS BINARY) AS value"
        )
