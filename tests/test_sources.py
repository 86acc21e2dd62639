"""Tests for logs, tables, topics and scratch storage."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from kinfold.functions.json_text import serialize_value, deserialize_value
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.storage import (
    allocate_folder,
    allocate_scratch_folder,
    scratch_scope,
)
from kinfold.sources.tables import map_concurrently, materialize
from kinfold.sources.topics import BrokerTopic, ResultLog
from kinfold.streaming.handover import IntermediateLog
from tests.odd_shop import START_TIME
from tests.rows import assert_same_rows


def test_batch_log_append_is_idempotent_and_atomic(spark, folder):
    log = BatchLog(folder)
    log.append(spark.range(3), 0, {"position": 3})
    log.append(spark.range(9), 0, {"position": 9})
    with pytest.raises(SparkRuntimeException):
        log.append(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id"), 1
        )
    assert (log.batches(), log.note(0)) == ([0], {"position": 3})
    log.append(spark.range(3, 4), 1)
    assert_same_rows(log.read(), spark.range(4))


def test_intermediate_log_deletes_only_consumed_batches_it_wrote(spark, folder):
    BatchLog(folder).append(spark.range(1), 0)
    log = IntermediateLog(folder)
    retained_batches = []
    for batch_id in range(6):
        log.append(spark.range(1), batch_id)
        log.reader_reached(batch_id)
        retained_batches.append(log.batches())
    assert retained_batches[3:] == [[0, 1, 2, 3], [0, 2, 3, 4], [0, 3, 4, 5]]


def test_keyed_table_preserves_deletes_across_compaction(spark, folder):
    table = KeyedTable(folder, ["key"], order="seq", live="value IS NOT NULL", fan_in=2)
    batches = [
        [(1, 5, "a"), (2, 5, "b"), (3, 5, "c")],
        [(1, 9, None), (2, 6, "d")],
        [(1, 7, "late"), (3, 8, "e")],
    ]
    for batch_id in (0, 1, 1, 2, 0):
        table.merge(
            spark.createDataFrame(batches[batch_id], "key INT, seq INT, value STRING"),
            batch_id,
        )
    assert_same_rows(table.read(), [(2, 6, "d"), (3, 8, "e")])
    assert not any("batch=000000000000" in path for path in table.read().inputFiles())


def test_keyed_table_bounds_folder_count_and_deletes_only_folders_it_wrote(
    spark, folder, tmp_path
):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )

    KeyedTable(folder, ["key"]).merge(make_batch(0), 0)
    table = KeyedTable(folder, ["key"], fan_in=3, keep_for=timedelta(0))
    for batch_id in range(1, 14):
        table.merge(make_batch(batch_id), batch_id)
    assert_same_rows(table.read(), [(key, min(key, 13)) for key in range(15)])
    segments = sorted(
        (path.parent.name, int(path.name.partition("=")[2]))
        for path in tmp_path.glob("level=*/batch=*")
    )
    assert segments == [
        ("level=0", 0),
        ("level=0", 12),
        ("level=0", 13),
        ("level=1", 11),
        ("level=2", 8),
    ]


def test_result_log_resumes_run_for_known_writer_id(spark, folder):
    log = ResultLog(folder)
    for writer_id, batch_id in [
        ("first", 0),
        ("second", 0),
        ("second", 0),
        ("second", 1),
    ]:
        log.writer(writer_id)(spark.range(1), batch_id)
    assert_same_rows(log.read().select("run", "batch"), [(1, 0), (2, 0), (2, 1)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


def test_allocate_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_folder(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_value_serialization_round_trips(spark):
    df = spark.sql(
        r"""SELECT struct(9007199254740993L AS big, double('NaN') AS nan, double('-inf') AS low, 1.10BD AS money,
            CAST(NULL AS INT) AS missing, '"\\ é\n' AS text, X'00FF' AS bytes, array(1, NULL) AS list,
            TIMESTAMP '0001-01-02 03:04:05.678901Z' AS instant, TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS local,
            DATE '1582-10-10' AS day, map('a', 1) AS lookup) AS value"""
    )
    restored_df = df.selectExpr(
        deserialize_value(serialize_value("value"), df.schema["value"].dataType)
    )
    assert_same_rows(restored_df, df)


def test_broker_messages_are_ordered_by_append_time_or_header(spark):
    later = START_TIME + timedelta(milliseconds=1)
    records_df = spark.createDataFrame(
        [
            (b"k", None, 1, 2**62, START_TIME, [("position", b"30")]),
            (None, "é".encode(), 0, 7, later, [("position", b"20")]),
        ],
        """key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP,
            headers ARRAY<STRUCT<key: STRING, value: BINARY>>""",
    )
    topic = BrokerTopic(
        spark, "broker.invalid:9092", "lines", maxOffsetsPerTrigger="500"
    )
    assert topic.messages(records_df).sort("seq").select(
        "msg_key", "msg_value"
    ).collect() == [("k", None), (None, "é")]
    assert (
        topic.read_options.items()
        >= {"subscribe": "lines", "startingOffsets": "earliest"}.items()
    )
    assert topic.read_options["maxOffsetsPerTrigger"] == "500"
    assert_same_rows(
        BrokerTopic(spark, "", "lines", "position").messages(records_df).select("seq"),
        [(30,), (20,)],
    )
    with pytest.raises(SparkRuntimeException, match="lacks the header"):
        BrokerTopic(spark, "", "lines", "other").messages(records_df).collect()


def test_versions_of_same_key_are_produced_in_order(spark):
    published_df = spark.createDataFrame(
        [("k", None, 2, False), ("k", "second", 1, True), ("k", "first", 1, False)],
        "msg_key STRING, msg_value STRING, seq BIGINT, from_child BOOLEAN",
    )
    records = BrokerTopic(spark, "", "documents").records(published_df).collect()
    assert [tuple(record) for record in records] == [
        (b"k", b"first"),
        (b"k", b"second"),
        (b"k", None),
    ]


def test_scratch_scope_deletes_only_its_own_scratch_folders(spark):
    preexisting = allocate_scratch_folder(spark).create()
    with scratch_scope():
        outer = allocate_scratch_folder(spark).create()
        result = allocate_folder(spark, "result").create()
        with pytest.raises(ValueError), scratch_scope():
            inner = allocate_scratch_folder(spark).create()
            raise ValueError
        assert outer.exists() and not inner.exists()
    assert preexisting.exists() and result.exists() and not outer.exists()


def test_scratch_scope_deletes_folders_created_by_concurrent_actions(spark):
    with scratch_scope():
        scratch_folders = map_concurrently(
            lambda df: allocate_scratch_folder(df.sparkSession).create(),
            2 * [spark.range(1)],
        )
        assert all(folder.exists() for folder in scratch_folders)
    assert not any(folder.exists() for folder in scratch_folders)
