"""Tests for the output and rerun behavior of the batch jobs."""

import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from kinfold.cli import main
from kinfold.jobs.ingest import compact_topic
from kinfold.jobs.merge import merge_into_store
from kinfold.operators.store import merge
from kinfold.plans.messages import quarantine_malformed
from kinfold.plans.shop import LINE, ShopTables
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.tables import replace_table
from kinfold.sources.topics import FolderTopic
from tests.rows import assert_same_rows


@pytest.fixture
def shop(spark, odd_shop):
    return ShopTables(spark, odd_shop.data_dir)


def topic_paths(data_dir):
    return [f"{data_dir}/order_topic.parquet", f"{data_dir}/line_topic.parquet"]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["maintain", "orders"],
        ["maintain", "a", "b", "c"],
        ["backfill", "a", "b"],
        ["run", "x", "a", "b"],
    ],
)
def test_invalid_arguments_print_usage_and_exit_nonzero(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0
    assert "usage: kinfold" in capsys.readouterr().err


def test_backfill_rerun_overwrites_documents_and_quarantine(
    spark, small_shop, odd_shop, tmp_path
):
    for dataset in (small_shop, odd_shop):
        main(["backfill", *topic_paths(dataset.data_dir), str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/documents"), odd_shop.backfill_order_documents()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("sent_at"),
        odd_shop.quarantine_malformed(),
    )


def test_failed_overwrite_preserves_existing_table(spark, folder):
    replace_table(spark.range(3), folder / "table")
    with pytest.raises(SparkRuntimeException):
        replace_table(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id"),
            folder / "table",
        )
    assert spark.read.parquet((folder / "table").path).count() == 3


def test_builtin_job_runs_from_cli(spark, odd_shop, tmp_path):
    main(["run", "documents.latest_lines", odd_shop.data_dir, f"{tmp_path}/lines"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/lines"), odd_shop.latest_lines())


def test_connector_options_are_passed_to_source_and_sink(spark, monkeypatch):
    topics = []
    monkeypatch.setattr(
        "kinfold.cli.maintain",
        lambda job, parents, _, __, sink, **kwargs: topics.extend([parents, sink]),
    )
    options = [
        "--broker-option",
        "kafka.security.protocol",
        "SSL",
        "--result-option",
        "kafka.acks",
        "all",
    ]
    main(
        [
            "maintain",
            "a",
            "b",
            "--brokers",
            "broker.invalid",
            "--once",
            *options,
            "--source-option",
            "minPartitions",
            "9",
        ]
    )
    broker_options = {
        "kafka.bootstrap.servers": "broker.invalid",
        "kafka.security.protocol": "SSL",
    }
    assert topics[1].write_options == broker_options | {
        "topic": "documents",
        "kafka.acks": "all",
    }
    assert (
        topics[0].read_options.items()
        >= (broker_options | {"minPartitions": "9"}).items()
    )


def test_strict_quarantine_raises_on_malformed_message(spark, odd_shop):
    with pytest.raises(Exception, match="malformed message at seq"):
        quarantine_malformed(spark, odd_shop.data_dir, strict=True)


def test_incremental_merge_matches_full_merge_and_is_idempotent(shop, odd_shop, folder):
    snapshots = BatchLog(folder)
    for end_seq in (100, 700, 10_000, 10_000):
        feeds = [changes_df.filter(f"seq < {end_seq}") for changes_df in shop.feeds()]
        merged_df = merge_into_store(shop.store(), *feeds, snapshots, child_key="id")
    assert snapshots.batches() == [0, 1, 2]
    assert_same_rows(merged_df, odd_shop.merge_into_document_store())


@pytest.mark.parametrize("most_hashes", [0, 10_000])
def test_unchanged_documents_bypass_merge_when_few_keys_change(
    shop, odd_shop, monkeypatch, capsys, most_hashes
):
    monkeypatch.setattr("kinfold.operators.store.MAX_BROADCAST_HASHES", most_hashes)
    merged_df = merge(shop.store(), *shop.feeds(), child_key="id", few_changes=True)
    merged_df.explain()
    assert ("LeftAnti, BuildRight" in capsys.readouterr().out) == bool(most_hashes)
    assert_same_rows(
        merged_df.filter("listed AND parent IS NOT NULL").drop("listed"),
        odd_shop.merge_into_document_store(),
    )


def test_topic_compaction_is_idempotent(shop, folder):
    compacted_df = compact_topic(
        shop.topic("line_topic"), LINE, folder / "once", folder / "rejects"
    )
    assert_same_rows(
        compact_topic(
            FolderTopic(folder / "once"), LINE, folder / "twice", folder / "none"
        ),
        compacted_df,
    )
