"""Tests for streaming jobs across micro-batches, restarts, redelivery and failures."""

import json
import os
import random
import threading
import time
from datetime import timedelta

import pytest
from kinfold.operators.changelog import FlushPolicy
from kinfold.plans import continuous
from kinfold.plans.shop import (
    FEEDS,
    LINE_FEED,
    ORDER_FEED,
    flatten_routed_lines,
)
from kinfold.sources.batch_log import BatchLog
from kinfold.streaming import ingest, monitors
from kinfold.streaming.job import StreamJob
from kinfold.streaming.microbatch import MicroBatch
from tests.delivery import IncrementalShop
from tests.model.replay import group_by_key, get_latest_by_key
from tests.model.results import ExpectedResults
from tests.odd_shop import START_TIME, write_tables
from tests.rows import assert_same_rows, collect_rows

FEED_NAMES = ("order_changes", "line_changes")
STATE_PARTITIONS = 2


@pytest.fixture
def inbox(spark, tmp_path):
    return IncrementalShop(spark, tmp_path / "inbox")


@pytest.fixture
def restarts(inbox, odd_shop, folder):
    """Return a generator function that simulates a job restart for each chunk of the named tables.

    All yielded jobs share a checkpoint directory. Each job runs after the caller has configured it.
    """

    def generate_jobs(*table_names):
        for step in inbox.in_pieces(odd_shop, *table_names):
            job = StreamJob(folder / "progress", STATE_PARTITIONS)
            yield job
            job.run_available(complete=step == 2)

    return generate_jobs


@pytest.fixture
def handled(monkeypatch):
    """Record the per-part spans of each micro-batch in processing order, skipping batches with no spans."""
    recorded_spans = []
    original_process = MicroBatch.process

    def process_and_record(batch, handle):
        original_process(batch, handle)
        recorded_spans.extend([batch.spans] if batch.spans else [])

    monkeypatch.setattr(MicroBatch, "process", process_and_record)
    return recorded_spans


def test_routes_child_changes(inbox, odd_shop, folder, restarts):
    log = BatchLog(folder / "routed")
    for job in restarts("line_changes"):
        ingest.route_children(job, inbox.stream(LINE_FEED), log.append)
    assert_same_rows(flatten_routed_lines(log.read()), odd_shop.route_line_changes())


def test_drops_noop_changes(inbox, odd_shop, folder, restarts):
    log = BatchLog(folder / "effective")
    for job in restarts("line_changes"):
        ingest.emit_effective_changes(job, inbox.stream(LINE_FEED), log.append)
    assert_same_rows(
        log.read().select("seq"),
        [row[:1] for row in odd_shop.stream_distinct_changes()],
    )


def test_totals_are_published_after_every_batch(inbox, odd_shop, folder, restarts):
    log = BatchLog(folder / "totals")
    for job in restarts(*FEED_NAMES):
        monitors.emit_category_totals(
            job, *inbox.streams(), log, category="row.orderstatus", units="row.quantity"
        )
    assert len(log.batches()) == 3
    assert_same_rows(log.read_last(), odd_shop.stream_status_totals())


def test_emits_hourly_change_counts(inbox, odd_shop, folder, restarts):
    log = BatchLog(folder / "rates")
    for job in restarts(*FEED_NAMES):
        monitors.emit_hourly_counts(
            job, {feed.name: inbox.stream(feed) for feed in FEEDS}, log
        )
    assert_same_rows(
        log.read_last().drop("last_seq"), odd_shop.stream_hourly_change_rates()
    )


def test_tracks_late_arriving_parents(inbox, odd_shop, folder, restarts):
    for job in restarts(*FEED_NAMES):
        table = monitors.track_late_parents(job, *inbox.streams(), folder / "waiting")
    columns = [
        "parent_key",
        "first_child_seq",
        "parent_seq",
        "waiting_children",
        "waiting_since",
        "arrived_at",
    ]
    assert_same_rows(table.read().select(columns), odd_shop.stream_waiting_lines())


def test_ingests_file_with_month_old_modification_time(inbox, folder, tmp_path):
    for seq, age in [(1, timedelta(0)), (2, timedelta(days=30))]:
        inbox.deliver("order_changes", [_order(seq, seq, 0)])
        os.utime(
            max(tmp_path.glob("inbox/*/part-*")),
            2 * (time.time() - age.total_seconds(),),
        )
        job = StreamJob(folder / "progress", STATE_PARTITIONS)
        mirror_table = ingest.mirror(job, inbox.stream(ORDER_FEED), folder / "mirror")
        job.run_available()
    assert_same_rows(mirror_table.read().select("key"), [(1,), (2,)])


def test_stream_after_backfill_reads_only_changes_after_cutoff(
    spark, odd_shop, handled
):
    assert_same_rows(
        continuous.backfill_then_stream(spark, odd_shop.data_dir, cut=700),
        odd_shop.nested_documents(),
    )
    assert (
        min(
            spans[part].first
            for spans in handled
            for part in spans.keys() & {"parents", "children"}
        )
        > 700
    )


def test_state_expiry_retains_live_keys_and_evicts_old_tombstones(spark, small_shop):
    state = collect_rows(
        continuous.stream_expire_idle_state(
            spark, small_shop.data_dir, idle=timedelta(days=7)
        )
    )
    for kind, changes in {"order": small_shop.orders, "line": small_shop.lines}.items():
        retained = {row["id"]: row for row in state if row["kind"] == kind}
        latest_by_key, now = get_latest_by_key(changes), max(
            change.time for change in changes if change.time
        )
        assert {key for key, change in latest_by_key.items() if change.row} <= set(
            retained
        )
        assert all(
            row["idle_since"] > now - timedelta(days=8)
            for row in retained.values()
            if row["deleted"]
        )
        evicted = [
            change for key, change in latest_by_key.items() if key not in retained
        ]
        assert evicted and all(
            change.time < now - timedelta(days=6) for change in evicted if change.time
        )


def test_flushed_records_match_history_and_count_all_versions(
    spark, odd_shop, tiny_slices
):
    emitted = collect_rows(continuous.stream_timed_changelog(spark, odd_shop.data_dir))
    assert (
        len(emitted)
        < len(odd_shop.topics.versions)
        == sum(record["versions"] for record in emitted)
    )
    histories = group_by_key(odd_shop.topics.versions)
    version_counts = {}
    for record in sorted(
        emitted, key=lambda record: (record["seq"], record["source"] == "line")
    ):
        key, source, seq, count, parent, children = record.values()
        version_counts[key] = version_counts.get(key, 0) + count
        version = histories[key][version_counts[key] - 1]
        assert (source, seq, parent, children) == (
            version.source,
            version.cause.seq,
            version.parent,
            version.children,
        )


def test_buffer_flushes_on_size_and_time_limits(spark, tmp_path):
    def make_message(seq, offset_ms, row):
        sent_at = START_TIME + timedelta(milliseconds=offset_ms)
        return {
            "seq": seq,
            "sent_at": sent_at,
            "msg_key": '{"id":1}',
            "msg_value": json.dumps(row),
        }

    large, small = (
        {"order_id": 1, "product": "x" * size}
        for size in (FlushPolicy().max_bytes // 3, 1)
    )
    lines = [make_message(seq, seq, large) for seq in range(1, 8)] + [
        make_message(seq, 1000 + seq, small) for seq in (8, 9)
    ]
    data_dir = write_tables(
        tmp_path, {"order_topic": [make_message(0, 0, {"id": 1})], "line_topic": lines}
    )
    assert len(ExpectedResults(data_dir).topics.versions) == 9
    emitted_df = continuous.stream_timed_changelog(spark, data_dir)
    assert_same_rows(
        emitted_df.select("seq", "versions"), [(3, 3), (6, 3), (7, 1), (9, 2)]
    )


def _order(seq, order_id, day, op="UPSERT"):
    return {
        "seq": seq,
        "changed_at": START_TIME + timedelta(days=day),
        "order_id": order_id,
        "op": op,
    }


def _make_line_change(seq, line_id, order_id, day, op="UPSERT"):
    return _order(seq, order_id, day, op) | {"line_id": line_id}
