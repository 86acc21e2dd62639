"""Test that the streaming jobs avoid redundant computation within a micro-batch."""

import pytest

from kinfold.operators.skew import Timeline
from kinfold.plans import continuous
from kinfold.plans.shop import ShopTables
from kinfold.streaming.microbatch import MicroBatch
from tests.rows import assert_same_rows, collect_rows


@pytest.fixture
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    return new_session


def test_compat_mode_scans_each_child_timeline_once(session, odd_shop, monkeypatch):
    scanned_keys = []
    original_before = Timeline.before

    def spy_before(timeline, df, **columns):
        scanned_keys.append(timeline.keys)
        return original_before(timeline, df, **columns)

    monkeypatch.setattr(Timeline, "before", spy_before)
    documents_df = continuous.maintain_order_documents_compat(
        session, odd_shop.data_dir
    )
    assert_same_rows(documents_df, odd_shop.maintain_order_documents_compat())
    assert scanned_keys == [("key",), ("key", "parent_key")]


def test_versions_are_not_sized_or_cached_when_all_are_published(
    session, odd_shop, monkeypatch
):
    cached_columns = set()
    original_cache = MicroBatch.cache

    def spy_cache(batch, df):
        cached_columns.update(df.columns)
        return original_cache(batch, df)

    monkeypatch.setattr(MicroBatch, "cache", spy_cache)
    versions_df = continuous.stream_document_changelog(session, odd_shop.data_dir)
    assert_same_rows(versions_df, odd_shop.publish_document_changelog())
    assert not cached_columns & {"cause_bytes", "from_child"}


def test_micro_batch_caches_messages_once_without_raw_upsert_values(
    session, odd_shop, monkeypatch
):
    cached_results = []
    original_cache = MicroBatch.cache

    def spy_cache(batch, df):
        cached_results.append(collect_rows(original_cache(batch, df)))
        return df

    monkeypatch.setattr(MicroBatch, "cache", spy_cache)
    assert_same_rows(
        continuous.stream_land_lines(session, odd_shop.data_dir),
        odd_shop.stream_land_lines(),
    )
    assert [len(rows) for rows in cached_results] == [
        ShopTables(session, odd_shop.data_dir).topic("line_topic").read().count()
    ]
    assert {
        row["changes"]["msg_value"]
        for row in cached_results[0]
        if row["changes"]["op"] == "UPSERT"
    } == {None}
