"""Tests for parameter handling, empty input and exact serialization in the built-in jobs."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from kinfold.operators.decode import decode_mixed, select_valid_changes
from kinfold.operators.frames import extend
from kinfold.plans import (
    capacity,
    documents,
    history,
    messages,
    publishing,
    shop,
    store,
)
from tests.model.results import ORDER_VALUE_COLUMNS
from tests.model.wire import EPOCH
from tests.odd_shop import write_tables
from tests.rows import assert_same_rows, collect_rows

MILLISECOND = timedelta(milliseconds=1)


@pytest.mark.parametrize(
    ("job", "parameters"),
    [
        (documents.paged_documents, {"page_size": 1}),
        (documents.paged_documents, {"page_size": 4}),
        (
            documents.documents_as_of,
            {"moment": datetime(2024, 2, 26, 9, tzinfo=timezone(timedelta(hours=3)))},
        ),
        (capacity.costliest_documents, {"top": 5}),
        (publishing.publish_document_delta, {"since": 1180}),
    ],
)
def test_job_respects_parameters(spark, odd_shop, tiny_slices, job, parameters):
    expected = list(getattr(odd_shop, job.__name__)(**parameters))
    assert expected
    assert_same_rows(job(spark, odd_shop.data_dir, **parameters), expected)


@pytest.mark.parametrize(
    "job",
    [
        documents.nested_documents,
        publishing.publish_document_delta,
        store.merge_into_document_store,
        history.linked_order_groups,
        capacity.approx_hot_keys,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).count() == 0


def test_publish_metrics_are_zero_when_nothing_is_published(spark, tmp_path):
    assert_same_rows(
        publishing.tap_published_documents(spark, write_tables(tmp_path, {})),
        [(0, 0, 0, 0)],
    )


def test_encoded_changes_match_canonical_json(spark, odd_shop):
    def to_json(fields):
        text = json.dumps(
            fields, separators=(",", ":"), ensure_ascii=False, default=_millis
        )
        return text.replace("\\u001f", "\\u001F")

    expected = []
    for change in odd_shop.orders:
        value = to_json(
            {"_class": "shop.Order", "eventType": change.op} | (change.row or {})
        )
        key = to_json({"_class": "shop.Id", "id": change.key})
        expected.append((change.seq, key, None if change.op == "TOMBSTONE" else value))
    assert_same_rows(messages.encode_order_changes(spark, odd_shop.data_dir), expected)


def test_encode_decode_round_trips_at_millisecond_precision(spark, odd_shop):
    def truncate_to_millis(row):
        number, date, status = (row[name] for name in ORDER_VALUE_COLUMNS)
        return row["id"], number, date and EPOCH + _millis(date) * MILLISECOND, status

    encoded_df = extend(
        messages.encode_order_changes(spark, odd_shop.data_dir), sent_at="NULL"
    )
    decoded_df = select_valid_changes(decode_mixed(encoded_df, shop.ORDER)).drop(
        "changed_at"
    )
    assert_same_rows(
        decoded_df,
        [
            (c.seq, c.key, c.op, c.row and truncate_to_millis(c.row))
            for c in odd_shop.orders
        ],
    )


def test_published_documents_match_stored_documents(spark, odd_shop):
    def to_wire_format(row):
        return row and {"eventType": "UPSERT"} | json.loads(
            json.dumps(row, default=_millis), parse_constant=str
        )

    published = collect_rows(store.publish_stored_documents(spark, odd_shop.data_dir))
    stored = {
        document["order_id"]: document
        for document in odd_shop.table("stored_documents")
    }
    assert sorted(record["order_id"] for record in published) == sorted(stored)
    for record in published:
        key, parent, children = stored[record["order_id"]].values()
        assert record["msg_key"] == '{"_class":"shop.Id","id":%d}' % key
        assert record["deleted"] == (parent is None) == (record["msg_value"] is None)
        if parent:
            expected = {
                "parent": to_wire_format(parent),
                "children": [to_wire_format(child) for child in children or []],
            }
            assert json.loads(record["msg_value"]) == expected


def _millis(moment):
    return (moment - EPOCH) // MILLISECOND
