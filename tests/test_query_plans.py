"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from kinfold.plans import (
    documents,
    history,
    messages,
    publishing,
    quality,
    store,
    warehouse,
)


@pytest.fixture
def plan_of(spark, small_shop, capsys):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain(job):
        job(spark, small_shop.data_dir).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        messages.decode_line_topic,
        documents.nested_documents,
        documents.paged_documents,
        publishing.coalesced_changelog,
        history.lines_with_order_state,
        quality.schema_drift,
        store.audit_stored_documents,
        warehouse.three_level_documents,
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_cross_join_or_single_partition(
    plan_of, job
):
    assert not re.findall(
        "Python|Pandas|Arrow|Broadcast|Cartesian|SinglePartition", plan_of(job)
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (documents.latest_lines, 1),
        (documents.route_line_changes, 1),
        (history.line_membership_history, 1),
        (documents.line_collections, 2),
        (documents.nested_documents, 3),
    ],
)
def test_operations_on_same_key_share_one_shuffle(plan_of, job, most):
    assert 0 < count_shuffles(plan_of(job)) <= most


def test_filter_on_decoded_messages_does_not_reparse_json(plan_of):
    assert plan_of(messages.read_order_table).count("parseJson") == 2


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert not re.search(
        "ReadSchema:.*(product|ordernumber)", plan_of(documents.order_totals)
    )
    assert not re.search(
        "ReadSchema:.*product", plan_of(history.line_membership_history)
    )
    assert re.search(
        r"PushedFilters:.*LessThan\(changed_at", plan_of(documents.documents_as_of)
    )
