"""Test that streaming results do not depend on the number of micro-batches used to replay the logs."""

import inspect

import pytest

from kinfold.plans import continuous
from kinfold.plans.shop import LINE_FEED, ShopTables
from kinfold.sources.batch_log import BatchLog
from kinfold.streaming.ingest import route_children
from kinfold.streaming.replay import BATCH_BYTES_SETTING, LogReplayer
from tests.catalogue import JOBS, running_ahead
from tests.rows import assert_same_rows

STREAMING_JOBS = [
    name for name, job in JOBS.items() if inspect.getmodule(job) is continuous
]


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    return new_session


def patch_replay_batch_count(monkeypatch, num_batches):
    original_cuts = LogReplayer._cuts
    monkeypatch.setattr(
        LogReplayer, "_cuts", lambda replayer, _: original_cuts(replayer, num_batches)
    )


@pytest.fixture(scope="module")
def in_three(request, session, odd_shop):
    with pytest.MonkeyPatch.context() as monkeypatch:
        patch_replay_batch_count(monkeypatch, 3)
        with running_ahead(request, session, odd_shop.data_dir) as futures:
            for future in futures.values():
                future.exception()
    return futures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_three_micro_batches_match_single_batch(session, odd_shop, in_three, name):
    expected = (
        getattr(odd_shop, name)()
        if hasattr(odd_shop, name)
        else JOBS[name](session, odd_shop.data_dir)
    )
    assert_same_rows(in_three[name].result().to_pylist(), expected)


@pytest.mark.parametrize("instalments", [2, 5])
def test_streaming_changelog_matches_batch_changelog(
    session, odd_shop, monkeypatch, instalments
):
    patch_replay_batch_count(monkeypatch, instalments)
    versions_df = continuous.stream_document_changelog(session, odd_shop.data_dir)
    assert_same_rows(versions_df, odd_shop.publish_document_changelog())


def test_large_log_replays_in_ordered_batches_and_prunes_intermediate_log(
    session, odd_shop
):
    session = session.newSession()
    session.conf.set(
        BATCH_BYTES_SETTING,
        ShopTables(session, odd_shop.data_dir).path("line_changes").size() // 6 + 1,
    )
    replay = continuous.ShopReplay(session, odd_shop.data_dir)
    output_log = BatchLog(replay.output)
    route_children(replay.job, replay.stream(LINE_FEED), output_log.append)
    replay.run()
    seq_ranges = (
        output_log.read(batches=[batch_id]).selectExpr("min(seq)", "max(seq)").first()
        for batch_id in output_log.batches()
    )
    bounds = [bound for seq_range in seq_ranges for bound in seq_range]
    assert len(bounds) == 2 * 6 and bounds == sorted(set(bounds))
    assert len(BatchLog(replay.job.folder / "logs" / "route-previous").batches()) <= 3
