"""Tests for the flush timing and encoding of document versions."""

from kinfold.operators.changelog import Changelog, FlushPolicy
from kinfold.operators.changes import to_changes
from tests.rows import assert_same_rows


def test_unpublished_changes_advance_flush_clock_including_same_seq_versions(spark):
    def make_changes(rows, **kwargs):
        df = spark.createDataFrame(rows, "seq BIGINT, id BIGINT, second BIGINT")
        return to_changes(
            df,
            key="id",
            seq="seq",
            row=["id"],
            changed_at="timestamp_seconds(second)",
            **kwargs
        )

    parents_df = make_changes([(1, 1, 0), (4, 2, 5), (6, 2, None), (8, 2, 9)])
    child_rows = [
        (2, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
        (5, 4, None),
        (6, 5, 7),
        (7, 6, 0),
        (9, 7, 0),
    ]
    changelog = Changelog.of(parents_df, make_changes(child_rows, parent_key="1L"))
    flushed_df = changelog.last_per_flush(changelog.steps(), FlushPolicy())
    assert_same_rows(
        flushed_df.select("seq", "versions"), [(3, 2), (5, 2), (7, 2), (9, 1)]
    )
