"""Property-based tests for the document operators on arbitrary change histories and non-shop schemas."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.operators.changelog import Changelog
from kinfold.operators.changes import to_changes
from kinfold.operators.documents import build_documents, live
from kinfold.sources.tables import write_table
from tests.model.replay import Change, ReplayResult
from tests.rows import assert_same_rows

EVENT_STRATEGY = st.tuples(
    st.integers(0, 2),
    st.sampled_from(["UPSERT"] * 3 + ["DELETE", "TOMBSTONE"]),
    st.integers(0, 2),
)
LOG_STRATEGY = st.dictionaries(st.integers(-40, 40), EVENT_STRATEGY, min_size=20)


def make_changes_and_df(spark, log, rng):
    """Return a log as reference model changes and as a shuffled DataFrame with every row duplicated."""
    rows = [(seq, *event) for seq, event in log.items()]
    changes = [
        Change(seq, key, op, *(((seq,), parent) if op == "UPSERT" else ()))
        for seq, key, op, parent in rows
    ]
    df = spark.createDataFrame(
        rng.sample(rows * 2, 2 * len(rows)), "n INT, id INT, kind STRING, parent INT"
    )
    return changes, to_changes(
        df, key="id", seq="n", op="kind", row=["n"], parent_key="parent"
    )


@pytest.mark.parametrize("compat", [False, True])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    parent_log=LOG_STRATEGY,
    child_log=LOG_STRATEGY,
    shuffle=st.randoms(use_true_random=True),
)
def test_documents_and_changelog_match_sequential_replay(
    spark, compat, parent_log, child_log, shuffle
):
    model_changes, change_dfs = zip(
        *(make_changes_and_df(spark, log, shuffle) for log in (parent_log, child_log))
    )
    replay = ReplayResult(*model_changes, compat=compat)
    changelog = Changelog.of(*change_dfs, compat=compat)
    documents_df = live(build_documents(*change_dfs, compat=compat))
    assert_same_rows(
        documents_df.select("key", "parent", "children"), replay.documents()
    )
    assert_same_rows(
        changelog.with_children(changelog.versions()).select(
            "key", "seq", "parent", "children"
        ),
        [
            (version.key, version.cause.seq, version.parent, version.children)
            for version in replay.versions
        ],
    )
