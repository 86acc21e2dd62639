import random

import numpy as np
import pyarrow as pa
import pytest

from kinfold.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from kinfold.llm.vantage import VantagePointTree, build_block_masks, find_hamming_pairs
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.rows import assert_same_rows


def generate_clustered_fingerprints(count):
    """Generate random fingerprints, near-duplicate chains, and a dense cluster that varies in only a few bit positions."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 3)]
    fingerprints += [
        fingerprints[0] ^ (rng.getrandbits(64) & 0x9249249249)
        for _ in range(count // 3)
    ]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.fixture(scope="module")
def rows():
    """Return edge cases, exact duplicates, and a chain of single-word edits whose first and last texts are dissimilar."""
    words = generate_text("drift", 300).split()
    edit_chain = []
    for i in range(60):
        words[5 * i] = "Changed"
        edit_chain.append((500 - i, " ".join(words)))
    duplicate_rows = [
        (
            100 + i,
            generate_text("copy", 50).upper() if i % 2 else generate_text("copy", 50),
        )
        for i in range(80)
    ]
    short_rows = [
        (1, "one"),
        (2, "ONE "),
        (3, "one two three"),
        (4, "one two three four"),
        (5, "É"),
        (6, "é"),
    ]
    return [
        *short_rows,
        *edit_chain,
        *duplicate_rows,
        *make_edge_case_rows(),
        (None, generate_text("copy", 50)),
    ]


@pytest.fixture(scope="module")
def groups(rows):
    """Map each row index to its fingerprint and the index of its group's canonical row."""
    sorted_indices = sorted(
        range(len(rows)),
        key=lambda row_idx: (rows[row_idx][0] is None, rows[row_idx][0]),
    )
    fingerprints = {
        rank: brute_force.fingerprint(rows[row_idx][1])
        for rank, row_idx in enumerate(sorted_indices)
    }
    return {
        sorted_indices[rank]: (fingerprints[rank], sorted_indices[min_rank])
        for rank, min_rank in brute_force.find_connected_components(
            fingerprints
        ).items()
    }


@pytest.mark.parametrize("radius", [1, 4, 7])
def test_sharded_search_returns_each_pair_exactly_once(spark, radius):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    fingerprints = generate_clustered_fingerprints(1_500)
    signed_fingerprints = fingerprints.view(np.int64)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    left_idx, right_idx = np.nonzero(
        (distances <= radius) & (signed_fingerprints[:, None] < signed_fingerprints)
    )
    pairs_df = find_hamming_pairs(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        radius,
        shard_rows=100,
    )
    assert_same_rows(
        pairs_df,
        zip(
            signed_fingerprints[left_idx].tolist(),
            signed_fingerprints[right_idx].tolist(),
            distances[left_idx, right_idx].tolist(),
        ),
    )


def test_query_visits_few_leaves_in_deep_tree():
    points = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64)
    )
    block_mask = build_block_masks(4)[0]
    queries_per_leaf = [
        queries
        for _, queries, _ in VantagePointTree(
            points, block_mask, 4, leaf_rows=16
        ).descend(points)
    ]
    _, visit_counts = np.unique(np.concatenate(queries_per_leaf), return_counts=True)
    assert (
        len(queries_per_leaf) > 1_000
        and visit_counts.max() <= 1 + int(block_mask).bit_count()
    )


def test_groups_match_brute_force_pairwise_comparison(
    spark, rows, groups, tiny_slices, monkeypatch
):
    monkeypatch.setattr("kinfold.llm.simhash.EDGES_HELD", 8)
    actual = find_near_duplicate_groups(documents(spark, rows), shard_rows=16).collect()
    expected = [
        (rows[row_idx][0], fingerprint, rows[canonical_idx][0])
        for row_idx, (fingerprint, canonical_idx) in groups.items()
    ]
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ],
        expected,
    )
    assert any(
        (fingerprint ^ groups[canonical_idx][0]).bit_count() > 4
        for fingerprint, canonical_idx in groups.values()
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, rows, groups):
    canonical_rows = [
        rows[row_idx]
        for row_idx in {canonical_idx for _, canonical_idx in groups.values()}
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), documents(spark, canonical_rows)
    )


def test_duplicate_row_does_not_trigger_shuffle_of_other_texts(spark):
    distinct_rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(20)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, distinct_rows + 3 * distinct_rows[:1])
    )
    unshuffled_plan, shuffled_plan = get_executed_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti" in unshuffled_plan
        and "LeftSemi" in shuffled_plan
        and "LeftAnti" not in shuffled_plan
    )
    assert_same_rows(deduplicated_df, documents(spark, distinct_rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
