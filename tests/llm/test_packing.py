import random
from collections import Counter, defaultdict

import pytest

from kinfold.llm.packing import pack_best_fit, pack_sequences, estimate_training_costs

LINEAR = {4: 5, 8: 9, 16: 17}


def make_token_counts_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", None) for row in rows],
        "doc_id BIGINT, n_tokens INT, shard STRING, id INT",
    )


def test_assigns_chunks_to_best_fit_bin_and_shrinks_last_bin():
    bins, capacities, offsets = pack_best_fit([13, 10, 9, 6, 3, 3], LINEAR)
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 1, 2, 1, 0, 2],
        [0, 0, 0, 10, 13, 9],
    )
    assert capacities.tolist() == 3 * [16]
    assert pack_best_fit([15, 3], LINEAR)[1].tolist() == [16, 4]
    assert pack_best_fit([11, 11, 6, 5, 5], LINEAR)[1].tolist() == [16, 16, 8]


def test_costs_determine_new_bin_capacity():
    assert pack_best_fit(8 * [4], LINEAR)[1].tolist() == [16, 16]
    assert pack_best_fit(8 * [4], {4: 5, 8: 9, 16: 30})[1].tolist() == [8, 8, 8, 8]


def test_packs_every_token_exactly_once(spark, tiny_slices):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(6, 1.2))) for doc_id in range(3_000)]
    rows += [
        (-1, None),
        (-2, 0),
        (-3, -5),
        (-4, 8_192),
        (-5, 8_193),
        (-6, 1_000_000),
        (None, 70),
        *1_500 * [(-7, 300)],
    ]
    plan = pack_sequences(
        make_token_counts_df(spark, rows), pieces_per_shard=1_000
    ).collect()

    doc_lengths = [(doc_id, max(n_tokens or 0, 0)) for doc_id, n_tokens in rows]
    expected_chunks = [
        (doc_id, start, min(8_192, n_tokens - start))
        for doc_id, n_tokens in doc_lengths
        for start in range(0, max(n_tokens, 1), 8_192)
    ]
    assert Counter(row[:3] for row in plan) == Counter(expected_chunks)
    assert all((row.sequence_id is None) == (row.piece_tokens == 0) for row in plan)

    used_tokens, capacities = defaultdict(int), {}
    for row in sorted(
        (row for row in plan if row.piece_tokens), key=lambda row: row.offset
    ):
        assert (row.offset, row.capacity) == (
            used_tokens[row.sequence_id],
            capacities.setdefault(row.sequence_id, row.capacity),
        )
        used_tokens[row.sequence_id] += row.piece_tokens
    assert capacities == {
        sequence_id: min(size for size in estimate_training_costs() if size >= used)
        for sequence_id, used in used_tokens.items()
    }
    assert sum(used_tokens.values()) > 0.97 * sum(capacities.values())
    assert (
        max(Counter(row.sequence_id >> 32 for row in plan if row.piece_tokens).values())
        < 1_200
    )


def test_packing_plan_is_independent_of_row_order(spark):
    rows = [(doc_id, 1 + doc_id % 7) for doc_id in range(200)]
    plans = (
        pack_sequences(
            make_token_counts_df(spark, ordered_rows), LINEAR, pieces_per_shard=50
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(set(map(frozenset, plans))) == 1


def test_accepts_empty_input_and_rejects_empty_costs(spark):
    assert pack_sequences(make_token_counts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        pack_sequences(make_token_counts_df(spark, []), {})
