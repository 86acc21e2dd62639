import itertools
import math

import numpy as np
import pytest

from kinfold.llm import neighbours
from kinfold.llm.hilbert import compute_hilbert_keys
from kinfold.llm.neighbours import (
    CurveSearchConfig,
    SearchWindows,
    find_nearest_neighbours,
)
from tests.llm import brute_force
from tests.rows import assert_same_rows


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows],
        "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING",
    )


def build_expected_ranking(vectors, query_ids, k):
    return [
        (query_id, rank, *neighbour)
        for query_id in query_ids
        for rank, neighbour in enumerate(brute_force.nearest(vectors, query_id, k), 1)
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(("spread", "widest_reach"), [(0.05, 100), (10, 3_000)])
def test_meets_recall_target_and_uses_narrow_windows_for_clustered_vectors(
    spark, monkeypatch, spread, widest_reach
):
    rng = np.random.default_rng(0)
    window_radii = []
    original_search_windows = neighbours._search_windows

    def spy_search_windows(candidates, queries, positions, windows, *sizes):
        window_radii.append(windows.reach)
        return original_search_windows(candidates, queries, positions, windows, *sizes)

    embeddings = np.repeat(
        rng.normal(size=(100, 24)), 30, axis=0
    ) + spread * rng.normal(size=(3_000, 24))
    embeddings *= rng.uniform(0.98, 1, (3_000, 1)) / np.linalg.norm(
        embeddings, axis=1, keepdims=True
    )
    vectors = dict(enumerate(rng.permutation(embeddings).astype(np.float32).tolist()))
    monkeypatch.setattr(neighbours, "_search_windows", spy_search_windows)
    vectors_df = table(spark, vectors.items())
    search_config = CurveSearchConfig(block_rows=32, probe_queries=100)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, search=search_config
    ).collect()
    ground_truth = {
        (query_id, *neighbour)
        for query_id, _, *neighbour in build_expected_ranking(
            vectors, range(0, 3_000, 10), 10
        )
    }
    assert len(actual) == len(ground_truth) and window_radii[0] < widest_reach
    assert len(
        ground_truth & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) >= 0.9 * len(ground_truth)


def test_more_curves_reduce_cost_only_if_windows_shrink_enough():
    def estimate_cost(num_curves, window_radius):
        return SearchWindows(num_curves, window_radius, 512).cost(
            candidates=10**8, queries=5 * 10**6
        )

    assert estimate_cost(3, 400) < estimate_cost(8, 100) < estimate_cost(3, 1_000_000)
    assert [
        SearchWindows(3, window_radius, 512).block_rows
        for window_radius in (10, 4_000, 10**9)
    ] == [512, 2_000, 4_096]


def test_limits_duplicate_vectors_to_smallest_ids():
    vectors = np.array([[1.0, 2.0]] * 500 + [[1.0, 2.5]])
    ids, retained_vectors = neighbours._limit_duplicate_vectors(
        np.arange(501)[::-1], vectors, 3
    )
    assert dict(zip(ids.tolist(), retained_vectors[:, 1].tolist())) == {
        0: 2.5,
        1: 2.0,
        2: 2.0,
        3: 2.0,
    }


def test_breaks_ties_among_many_duplicate_vectors_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 8)
    vectors = {
        vec_id: [0.5, 0.25, 0.125] if vec_id % 2 == 0 else [-0.5, vec_id / 2048, 0.0]
        for vec_id in range(600)
    }
    vectors_df = table(spark, vectors.items())
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        search=CurveSearchConfig(curves=3, block_rows=16),
    )
    assert_same_rows(
        neighbours_df, build_expected_ranking(vectors, range(0, 600, 20), 5)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [100.0, 1.0], 3: [-1.0, -2.0], 4: [0.5, 0.0]}
    invalid_rows = [
        (5, None),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (10, []),
    ]
    invalid_rows += [(11, [1.0, math.inf]), (12, [None]), (13, [math.nan])]
    vectors_df = table(
        spark,
        [
            *(valid_vectors | {4: [0.5]}).items(),
            *invalid_rows,
            (None, [1.0, 1.0]),
            (1, [1.0, 0.0]),
            (2, [3.0, 3.0]),
        ],
    )
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df, 20),
        build_expected_ranking(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    neighbours_df = find_nearest_neighbours(table(spark, rows), table(spark, rows), 3)
    assert neighbours_df.collect() == [] and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
