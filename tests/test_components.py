"""Tests for connected components, including graphs that far exceed the per-task edge limit."""

import random

import pytest

from kinfold.operators.components import connected_components
from tests.model.replay import group_by


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_finds_chain_star_and_pair_components(spark, edges_per_task):
    chain = list(range(300))
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    star = [-(2**63), *range(2000, 2200)]
    pairs = [[node, node + 1] for node in range(3000, 3040, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled, shuffled[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"),
        edges_per_task=edges_per_task,
    )
    components = [
        sorted(row.node for row in group)
        for group in group_by(labels_df.collect(), lambda row: row.label).values()
    ]
    assert sorted(components) == sorted(map(sorted, [chain, shuffled, star, *pairs]))
