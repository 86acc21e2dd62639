"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node partitions its fingerprints by distance from a vantage point (Yianilos, SODA 1993). By the triangle
inequality, a query only needs to cross into the other subtree if it is within the search radius of the boundary.

Distances between unrelated fingerprints concentrate around 32, so with a radius of 4 most queries would overlap most
boundaries. The bits are therefore divided into blocks: few enough to stay selective, and just enough that two matching
fingerprints differ in at most one bit of some block. Each block has its own tree, which measures distance within the
block and is searched with radius 1. A query then reaches at most one leaf per bit of the block, regardless of depth.

The top levels of each tree are built from a sample and assign fingerprints to shards. Each shard's task builds the rest.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, desc, xxhash64

from kinfold.session import register_pickle_by_value

ALL_BITS = np.uint64(2**64 - 1)
SHARD_ROWS = 8_192
LEAF_ROWS = 192
SAMPLES_PER_SHARD = 32
# Caps the sample at 16 MB. Beyond 65,536 shards per tree, shards grow in size instead of in number.
MAX_SAMPLES = 1 << 21
QUERY_BATCH_ROWS = 1 << 19
COMPARISON_BATCH_ROWS = 8_192
VANTAGE_TRIALS = 4


@dataclass
class VantagePointNode:
    """A leaf with `points`, or an internal node with two children (`sides`).

    The children hold the points within and beyond distance `threshold` of `vantage`, measured under the mask `bits`.
    """

    number: int
    points: np.ndarray | None
    bits: np.uint64 = ALL_BITS
    vantage: np.uint64 = np.uint64(0)
    threshold: int = 0
    sides: list[int] = field(default_factory=list)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        return np.bitwise_count((fingerprints ^ self.vantage) & self.bits).astype(
            np.int16
        )


class VantagePointTree:
    """An index of distinct fingerprints that finds those within `radius` of a query and within one bit in `block`."""

    def __init__(
        self, points: np.ndarray, block: np.uint64, radius: int, leaf_rows: int
    ):
        self.block, self.radius = block, radius
        self.nodes = [VantagePointNode(0, np.sort(points))]
        rng = np.random.default_rng(0)
        for node in self.nodes:
            if len(node.points) > leaf_rows:
                self._split(node, rng)

    def _split(self, node: VantagePointNode, rng: np.random.Generator) -> None:
        """Apply the most balanced of a few random splits. Points identical within the block are split on all bits."""
        points, node.points = node.points, None
        node.bits = (
            self.block if ((points ^ points[0]) & self.block).any() else ALL_BITS
        )
        candidate_splits = []
        for vantage in points[rng.integers(len(points), size=VANTAGE_TRIALS)]:
            cumulative_counts = np.cumsum(
                np.bincount(np.bitwise_count((points ^ vantage) & node.bits))
            )
            imbalance = np.abs(2 * cumulative_counts - len(points))
            candidate_splits.append((imbalance.min(), int(imbalance.argmin()), vantage))
        _, node.threshold, node.vantage = min(candidate_splits)
        is_inner = node.distances(points) <= node.threshold
        for child_points in (points[is_inner], points[~is_inner]):
            node.sides.append(len(self.nodes))
            self.nodes.append(VantagePointNode(len(self.nodes), child_points))

    def descend(
        self, queries: np.ndarray
    ) -> Iterator[tuple[VantagePointNode, np.ndarray, np.ndarray]]:
        """Yield each unpruned leaf, the queries that reach it, and a mask of those for which it is the primary leaf.

        Branches are pruned by the triangle inequality. Each query tracks the bits of the block in which a match on this
        branch could still differ from it. Flipping a bit that agrees with the vantage point increases the distance from
        that point by one, and flipping any other bit decreases it by one.
        """
        all_true = np.ones(len(queries), bool)
        stack = [(0, queries, np.full(len(queries), self.block), all_true, all_true)]
        while stack:
            node_id, queries, flip_masks, can_match_block, is_primary = stack.pop()
            node = self.nodes[node_id]
            if not node.sides:
                yield node, queries, is_primary
                continue
            margin = node.distances(queries) - node.threshold
            differing_bits = queries ^ node.vantage
            for child_id, gap, closer_bits in (
                (node.sides[0], margin, differing_bits),
                (node.sides[1], 1 - margin, ~differing_bits),
            ):
                if node.bits == self.block:
                    child_flip_masks = flip_masks & (
                        closer_bits * (gap <= 1) | ~closer_bits * (gap <= -1)
                    )
                    child_can_match_block = can_match_block & (gap <= 0)
                else:
                    child_flip_masks = flip_masks * (gap <= self.radius)
                    child_can_match_block = can_match_block & (gap <= self.radius)
                active = child_can_match_block | (child_flip_masks != 0)
                if active.any():
                    stack.append(
                        (
                            child_id,
                            queries[active],
                            child_flip_masks[active],
                            child_can_match_block[active],
                            (is_primary & (gap <= 0))[active],
                        )
                    )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, point) pairs that are within `radius` and differ in at most one bit of the block."""
        for leaf, leaf_queries, _ in self.descend(queries):
            for start in range(0, len(leaf_queries), COMPARISON_BATCH_ROWS):
                query_batch = leaf_queries[start : start + COMPARISON_BATCH_ROWS]
                query, point = np.nonzero(
                    np.bitwise_count(query_batch[:, None] ^ leaf.points) <= self.radius
                )
                query = query_batch[query]
                point = leaf.points[point]
                is_block_match = np.bitwise_count((query ^ point) & self.block) <= 1
                yield query[is_block_match], point[is_block_match]


def build_block_masks(radius: int) -> list[np.uint64]:
    """Return masks that partition the 64 bits so that some block contains at most one of any `radius` differing bits."""
    if not 0 <= radius < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    num_blocks = radius // 2 + 1
    return [
        np.uint64(sum(1 << bit for bit in range(first_bit, 64, num_blocks)))
        for first_bit in range(num_blocks)
    ]


def shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Partition distinct `fingerprint` values by `tree` and `shard` so that each matching pair shares some shard.

    In each tree, a fingerprint has one primary shard (`at_home`) and is replicated to the lower-numbered shards whose
    boundary it overlaps. Within a shard, primary rows sort before replicas. The input is read three times and should
    be materialized.
    """
    num_fingerprints = fingerprints.count()
    sample_size = min(
        MAX_SAMPLES, SAMPLES_PER_SHARD * math.ceil(num_fingerprints / shard_rows)
    )
    uniform_hash = xxhash64("fingerprint") / 2.0**64 + 0.5
    sample = (
        fingerprints.select("fingerprint")
        .filter(uniform_hash <= sample_size / max(num_fingerprints, 1))
        .limit(2 * MAX_SAMPLES)
        .toArrow()
    )
    points = sample["fingerprint"].to_numpy().view(np.uint64)
    trees = [
        VantagePointTree(points, block, radius, SAMPLES_PER_SHARD)
        for block in build_block_masks(radius)
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries in _iter_sorted_batches(map(_extract_fingerprints, batches)):
            for tree_id, tree in enumerate(trees):
                leaves, leaf_queries, is_primary = zip(*tree.descend(queries))
                shards = np.repeat(
                    [leaf.number for leaf in leaves],
                    [len(rows) for rows in leaf_queries],
                )
                leaf_queries, is_primary = np.concatenate(leaf_queries), np.concatenate(
                    is_primary
                )
                primary_shards = shards[is_primary][
                    np.argsort(leaf_queries[is_primary])
                ]
                keep = shards <= primary_shards[np.searchsorted(queries, leaf_queries)]
                columns = [
                    np.full(keep.sum(), tree_id),
                    shards[keep],
                    leaf_queries[keep].view(np.int64),
                    is_primary[keep],
                ]
                yield pa.record_batch(
                    columns, ["tree", "shard", "fingerprint", "at_home"]
                )

    register_pickle_by_value()
    schema = "tree BIGINT, shard BIGINT, fingerprint BIGINT, at_home BOOLEAN"
    sharded = fingerprints.select("fingerprint").mapInArrow(assign_shards, schema)
    return sharded.repartition("tree", "shard").sortWithinPartitions(
        "tree", "shard", desc("at_home")
    )


def find_pairs_in_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching pairs in one partition of `shard_fingerprints`. Each pair appears exactly once overall.

    Only a shard's primary rows are held in memory. Replicas, which can be numerous in a dense cluster, are streamed.
    """
    blocks = build_block_masks(radius)
    for (tree_id, _, is_primary), runs in groupby(
        _iter_shard_groups(batches), itemgetter(0)
    ):
        chunks = map(itemgetter(1), runs)
        if is_primary:
            chunks = [np.concatenate(list(chunks))]
            tree = VantagePointTree(chunks[0], blocks[tree_id], radius, LEAF_ROWS)
        for queries in _iter_sorted_batches(chunks):
            for a, b in tree.search(queries):
                is_new = a < b if is_primary else np.ones(len(a), bool)
                for earlier_block in blocks[:tree_id]:
                    is_new &= np.bitwise_count((a ^ b) & earlier_block) > 1
                if is_new.any():
                    yield a[is_new].view(np.int64), b[is_new].view(np.int64)


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, *, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return every pair `a` < `b` of the distinct `fingerprint` values whose Hamming `distance` is at most `radius`."""

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in find_pairs_in_shards(batches, radius):
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    pairs = shard_fingerprints(fingerprints, radius, shard_rows).mapInArrow(
        find_pairs, "a BIGINT, b BIGINT"
    )
    return pairs.withColumn("distance", bit_count(col("a").bitwiseXOR(col("b"))))


def _extract_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the key and fingerprints of each run of rows in a batch with the same (`tree`, `shard`, `at_home`)."""
    for batch in batches:
        group_keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("tree", "shard", "at_home")
            ]
        )
        starts = np.flatnonzero(np.diff(group_keys, axis=0, prepend=-1).any(axis=1))
        yield from zip(
            map(tuple, group_keys[starts]),
            np.split(_extract_fingerprints(batch), starts[1:]),
        )


def _iter_sorted_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer fingerprints into sorted batches large enough to amortize the cost of a tree traversal."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk)
        if num_rows >= QUERY_BATCH_ROWS:
            yield np.sort(np.concatenate(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield np.sort(np.concatenate(buffer))
