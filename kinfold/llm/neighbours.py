"""Approximate nearest neighbour search by inner product, using several shifted Hilbert curves.

Spark range-partitions and sorts the keys of each curve, which gives every vector a rank and every query a position
among those ranks. Each query is scored against the blocks of ranks that overlap its search window on every curve, and
the per-block top-k results are merged. Scores are always computed from the original vectors.

The required window size depends on the data, so it is tuned: exact neighbours are found by brute force for a bounded
sample of queries, and the narrowest window that reaches the target recall across the curves is used. Clustered
embeddings get narrow windows. Unstructured vectors get wide ones, and then cost as much as a full scan. Each extra
curve narrows the windows but shuffles all vectors again, so the number of curves is chosen to minimise estimated cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from kinfold.llm.hilbert import Curves
from kinfold.llm.ragged import matrix_to_list_array, lengths_to_offsets
from kinfold.session import register_pickle_by_value
from kinfold.sources.tables import materialize

TOP_K_SCHEMA = "query_id BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
RANKING_SCHEMA = "query_id BIGINT, rank INT, id BIGINT, score DOUBLE"
# A block with more queries than this is replicated into tiles, and its queries are split across them.
QUERIES_PER_TILE = 4_096
MAX_BLOCK_ROWS = 4_096
DOT_PRODUCT_BATCH_SIZE = 1 << 21
# Rough cost ratio: the number of inner products that take as long as shuffling one vector and passing it to Python.
DOT_PRODUCTS_PER_SHUFFLED_VECTOR = 1_000


@dataclass(frozen=True)
class CurveSearchConfig:
    """Search settings. `fit_rows` and `probe_queries` cap the two samples, the only vectors collected to the driver.

    At least `fewest_curves` of the fitted `curves` are searched, in blocks of at least `block_rows` positions.
    """

    curves: int = 8
    fewest_curves: int = 3
    projected_dimensions: int = 12
    block_rows: int = 512
    target_recall: float = 0.95
    fit_rows: int = 4_096
    probe_queries: int = 256


@dataclass(frozen=True)
class SearchWindows:
    """A search plan: scan `reach` positions on either side of a query, on each of the first `curves` curves."""

    curves: int
    reach: int
    least_block_rows: int

    @property
    def block_rows(self) -> int:
        """Block size, scaled with the window so that each query is replicated to about five blocks per curve."""
        return max(self.least_block_rows, min(self.reach // 2, MAX_BLOCK_ROWS))

    def cost(self, candidates: int, queries: int) -> float:
        """Estimate the combined scoring and shuffle cost, measured in inner products."""
        dot_products = (
            self.curves * queries * min(candidates, 2 * self.reach + self.block_rows)
        )
        shuffled_vectors = (
            self.curves * candidates
            + dot_products / self.block_rows
            + dot_products / QUERIES_PER_TILE
        )
        return dot_products + DOT_PRODUCTS_PER_SHUFFLED_VECTOR * shuffled_vectors


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query, or all of them if there are fewer.

    Both DataFrames need an integer `id_col` and a `vector_col`; other columns are ignored. The result has `query_id`,
    `rank` (1-based), `id_col` and `score`, the inner product in double precision. Ties go to the smaller id. A query
    never matches the vector with its own id.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Duplicate
    ids are resolved by keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
    """
    register_pickle_by_value()
    candidates, queries = (
        materialize(_clean_vectors(df, id_col, vector_col)) for df in (vectors, queries)
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, width, max_norm = candidates.agg(
        F.count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    query_count = queries.count()
    if not count or not query_count:
        return vectors.sparkSession.createDataFrame(
            [], RANKING_SCHEMA
        ).withColumnRenamed("id", id_col)

    sample = _to_matrix(
        _sample_by_id_hash(candidates, count, search.fit_rows)["vector"], width
    )
    curves = Curves.fit(
        sample, max_norm or 1.0, search.curves, search.projected_dimensions
    )
    positions = _compute_curve_positions(candidates, queries, curves, width)
    ground_truth = _find_exact_neighbours(
        candidates,
        _sample_by_id_hash(queries, query_count, search.probe_queries),
        k,
        width,
    )
    best_windows = min(
        _tune_windows_for_recall(ground_truth, positions, search),
        key=lambda windows: windows.cost(count, query_count),
    )
    local_top_k = _search_windows(
        candidates, queries, positions, best_windows, count, k, width
    )
    return _merge_top_k(local_top_k, k).withColumnRenamed("id", id_col)


def _clean_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    min_value = array_min("vector")
    max_value = array_max("vector")
    # NaN sorts above infinity, and array_contains returns null if there is no match and a component is null.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~array_contains("vector", math.inf)
    )
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample_by_id_hash(rows: DataFrame, count: int, size: int) -> pa.Table:
    """Collect the `size` of `count` rows with the smallest id hashes. A pre-filter passes only about twice as many."""
    hashed = rows.withColumn("draw", xxhash64("id") / 2.0**64 + 0.5)
    return (
        hashed.filter(col("draw") <= (2 * size + 64) / count)
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert lists to a zero-padded float64 matrix. Components beyond `width` only multiply zeros, so are dropped."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy()
    )
    return matrix[:, :width]


def _compute_curve_positions(
    candidates: DataFrame, queries: DataFrame, curves: Curves, width: int
) -> DataFrame:
    """Compute `place`, the number of preceding candidates, for every candidate and query `id` on each `curve`.

    Equal keys are ordered by id, so heavily duplicated vectors are spread over many range partitions. A query sorts
    before the candidates that share its key, next to the smallest ids, which win ties.
    """

    def explode_curve_keys(rows: DataFrame, is_candidate: bool) -> DataFrame:
        def compute_keys(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                curves.keys(_to_matrix(vectors, width), are_queries=not is_candidate)
            )

        curve_keys = posexplode(
            arrow_udf(compute_keys, "ARRAY<BIGINT>")("vector")
        ).alias("curve", "key")
        return rows.select(curve_keys, lit(is_candidate).alias("is_candidate"), "id")

    def count_preceding_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            counts = running_count + lengths_to_offsets(
                batch["is_candidate"].to_numpy(zero_copy_only=False)
            )
            running_count = counts[-1]
            yield batch.append_column("before", pa.array(counts[:-1]))

    sort_cols = ["curve", "key", "is_candidate", "id"]
    ordered = materialize(
        explode_curve_keys(candidates, True).union(explode_curve_keys(queries, False))
    ).repartitionByRange(*sort_cols)
    ordered = ordered.sortWithinPartitions(*sort_cols).select(
        "curve", "is_candidate", "id", spark_partition_id().alias("part")
    )
    local_ranks = materialize(
        ordered.mapInArrow(
            count_preceding_candidates, f"{ordered.schema.toDDL()}, before BIGINT"
        )
    )

    partition_counts = dict(
        local_ranks.groupBy("part").agg(count_if("is_candidate")).collect()
    )
    offsets = lengths_to_offsets(
        [
            partition_counts.get(partition_id, 0)
            for partition_id in range(max(partition_counts) + 1)
        ]
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[part]"
    )
    position = (
        partition_offset
        + col("before")
        - col("curve").cast("long") * int(offsets[-1] // len(curves.shifts))
    )
    return local_ranks.select("curve", "is_candidate", "id", position.alias("place"))


def _find_exact_neighbours(
    candidates: DataFrame, probes: pa.Table, k: int, width: int
) -> DataFrame:
    """Find the exact neighbours of a bounded set of queries in one brute-force pass over all candidates."""
    probe_ids = probes["id"].to_numpy()
    probe_vectors = _to_matrix(probes["vector"], width)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            batch_top_k = _compute_local_top_k(
                probe_ids,
                probe_vectors,
                batch["id"].to_numpy(),
                _to_matrix(batch["vector"], width),
                k,
            )
            top_k = [
                _to_top_k_batch(
                    *_select_top_k(
                        *_flatten_top_k(pa.Table.from_batches([*top_k, *batch_top_k])),
                        k,
                    )
                )
            ]
        yield from top_k

    return _merge_top_k(candidates.mapInArrow(scan_partition, TOP_K_SCHEMA), k)


def _tune_windows_for_recall(
    ground_truth: DataFrame, places: DataFrame, search: CurveSearchConfig
) -> list[SearchWindows]:
    """For each allowed number of curves, return the narrowest windows that meet the target recall on `ground_truth`."""
    # Safe to broadcast: at most probes * k pairs, times the number of curves once joined to their positions.
    pairs = broadcast(ground_truth.select("query_id", "id"))
    query_positions = places.filter(~col("is_candidate")).select(
        "curve", col("id").alias("query_id"), col("place").alias("home")
    )
    pair_positions = places.filter("is_candidate").join(
        broadcast(query_positions.join(pairs, "query_id")), ["curve", "id"]
    )
    curve_counts = range(min(search.fewest_curves, search.curves), search.curves + 1)
    distance = F.abs(col("place") - col("home"))
    min_distances = pair_positions.groupBy("query_id", "id").agg(
        *(
            F.min(when(col("curve") < count, distance)).alias(f"on_{count}")
            for count in curve_counts
        )
    )
    radii = min_distances.agg(
        *(percentile(f"on_{count}", search.target_recall) for count in curve_counts)
    ).first()
    return [
        SearchWindows(count, math.ceil(radius or 0), search.block_rows)
        for count, radius in zip(curve_counts, radii)
    ]


def _search_windows(
    candidates: DataFrame,
    queries: DataFrame,
    places: DataFrame,
    chosen: SearchWindows,
    count: int,
    k: int,
    width: int,
) -> DataFrame:
    """Return each query's top `k` candidates from every block that overlaps its window."""
    places = places.filter(col("curve") < chosen.curves)
    radius = max(chosen.reach, k + 1)
    block_rows = chosen.block_rows
    window_start = f"greatest(place - {radius}, 0)"
    window_end = f"least(place + {radius}, {count - 1})"
    blocks = expr(
        f"explode(sequence({window_start} DIV {block_rows}, {window_end} DIV {block_rows})) AS block"
    )
    query_blocks = places.filter(~col("is_candidate")).select("*", blocks)
    tile_counts = query_blocks.groupBy("curve", "block").agg(
        ceil(F.count("*") / QUERIES_PER_TILE).alias("tiles")
    )

    # Join the vectors last so that their replicated copies only go through the final shuffle into tiles.
    query_rows = query_blocks.join(tile_counts, ["curve", "block"]).join(queries, "id")
    query_rows = query_rows.withColumn("tile", pmod(xxhash64("id"), "tiles"))
    candidate_rows = places.filter("is_candidate").withColumn(
        "block", expr(f"place DIV {block_rows}")
    )
    candidate_rows = candidate_rows.join(tile_counts, ["curve", "block"]).join(
        candidates, "id"
    )
    candidate_rows = candidate_rows.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        ids = tile["id"].to_numpy()
        matrix = _to_matrix(tile["vector"], width)
        is_candidate = tile["is_candidate"].to_numpy()
        yield from _compute_local_top_k(
            ids[~is_candidate],
            matrix[~is_candidate],
            ids[is_candidate],
            matrix[is_candidate],
            k,
        )

    tiled_rows = query_rows.unionByName(candidate_rows).drop("place", "tiles")
    return tiled_rows.groupBy("curve", "block", "tile").applyInArrow(
        score_tile, TOP_K_SCHEMA
    )


def _compute_local_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` among the given vectors.

    A matrix product preselects them, with a tolerance for rounding error, which varies with a vector's position in the
    matrix. Their scores are then recomputed in component order, so identical vectors always get identical scores.
    """
    ids, vectors = _limit_duplicate_vectors(ids, vectors, k + 1)
    batch_size = max(1, DOT_PRODUCT_BATCH_SIZE // len(ids))
    tolerance = 4 * vectors.shape[1] * np.finfo(float).eps * np.abs(vectors).max()
    components = np.ascontiguousarray(vectors.T)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_queries = queries[start : start + batch_size]
        approx_scores = batch_queries @ vectors.T
        # Keep k + 1 results, since one of them may be the query itself.
        threshold = np.partition(approx_scores, max(len(ids) - k - 1, 0), axis=1)[
            :, max(len(ids) - k - 1, 0)
        ]
        row, column = np.nonzero(
            ~(
                approx_scores
                < (threshold - tolerance * np.abs(batch_queries).sum(axis=1))[:, None]
            )
        )
        not_self = batch_ids[row] != ids[column]
        row, column = row[not_self], column[not_self]
        scores = np.zeros(len(row))
        for query_component, vector_component in zip(
            np.ascontiguousarray(batch_queries.T), components
        ):
            scores += query_component[row] * vector_component[column]
        yield _to_top_k_batch(*_select_top_k(batch_ids[row], ids[column], scores, k))


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, kept: int
) -> tuple[np.ndarray, np.ndarray]:
    """Limit each group of identical vectors to its `kept` smallest ids. The rest would always lose the tie-break."""
    as_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    groups = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    order = order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < kept
    ]
    return ids[order], vectors[order]


def _merge_top_k(local_top_k: DataFrame, k: int) -> DataFrame:
    """Merge local results into a ranked top `k` per query. Each task streams through its rows, sorted by query."""

    def to_ranked_batch(
        query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        ranks = np.arange(1, len(ids) + 1) - np.searchsorted(query_ids, query_ids)
        return pa.record_batch(
            {
                "query_id": query_ids,
                "rank": ranks.astype(np.int32),
                "id": ids,
                "score": scores,
            }
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            top_k = _select_top_k(
                *map(np.concatenate, zip(pending, _flatten_top_k(batch))), k
            )
            is_complete = top_k[0] != batch["query_id"][-1].as_py()
            yield to_ranked_batch(*(column[is_complete] for column in top_k))
            pending = tuple(column[~is_complete] for column in top_k)
        yield to_ranked_batch(*pending)

    return (
        local_top_k.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, RANKING_SCHEMA)
    )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate the entries and return each query's top `k` in rank order."""
    order = np.lexsort((ids, -scores, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[order], ids[order], scores[order]


def _to_top_k_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    unique_query_ids, lengths = np.unique(query_ids, return_counts=True)
    list_arrays = [
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
        for values in (ids, scores)
    ]
    return pa.record_batch(
        [unique_query_ids, *list_arrays], ["query_id", "ids", "scores"]
    )


def _flatten_top_k(top_k: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    query_ids = np.repeat(
        top_k["query_id"].to_numpy(), pc.list_value_length(top_k["ids"]).to_numpy()
    )
    return (
        query_ids,
        pc.list_flatten(top_k["ids"]).to_numpy(),
        pc.list_flatten(top_k["scores"]).to_numpy(),
    )
