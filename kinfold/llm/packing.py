"""Best-fit packing of documents into training sequences of several allowed lengths.

This is variable-sized bin packing (Friesen and Langston, SIAM J. Computing 1986) using best-fit decreasing. Each piece
goes into the tightest-fitting open sequence of any length. If none fits, a new sequence is opened at the length with
the lowest cost per expected token. Finally, each sequence is resized to the cheapest length that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kinfold.operators.skew import find_hot_keys
from kinfold.session import register_pickle_by_value
from kinfold.sources.tables import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PLACEMENT_COLUMNS = ("sequence_id", "capacity", "offset")


def estimate_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    *,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Estimate the cost of each sequence length, in tokens: fixed overhead plus token count plus attention cost.

    Attention cost is quadratic in the length, and equals the token cost at length `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    *,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    pieces_per_shard: int = 4_096,
) -> DataFrame:
    """Build a packing plan. `costs` maps each allowed length to its cost, and defaults to `estimate_training_costs()`.

    Returns one row per piece: `id_col`, `piece_start` and `piece_tokens` (its token range within the document),
    `sequence_id`, `capacity` (the sequence length) and `offset` (where the piece starts in the sequence). A document is
    split only if it exceeds the maximum length, into full-length pieces and a remainder. A null, zero or negative
    length yields one row with zero tokens and no sequence. Every input row is packed, including duplicates and rows
    with a null id. Pieces of equal size are placed in id order. Other columns are ignored.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, each a representative sample of the lengths,
    and packed independently. This wastes at most part of one sequence per shard. Only ids and lengths are shuffled.
    """
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    token_count = greatest(col(length_col).cast("long"), lit(0))
    doc_lengths = materialize(
        docs.select(
            col(id_col).alias("id"),
            token_count.alias("tokens"),
            monotonically_increasing_id().alias("row"),
        )
    )
    piece_starts = explode(
        sequence(lit(0), greatest(col("tokens") - 1, lit(0)), lit(max_length))
    )
    pieces = doc_lengths.withColumn("piece_start", piece_starts).withColumn(
        "piece_tokens", least(col("tokens") - col("piece_start"), lit(max_length))
    )
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))

    # Salt hot ids with the materialized row id, as their rows would otherwise all land in one shard.
    hot_keys = find_hot_keys(doc_lengths, "id")
    salt = when(expr(hot_keys.holds("id")), col("row")) if hot_keys else lit(None)
    shard = pmod(xxhash64("id", "piece_start", salt), lit(num_shards)).alias("shard")
    sharded_pieces = pieces.select("id", "piece_start", "piece_tokens", shard)

    def pack_shard(shard_pieces: pa.Table) -> pa.Table:
        sort_keys = [
            ("piece_tokens", "descending"),
            ("id", "ascending"),
            ("piece_start", "ascending"),
        ]
        table = shard_pieces.drop_columns("shard").sort_by(sort_keys)
        lengths = table["piece_tokens"].to_numpy()
        bins, capacities, offsets = pack_best_fit(lengths[lengths > 0].tolist(), costs)
        base_sequence_id = shard_pieces["shard"][0].as_py() << 32
        null_padding = pa.nulls(len(lengths) - len(bins), pa.int64())
        for name, values in zip(
            PLACEMENT_COLUMNS, (base_sequence_id + bins, capacities[bins], offsets)
        ):
            table = table.append_column(
                name, pa.concat_arrays([pa.array(values), null_padding])
            )
        return table

    register_pickle_by_value()
    schema = (
        sharded_pieces.drop("shard")
        .withColumns(dict.fromkeys(PLACEMENT_COLUMNS, lit(None).cast("long")))
        .schema
    )
    return (
        sharded_pieces.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .withColumnRenamed("id", id_col)
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in the given order. Returns each piece's bin, each bin's capacity, and each piece's offset."""
    capacities = sorted(costs)
    open_bins: list[tuple[int, int]] = []
    bin_loads: list[int] = []
    bins, offsets = [], []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            eligible_capacities = capacities[bisect_left(capacities, length) :]
            free_space = min(
                eligible_capacities,
                key=lambda size: costs[size] / min(size, remaining_tokens),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    final_capacities = [
        min(capacities[bisect_left(capacities, load) :], key=costs.get)
        for load in bin_loads
    ]
    return (
        np.array(bins, np.int64),
        np.array(final_capacities, np.int64),
        np.array(offsets, np.int64),
    )
