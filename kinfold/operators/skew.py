"""Skew-aware windows and joins that stay parallel when one key holds a large share of the rows.

A regular window or join sends all rows of a key to one task. Here a cheap sampling pass over the key columns
first detects hot keys. Their rows are then split across many tasks, while all other keys are processed
as usual. Sampling affects only how the work is partitioned: results are exact and complete whichever
keys it detects.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kinfold.functions.json_text import (
    concat_serialized,
    serialize_value,
    deserialize_array,
)
from kinfold.functions.sql import literal
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name

ROWS_PER_SPLIT_SETTING = "spark.kinfold.sliceRows"
DEFAULT_ROWS_PER_SPLIT = 20_000

# These limits bound the query plan size. A key outside the top MAX_HOT_KEYS has less than
# 1 / MAX_HOT_KEYS of the rows, and a split has at most about 1 / MAX_SPLITS.
MAX_HOT_KEYS = 2_048
MAX_SPLITS = 4_096
SAMPLES_PER_SPLIT = 32


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, their estimated row count and the number of splits."""

    hashes: tuple[int, ...]
    rows: int
    slices: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self, key: str) -> str:
        """Return a SQL predicate that checks whether the value of `key` is a hot key."""
        return f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"


def find_hot_keys(rows: DataFrame, key: str, about: int | None = None) -> HotKeys:
    """Estimate which values of `key` have more rows than both the split size and the average shuffle partition.

    If `spark.kinfold.sliceRows` is set, it is the only threshold. This triggers one Spark job that reads only the key,
    unless `about`, the caller's estimate of the total row count, fits in a single split.
    """
    configured_split_size = rows.sparkSession.conf.get(ROWS_PER_SPLIT_SETTING, None)
    rows_per_split = int(configured_split_size or DEFAULT_ROWS_PER_SPLIT)
    if about is not None and about <= rows_per_split:
        return HotKeys((), 0, 0)
    fraction = min(1.0, SAMPLES_PER_SPLIT / rows_per_split)
    sample_df = rows.selectExpr(f"xxhash64({key}) AS digest").sample(fraction, seed=0)
    candidates = (
        sample_df.rollup("digest")
        .count()
        .filter(f"count > {rows_per_split * fraction}")
        .orderBy(desc("count"))
    )
    estimated_counts = {
        key_hash: sample_count / fraction
        for key_hash, sample_count in candidates.take(MAX_HOT_KEYS + 1)
    }
    avg_partition_rows = estimated_counts.pop(None, 0) / get_shuffle_partitions(rows)
    hot_key_counts = {
        key_hash: count
        for key_hash, count in estimated_counts.items()
        if configured_split_size or count > avg_partition_rows
    }
    hot_row_count = round(sum(hot_key_counts.values()))
    return HotKeys(
        tuple(hot_key_counts),
        hot_row_count,
        min(MAX_SPLITS, math.ceil(hot_row_count / rows_per_split)),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `rows`, before AQE coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def salted_lookup_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `left_df` to a lookup table with one row per `key`; `how` is inner, left, semi or anti.

    Rows with a hot key are salted, and the matching lookup row is replicated per salt. The salt hashes the whole
    row to stay deterministic across task retries, so heavily duplicated rows must be deduplicated first. Pass `hot`
    if `left_df` is expensive to compute and a cheaper DataFrame has the same hot keys.
    """
    hot = find_hot_keys(left_df, key) if hot is None else hot
    if not hot:
        return left_df.join(lookup_df, key, how)
    # Cast to the left key type, since equal values of different numeric widths hash differently.
    is_hot_lookup_key = hot.holds(
        f"try_cast({key} AS {left_df.schema[key].dataType.simpleString()})"
    )
    salted_df = extend(
        left_df,
        _salt=f"IF({hot.holds(key)}, pmod(hash(to_json(struct(*))), {hot.slices}), 0)",
    )
    replicated_df = extend(
        lookup_df,
        _salt=f"explode(sequence(0, IF({is_hot_lookup_key}, {hot.slices - 1}, 0)))",
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that ignores nulls and can be resumed from a partial result."""

    function: str
    value: str

    def over(self, column: str, window_spec: str) -> str:
        ignore_nulls_arg = ", true" if self.function == "last" else ""
        return f"{self.function}({column}{ignore_nulls_arg}) OVER ({window_spec})"

    def per_group(self, column: str, order_expr: str, backwards: bool) -> str:
        if self.function != "last":
            return f"{self.function}({column})"
        return f"{'min_by' if backwards else 'max_by'}({column}, IF({column} IS NULL, NULL, {order_expr}))"


def running_last_non_null(expr: str) -> RunningAggregate:
    """Return a running aggregate for the non-null value closest to the current row."""
    return RunningAggregate("last", expr)


def total(expr: str) -> RunningAggregate:
    """Return a running sum, which is null if there are no values."""
    return RunningAggregate("sum", expr)


def running_max(expr: str) -> RunningAggregate:
    """Return a running maximum, which is null if there are no values."""
    return RunningAggregate("max", expr)


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window for running aggregates over each key's ordered rows.

    The rows of a hot key are range-partitioned into splits. Each split is pre-aggregated before the shuffle,
    and the aggregate of all preceding splits is prepended to it as a seed row, so that splits can be
    processed by independent tasks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys
    slice_number: str = "0"
    has_heavy_ties: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, *order: str, about: int | None = None
    ) -> "Timeline":
        """Plan the splits for `rows`, range-partitioning on the first `order` column.

        The result works for any DataFrame with the same key and order columns. `about` is passed to `find_hot_keys`.
        """
        hot = find_hot_keys(rows, key, about)
        if not hot:
            return cls((key,), order, hot)
        bounds = _compute_split_boundaries(rows.filter(hot.holds(key)), order[0], hot)
        unique_bounds = list(dict.fromkeys(bounds))
        bounds_array = deserialize_array(
            literal(concat_serialized(unique_bounds)), rows.schema[order[0]].dataType
        )
        split_index_expr = f"IF({hot.holds(key)}, {binary_search_sql(bounds_array, len(unique_bounds), order[0])}, 0)"
        return cls(
            (key,),
            order,
            replace(hot, slices=len(unique_bounds) + 1),
            split_index_expr,
            len(unique_bounds) < len(bounds),
        )

    def within(self, *columns: str) -> "Timeline":
        """Return a timeline with the same splits, further partitioned by `columns` within each key."""
        return replace(self, keys=(*self.keys, *columns))

    def without_heavy_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate up front if a row has more duplicates than fit in a split, since no boundary can separate them."""
        return (
            rows.dropDuplicates([*self.keys, *self.order])
            if self.has_heavy_ties
            else rows
        )

    def before(self, rows: DataFrame, /, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the key's preceding rows."""
        return self._scan(rows, aggregates, "1 PRECEDING", backwards=False)

    def through(self, rows: DataFrame, /, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the key's preceding rows and the current row."""
        return self._scan(rows, aggregates, "CURRENT ROW", backwards=False)

    def after(self, rows: DataFrame, /, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates over the key's following rows."""
        return self._scan(rows, aggregates, "1 PRECEDING", backwards=True)

    def _scan(
        self,
        rows: DataFrame,
        aggregates: dict[str, RunningAggregate],
        frame_end: str,
        backwards: bool,
    ) -> DataFrame:
        order_by = [f"{column} DESC" if backwards else column for column in self.order]
        if not self.hot:
            window_spec = _window_spec_sql(self.keys, order_by, frame_end)
            return extend(
                rows,
                **{
                    name: agg.over(agg.value, window_spec)
                    for name, agg in aggregates.items()
                },
            )

        agg_inputs = {f"_{name}": agg for name, agg in aggregates.items()}
        split_df = extend(
            rows,
            _slice=self.slice_number,
            **{name: agg.value for name, agg in agg_inputs.items()},
        )
        seeded_df = union_by_name(
            [
                extend(split_df, _real="true"),
                self._seeds(split_df, agg_inputs, backwards),
            ]
        )
        window_spec = _window_spec_sql(
            [*self.keys, "_slice"], ["_real", *order_by], frame_end
        )
        windowed_df = extend(
            seeded_df,
            **{
                name: agg.over(f"_{name}", window_spec)
                for name, agg in aggregates.items()
            },
        )
        return windowed_df.filter("_real").drop("_real", "_slice", *agg_inputs)

    def _seeds(
        self,
        split_df: DataFrame,
        agg_inputs: dict[str, RunningAggregate],
        backwards: bool,
    ) -> DataFrame:
        order_expr = f"struct({', '.join(self.order)})"
        partial_aggregates = aggregate_by_keys(
            split_df.filter(self.hot.holds(self.keys[0])),
            [*self.keys, "_slice"],
            **{
                name: agg.per_group(name, order_expr, backwards)
                for name, agg in agg_inputs.items()
            },
        )
        window_spec = _window_spec_sql(
            self.keys, ["_slice DESC" if backwards else "_slice"], "1 PRECEDING"
        )
        return extend(
            partial_aggregates,
            _real="false",
            **{name: agg.over(name, window_spec) for name, agg in agg_inputs.items()},
        )


def _window_spec_sql(
    partition_by: Sequence[str], order_by: Sequence[str], frame_end: str
) -> str:
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"


def _compute_split_boundaries(
    hot_rows: DataFrame, column: str, hot: HotKeys
) -> list[str]:
    """Return ascending, serialized values of `column` that divide the rows into about `hot.slices` equal ranges."""
    sample_size = hot.slices * SAMPLES_PER_SPLIT
    sample_df = hot_rows.select(column).sample(min(1.0, sample_size / hot.rows), seed=0)
    sorted_samples = (
        sample_df.orderBy(column)
        .limit(4 * sample_size)
        .selectExpr(serialize_value(column))
        .collect()
    )
    stride = max(1, len(sorted_samples) // (hot.slices + 1))
    return [row[0] for row in sorted_samples[stride::stride]]


def binary_search_sql(sorted_array: str, length: int, value: str) -> str:
    """Return SQL that counts the elements less than or equal to `value` using binary search."""
    strides = ", ".join(str(1 << bit) for bit in range(length.bit_length(), -1, -1))
    return f"""aggregate(array({strides}), 0,
        (_count, _stride) -> IF(get({sorted_array}, _count + _stride - 1) <= {value}, _count + _stride, _count))"""
