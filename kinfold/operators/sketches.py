"""Approximate aggregations for capacity planning. Each shuffles bounded-size sketches, regardless of data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kinfold.functions.sql import literal
from kinfold.operators.frames import aggregate_by_keys, extend

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
REGISTER_BITS = 15
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 20_000
# Per-partition sketches are first merged by this many tasks, then combined by a single task.
MERGE_FAN_IN = 256


def estimate_distinct_growth(
    rows: DataFrame, date_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Estimate daily (`<name>_active`) and cumulative (`<name>_so_far`) distinct counts.

    The unpartitioned window for the cumulative union processes only one row per calendar day.
    """
    daily_sketches = aggregate_by_keys(
        rows,
        [date_column],
        **{
            name: f"hll_sketch_agg({expr}, {REGISTER_BITS})"
            for name, expr in columns.items()
        },
    )
    return daily_sketches.selectExpr(
        date_column,
        *(f"hll_sketch_estimate({name}) AS {name}_active" for name in columns),
        *(
            f"hll_sketch_estimate(hll_union_agg({name}) OVER (ORDER BY {date_column})) AS {name}_so_far"
            for name in columns
        ),
    )


def approx_percentiles(
    rows: DataFrame, group_column: str, value_column: str, permilles: Sequence[int]
) -> DataFrame:
    """Return a percentile `estimate` (always an input value) per group and `permille`, with the exact `maximum`."""
    quantiles = ", ".join(f"{permille / 1000}D" for permille in permilles)
    summary_df = aggregate_by_keys(
        rows.filter(f"{value_column} IS NOT NULL"),
        [group_column],
        estimates=f"percentile_approx({value_column}, array({quantiles}), {RANK_ACCURACY})",
        maximum=f"max({value_column})",
    )
    estimates_by_permille = (
        f"map_from_arrays(array({', '.join(map(str, permilles))}), estimates)"
    )
    return summary_df.selectExpr(
        group_column,
        f"explode({estimates_by_permille}) AS (permille, estimate)",
        "maximum",
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Mapping[str, str], min_share: float
) -> DataFrame:
    """Find the frequent values of same-typed columns in a single scan, returning `name`, `item` and `count`.

    Every value in at least `min_share` of the rows is reported, and none below half that threshold. The count
    error is less than a quarter of `min_share` times the row count.
    """
    # A frequent-items sketch that tracks m values over n rows has a count error of at most 3.5 n / m.
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = aggregate_by_keys(
        extend(rows, _group=f"pmod(spark_partition_id(), {MERGE_FAN_IN})"),
        ["_group"],
        n="count(*)",
        **{
            f"_{name}": f"approx_top_k_accumulate({expr}, {max_tracked})"
            for name, expr in columns.items()
        },
    )
    # Group by a constant so that empty input yields no rows; a global combine would fail on it.
    combine_exprs = {
        f"_{name}": f"approx_top_k_combine(_{name}, {max_tracked})" for name in columns
    }
    merged_sketches = aggregate_by_keys(
        extend(partial_sketches, _group="0"), ["_group"], n="sum(n)", **combine_exprs
    )
    map_args = ", ".join(
        f"{literal(name)}, approx_top_k_estimate(_{name}, {top_k})" for name in columns
    )
    top_items = merged_sketches.selectExpr(
        "n", f"explode(map({map_args})) AS (name, items)"
    )
    return (
        top_items.selectExpr("n", "name", "inline(items)")
        .filter(f"count >= {0.75 * min_share}D * n")
        .drop("n")
    )
