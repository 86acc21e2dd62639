"""Test that approximate results stay within their documented error bounds."""

from collections import Counter

import pytest

from kinfold.operators.sketches import estimate_distinct_growth, find_heavy_hitters
from kinfold.plans import capacity


@pytest.fixture(params=["small_shop", "odd_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(estimated_counts, exact_counts, num_rows):
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * num_rows
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.0005 * num_rows
        assert abs(estimate - exact_counts[key]) <= 0.0005 * num_rows


def test_state_growth(spark, shop):
    timestamped_changes = [change for change in shop.lines if change.time]
    estimates = capacity.approx_state_growth(spark, shop.data_dir).collect()
    assert sorted(row.change_date for row in estimates) == sorted(
        {change.time.date() for change in timestamped_changes}
    )
    for date, *estimated_counts in estimates:
        changes_to_date = [
            change for change in timestamped_changes if change.time.date() <= date
        ]
        active_keys = {
            change.key for change in changes_to_date if change.time.date() == date
        }
        key_sets = [
            active_keys,
            {change.key for change in changes_to_date},
            {change.parent_key for change in changes_to_date if change.row},
        ]
        assert estimated_counts == pytest.approx(
            [len(keys) for keys in key_sets], rel=0.05, abs=2
        )


def test_message_sizes(spark, shop):
    estimates = capacity.approx_message_sizes(spark, shop.data_dir).collect()
    assert len(estimates) == 12
    for topic, permille, estimate, max_size in estimates:
        sizes = [
            len(message["msg_value"].encode())
            for message in shop.log(topic)
            if message["msg_value"] is not None
        ]
        assert estimate in sizes and max_size == max(sizes)
        assert (
            sum(size < estimate for size in sizes)
            <= (permille + 0.5) / 1000 * len(sizes) + 1
        )
        assert (
            sum(size <= estimate for size in sizes)
            >= (permille - 0.5) / 1000 * len(sizes) - 1
        )


def test_hot_keys(spark, shop):
    rows_per_seq = Counter(row["seq"] for row in shop.table("line_changes"))
    exact_counts = Counter()
    for change in shop.lines:
        if change.row:
            exact_counts.update(
                [("line", change.key), ("order", change.parent_key)]
                * rows_per_seq[change.seq]
            )
    estimates = {
        (kind, key): count
        for kind, key, count in capacity.approx_hot_keys(spark, shop.data_dir).collect()
    }
    assert_heavy_hitters(estimates, exact_counts, exact_counts.total() / 2)


def test_sketches_stay_within_bounds_when_cardinality_exceeds_capacity(spark):
    num_rows = 1_000_000
    df = spark.range(num_rows).selectExpr(
        "id % 4 AS day", "IF(id % 3 = 0, -(1000000 DIV (id + 1)), id) AS value"
    )
    exact_counts = Counter(
        dict(df.filter("value <= 0").groupBy("value").count().collect())
    )
    estimates = {
        item: count
        for _, item, count in find_heavy_hitters(
            df, {"values": "value"}, 0.001
        ).collect()
    }
    assert_heavy_hitters(estimates, exact_counts, num_rows)
    last_day = (
        estimate_distinct_growth(df, "day", {"seen": "value"}).filter("day = 3").first()
    )
    assert last_day.seen_so_far == pytest.approx(
        df.select("value").distinct().count(), rel=0.05
    )
