"""Totals over the end-of-day state of the documents.

The logs are not replayed for each day. Daily deltas are rolled up from children to parents and from parents to
categories, and running sums give the totals. Every window partition here has at most one row per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from kinfold.functions.sql import utc_date
from kinfold.operators.changes import get_latest_records
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name

MEASURES = ("document_count", "child_count", "units")


def child_contribution_sql(units: str) -> str:
    """Return SQL for a child's contribution to the totals after a change: a (`parent_key`, `units`) struct or null."""
    return f"IF(op = 'UPSERT', struct(parent_key, coalesce(CAST({units} AS BIGINT), 0) AS units), NULL)"


def compute_daily_totals(
    parents: DataFrame, children: DataFrame, *, category: str, units: str
) -> DataFrame:
    """Compute MEASURES per `category` for each UTC `day` with a change, using changes dated on or before that day.

    `category` is a SQL expression over a parent's `row`, and `units` is one over a child's `row`.
    """
    parents, children = (
        extend(changes.filter("changed_at IS NOT NULL"), day=utc_date("changed_at"))
        for changes in (parents, children)
    )
    category_deltas = aggregate_by_keys(
        _to_signed_deltas(
            _build_daily_document_states(parents, children, category, units)
        ).selectExpr("day", "sign", "value.*"),
        ["category", "day"],
        **{name: f"sum(sign * {name})" for name in MEASURES},
    )
    window = "OVER (PARTITION BY category ORDER BY day)"
    totals = extend(
        category_deltas,
        next_day=f"lead(day) {window}",
        **{name: f"sum({name}) {window}" for name in MEASURES},
    )

    calendar = (
        union_by_name([parents.select("day"), children.select("day")])
        .distinct()
        .agg(collect_list("day"))
        .scalar()
    )
    effective_days_sql = (
        "filter(calendar, d -> d >= day AND (d < next_day) IS NOT FALSE)"
    )
    non_empty_totals = totals.filter("document_count > 0").withColumn(
        "calendar", calendar
    )
    return non_empty_totals.selectExpr(
        f"explode({effective_days_sql}) AS day", "category", *MEASURES
    )


def _build_daily_document_states(
    parents: DataFrame, children: DataFrame, category: str, units: str
) -> DataFrame:
    """Return each document's category and measures as `value` for each day it may change, or null if it is not live."""
    child_deltas = _to_signed_deltas(
        _get_end_of_day_values(children, child_contribution_sql(units))
    ).selectExpr(
        "value.parent_key AS key",
        "day",
        "sign AS child_count",
        "sign * value.units AS units",
    )
    # Any child upsert creates a document for its parent, even if the upsert is superseded on the same day.
    referenced_parents = children.filter("op = 'UPSERT'").selectExpr(
        "parent_key AS key", "day", "0 AS child_count", "0L AS units"
    )
    parent_states = _get_end_of_day_values(
        parents, f"struct(op, {category} AS category)"
    ).selectExpr("key", "day", "value AS state")
    sums = {"child_count": "sum(child_count)", "units": "sum(units)"}
    daily = aggregate_by_keys(
        union_by_name([child_deltas, referenced_parents, parent_states]),
        ["key", "day"],
        state="any_value(state, true)",
        **sums,
    )

    running_aggregates = {"state": "last(state, true)", **sums}
    daily = extend(
        daily,
        **{
            name: f"{value} OVER (PARTITION BY key ORDER BY day)"
            for name, value in running_aggregates.items()
        },
    )
    document_sql = "struct(state.category, 1 AS document_count, child_count, units)"
    return extend(
        daily,
        value=f"IF(state.op = 'UPSERT' AND child_count IS NOT NULL, {document_sql}, NULL)",
    )


def _get_end_of_day_values(changes: DataFrame, value_sql: str) -> DataFrame:
    """Return each key's end-of-day `value` for the days on which its maximum `seq` advances."""
    daily = get_latest_records(
        changes.selectExpr("key", "day", "seq", f"{value_sql} AS value"), ["key", "day"]
    )
    return extend(daily, newest="max(seq) OVER (PARTITION BY key ORDER BY day)").filter(
        "seq = newest"
    )


def _to_signed_deltas(daily: DataFrame) -> DataFrame:
    """Emit each day's `value` with sign 1 and retract the previous value with sign -1."""
    with_previous = extend(
        daily, replaced="lag(value) OVER (PARTITION BY key ORDER BY day)"
    )
    return with_previous.selectExpr(
        "day", "stack(2, 1, value, -1, replaced) AS (sign, value)"
    ).filter("value IS NOT NULL")
