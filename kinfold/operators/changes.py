"""Operators for building, deduplicating and snapshotting change logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType

from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.skew import (
    RunningAggregate,
    Timeline,
    running_max,
    running_last_non_null,
)


def is_valid_change(*, key: str, op: str, parent_key: str | None = None) -> str:
    """Return a SQL predicate requiring a key, a known operation and, for child upserts, a parent key."""
    condition = f"({key}) IS NOT NULL AND ({op}) IN ('UPSERT', 'DELETE', 'TOMBSTONE')"
    return (
        f"{condition} AND (({op}) <> 'UPSERT' OR ({parent_key}) IS NOT NULL)"
        if parent_key
        else condition
    )


def to_changes(
    table: DataFrame,
    *,
    key: str,
    row: Sequence[str],
    seq: str = "NULL",
    op: str = "'UPSERT'",
    parent_key: str | None = None,
    changed_at: str = "CAST(NULL AS TIMESTAMP_LTZ)",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Convert the valid rows of any typed table to changes, appending the `extra` columns.

    Keyword arguments are SQL expressions over the table's columns. Omit `seq` if the table has one row per key.
    """
    columns = {"row": f"struct({', '.join(row)})"} | (
        {"parent_key": parent_key} if parent_key else {}
    )
    return table.filter(
        is_valid_change(key=key, op=op, parent_key=parent_key)
    ).selectExpr(
        f"{seq} AS seq",
        f"{changed_at} AS changed_at",
        f"{key} AS key",
        f"{op} AS op",
        *(
            f"IF(({op}) = 'UPSERT', {value}, NULL) AS {name}"
            for name, value in columns.items()
        ),
        *extra,
    )


def is_snapshot(changes: DataFrame) -> bool:
    """Return whether the changes were created without a `seq`, which implies one row per key."""
    return changes.schema["seq"].dataType == NullType()


def by_source_time(changes: DataFrame) -> DataFrame:
    """Redefine `seq` so that changes apply in `changed_at` order, with nulls first and ties broken by arrival order."""
    other_columns = [column for column in changes.columns if column != "seq"]
    return changes.selectExpr("struct(changed_at, seq) AS seq", *other_columns)


def get_latest_records(
    df: DataFrame, keys: Sequence[str] = ("key",), order_by: str = "seq"
) -> DataFrame:
    """Return the latest full row for each key. Partial aggregation keeps one row per key per task before the shuffle."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    return aggregate_by_keys(
        df, keys, _last=f"max_by(struct({value_columns}), {order_by})"
    ).select(*keys, "_last.*")


def to_snapshot(changes: DataFrame) -> DataFrame:
    """Compact a log to the latest change per key. Tombstoned keys are dropped; deletes are kept as markers."""
    return get_latest_records(changes).filter("op <> 'TOMBSTONE'")


def get_latest_children(children: DataFrame) -> DataFrame:
    """Return the latest change of each child that was ever upserted, with the `parent_key` of its latest upsert."""
    value_columns = ", ".join(
        column for column in children.columns if column not in ("key", "parent_key")
    )
    latest = aggregate_by_keys(
        children,
        ["key"],
        _last=f"max_by(struct({value_columns}), seq)",
        parent_key="max_by(parent_key, IF(op = 'UPSERT', seq, NULL))",
    )
    return latest.filter("parent_key IS NOT NULL").select(
        "key", "_last.*", "parent_key"
    )


def with_previous_state(
    changes: DataFrame, timeline: Timeline, /, **aggregates: RunningAggregate
) -> DataFrame:
    """Deduplicate changes and add `previous_op` and the given aggregates over each key's earlier changes.

    Duplicates are adjacent in the window, so dropping them needs no extra shuffle.
    """
    changes = timeline.without_heavy_copies(changes)
    with_previous = timeline.before(
        changes,
        previous_seq=running_last_non_null("seq"),
        previous_op=running_last_non_null("op"),
        **aggregates,
    )
    return with_previous.filter("NOT (previous_seq <=> seq)").drop("previous_seq")


def with_previous_row(
    changes: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Deduplicate changes and add `previous_row`, the row each change replaces, or null if the key had none."""
    with_previous = with_previous_state(
        changes,
        timeline or Timeline.of(changes, "key", "seq"),
        previous_row=running_last_non_null("row"),
    )
    return extend(
        with_previous, previous_row="IF(previous_op = 'UPSERT', previous_row, NULL)"
    )


def effective(changes: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Drop no-op changes: retries, upserts of unchanged rows and deletes of absent keys."""
    return (
        with_previous_row(changes, timeline)
        .filter("NOT (row <=> previous_row)")
        .select(*changes.columns)
    )


def with_running_max_time(
    df: DataFrame, time_column: str, *tiebreakers: str
) -> DataFrame:
    """Add `clock`, the running maximum of `time_column` over all rows, ordered by `seq` and then `tiebreakers`.

    The whole log is treated as a single key, which is sliced like any other hot key.
    """
    log = extend(df, _log="0")
    return (
        Timeline.of(log, "_log", "seq", *tiebreakers)
        .through(log, clock=running_max(time_column))
        .drop("_log")
    )


def get_seq_midpoint(*logs: DataFrame) -> int:
    """Return the midpoint of the minimum and maximum `seq` in the logs, rounded down, or 0 if they are empty."""
    min_seq, max_seq = (
        union_by_name(log.select("seq") for log in logs)
        .selectExpr("min(seq)", "max(seq)")
        .first()
    )
    return 0 if min_seq is None else (min_seq + max_seq) // 2
