"""Document version history, with one version for each change that affects a document."""

import math
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinfold.functions.lists import collect_ordered_rows
from kinfold.functions.sql import MICROS_PER_SECOND, floor_timestamp
from kinfold.operators.changes import with_running_max_time
from kinfold.operators.frames import aggregate_by_keys, extend, union_by_name
from kinfold.operators.routing import route
from kinfold.operators.skew import (
    Timeline,
    running_max,
    running_last_non_null,
    get_shuffle_partitions,
    total,
)
from kinfold.sources.tables import materialize

# Number of consecutive versions whose child lists are filtered from one shared candidate list.
VERSIONS_PER_BLOCK = 32
# A task that builds child lists sorts its changes and their versions twice, using about 1 kB per change.
CHANGES_PER_TASK = 150_000


class FlushPolicy(NamedTuple):
    """Source-time interval and size threshold at which a document's buffered versions are flushed as one."""

    micros: int = MICROS_PER_SECOND
    max_bytes: int = 10 * 1024


def source_time_bucket(micros: int) -> str:
    """Return SQL for a change's source-time bucket. Future timestamps give null, as they would stall the clock."""
    return f"IF(changed_at <= current_timestamp(), {floor_timestamp('changed_at', micros)}, NULL)"


class Changelog:
    """Document versions derived from a parent change log and a routed child change log.

    A version has the `key`, `op`, `parent` and `child_count` of its document, and the `seq`, `changed_at`,
    `from_child` and JSON size (`cause_bytes`) of the change that triggered it. On equal `seq`, the parent change
    sorts first. Versions omit child lists to stay small; use `with_children` to add them where needed.
    """

    def __init__(self, parents: DataFrame, routed_children: DataFrame):
        """Both DataFrames are read several times, so they should be materialized or cached."""
        self._routed = routed_children
        parent_events = parents.selectExpr(
            "key",
            "seq",
            "changed_at",
            "false AS from_child",
            "struct(op, row) AS state",
        )
        child_events = routed_children.selectExpr(
            "parent_key AS key",
            "seq",
            "changed_at",
            "true AS from_child",
            "step",
            "row",
        )
        self._touches = union_by_name(
            [parent_events.dropDuplicates(["key", "seq"]), child_events]
        )
        self._changes = union_by_name([parent_events, child_events])
        self._timeline = Timeline.of(self._changes, "key", "seq", "from_child")

    @classmethod
    def of(
        cls, parents: DataFrame, children: DataFrame, *, compat: bool = False
    ) -> "Changelog":
        """Build a changelog from parent and child change logs."""
        return cls(parents, materialize(route(children, compat=compat)))

    def versions(self) -> DataFrame:
        """Return all published versions.

        Nothing is published until a child first references the parent. After that, every change is published,
        including no-ops, except for child changes while the parent has not arrived or is tombstoned.
        """
        return self.steps().filter("is_version").drop("is_version")

    def steps(self) -> DataFrame:
        """Return every change with the version columns and an `is_version` flag marking the published ones."""
        with_state = self._timeline.through(
            self._touches,
            current=running_last_non_null("state"),
            named=running_max("from_child"),
            child_count=total("step"),
        )
        return with_state.selectExpr(
            "key",
            "seq",
            "from_child",
            "changed_at",
            "current.op",
            "current.row AS parent",
            "IF(current.op = 'UPSERT', child_count, NULL) AS child_count",
            "octet_length(to_json(struct(state.row AS parent, row AS child))) AS cause_bytes",
            "named AND (NOT from_child OR current.op <> 'TOMBSTONE') AS is_version",
        )

    def numbered(self) -> DataFrame:
        """Return `versions` with a 1-based `version` number per document."""
        return self._timeline.through(self.versions(), version=total("1L"))

    def last_per_interval(self, micros: int) -> DataFrame:
        """Return each document's latest version per source-time interval, with the interval start as `commit_time`.

        The `versions` column counts the versions collapsed into each row.
        """
        return _get_latest_per_group(
            extend(self.versions(), commit_time=floor_timestamp("changed_at", micros)),
            "commit_time",
        )

    def last_per_flush(self, steps: DataFrame, flush_policy: FlushPolicy) -> DataFrame:
        """Return the versions in `steps` that a per-document buffer would emit.

        All buffers are flushed when the log's clock (the running maximum source time) enters a new interval, and
        at the end of the log. A buffer is also flushed each time the cumulative size of its changes in that interval
        crosses a multiple of `max_bytes`. The `versions` column counts the versions collapsed into each row.
        """
        # Break `seq` ties by descending time so that all tied steps get the same clock value.
        bucketed = extend(steps, time=source_time_bucket(flush_policy.micros))
        bucketed = extend(bucketed, untimed="time IS NULL", age="-unix_micros(time)")
        with_clock = (
            with_running_max_time(bucketed, "time", "untimed", "age")
            .filter("is_version")
            .withColumnRenamed("clock", "tick")
        )
        with_pending_bytes = self._timeline.within("tick").before(
            with_clock, pending=total("cause_bytes")
        )
        buffered = extend(
            with_pending_bytes,
            filling=f"coalesce(pending, 0) DIV {flush_policy.max_bytes}",
        )
        return _get_latest_per_group(buffered, "tick", "filling").drop(
            "tick", "filling"
        )

    def with_children(self, versions: DataFrame, element_sql: str = "row") -> DataFrame:
        """Add the point-in-time `children` list to each of the given versions.

        `element_sql` is a SQL expression over a child's `row` that produces its list element. It is evaluated
        once per child row, not once per version.

        Joining every version with every change of its parent would be quadratic. Instead, each child row is assigned
        the range of versions in which it is visible and is replicated only to the version blocks overlapping that
        range. The work is proportional to the output, and a hot parent's blocks are distributed across the cluster.
        """
        spans = extend(
            self._spans(versions), row=f"IF(row IS NULL, NULL, {element_sql})"
        )
        blocks = extend(
            spans,
            block=f"explode(sequence(since DIV {VERSIONS_PER_BLOCK}, until DIV {VERSIONS_PER_BLOCK}))",
        )
        # Set the partition count explicitly because blocks expand far beyond their shuffle size.
        grouped = aggregate_by_keys(
            blocks.repartition(self._tasks, "key", "slice", "block"),
            ["key", "slice", "block"],
            wanted="collect_list(wanted)",
            candidates=collect_ordered_rows(
                "struct(pos, child)",
                spans.schema["row"].dataType,
                "struct(since, until, row)",
            ),
        )
        visible_children_sql = (
            "filter(candidates, c -> c.since <= number AND number <= c.until).row"
        )
        return grouped.selectExpr("inline(wanted)", "candidates").selectExpr(
            "version.*",
            f"IF(version.op = 'UPSERT', {visible_children_sql}, NULL) AS children",
        )

    @cached_property
    def _tasks(self) -> int:
        """Task count for building child lists. Spark would base it on shuffle bytes, a fraction of the bytes sorted."""
        return max(
            get_shuffle_partitions(self._changes),
            math.ceil(self._changes.count() / CHANGES_PER_TASK),
        )

    def _spans(self, versions: DataFrame) -> DataFrame:
        """Number the versions in each slice of a parent's history and find the range in which each child row is visible."""
        # For equal seq, `turn` sorts a child change after the parent's version and before the version it triggers.
        changes = self._routed.selectExpr(
            "parent_key AS key",
            "struct(key) AS child",
            "seq",
            "1 AS turn",
            "pos",
            "row",
        )
        version_events = versions.selectExpr(
            "key", "seq", "IF(from_child, 2, 0) AS turn", "struct(*) AS version"
        )
        changes, version_events = (
            extend(df, slice=self._timeline.slice_number)
            for df in (changes, version_events)
        )
        events = union_by_name(
            [
                changes,
                version_events,
                *([self._carried_over(changes)] if self._timeline.hot else []),
            ]
        )

        running_frame = (
            "ORDER BY seq, turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        )
        with_version_counts = extend(
            events.repartition(self._tasks, "key", "slice"),
            passed=f"count(version) OVER (PARTITION BY key, slice {running_frame})",
            in_slice="count(version) OVER (PARTITION BY key, slice)",
        )
        with_next_change = extend(
            with_version_counts,
            pos=f"last(pos, true) OVER (PARTITION BY key, slice, child {running_frame})",
            next_passed="lead(passed) OVER (PARTITION BY key, slice, child ORDER BY seq, turn)",
        )
        spans = extend(
            with_next_change,
            since="IF(version IS NULL, passed + 1, passed)",
            until="IF(version IS NULL, coalesce(next_passed, in_slice), passed)",
            wanted="IF(version IS NULL, NULL, struct(passed AS number, version))",
        )
        return spans.filter(
            "version IS NOT NULL OR (row IS NOT NULL AND since <= until)"
        )

    def _carried_over(self, changes: DataFrame) -> DataFrame:
        """Return the children present at the start of each slice of a hot parent. Their null `seq` sorts first."""
        hot_keys = self._timeline.hot
        slice_end_states = aggregate_by_keys(
            changes.filter(hot_keys.holds("key")),
            ["key", "child", "slice"],
            pos="max(pos)",
            row="max_by(row, seq)",
        )
        window = "PARTITION BY key, child ORDER BY slice"
        slice_end_states = extend(
            slice_end_states,
            pos=f"last(pos, true) OVER ({window})",
            next=f"lead(slice, 1, {hot_keys.slices - 1}) OVER ({window})",
        )
        return slice_end_states.filter("row IS NOT NULL AND slice < next").selectExpr(
            "key", "child", "pos", "row", "explode(sequence(slice + 1, next)) AS slice"
        )


def _get_latest_per_group(versions: DataFrame, *group_columns: str) -> DataFrame:
    latest_sql = "max_by(struct(seq, from_child, op, parent), struct(seq, from_child))"
    latest = aggregate_by_keys(
        versions, ["key", *group_columns], versions="count(*)", _last=latest_sql
    )
    return latest.select("key", *group_columns, "versions", "_last.*")
