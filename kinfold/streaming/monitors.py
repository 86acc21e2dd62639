"""Streaming metrics for the change streams and the documents built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kinfold.functions.sql import MICROS_PER_HOUR, floor_timestamp
from kinfold.operators.changes import get_latest_records, with_previous_row
from kinfold.operators.daily import MEASURES, child_contribution_sql
from kinfold.operators.frames import (
    aggregate_by_keys,
    extend,
    union_by_name,
    union_with_label,
)
from kinfold.operators.skew import salted_lookup_join
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.storage import Folder
from kinfold.streaming.alignment import Alignment
from kinfold.streaming.job import StreamJob
from kinfold.streaming.memory import Memory
from kinfold.streaming.microbatch import MicroBatch
from kinfold.streaming.recall import (
    union_with_state,
    filter_in_order_changes,
    compute_next_state,
    set_aside,
)


def emit_hourly_counts(
    job: StreamJob, feeds: Mapping[str, DataFrame], counts_log: BatchLog
) -> None:
    """After each batch, append upsert, delete and tombstone counts per `feed` and UTC event-time hour to `counts_log`.

    A change is counted in its event-time hour no matter how late it arrives. Each feed must arrive in global `seq`
    order, so the maximum `seq` seen so far acts as a high-water mark for deduplication and no per-change state is
    needed. Changes below the high-water mark are not counted and are written to the `late-<feed>` quarantine.
    """
    ops = {"upserts": "UPSERT", "deletes": "DELETE", "tombstones": "TOMBSTONE"}
    columns = [
        "seq",
        "op",
        f"{floor_timestamp('changed_at', MICROS_PER_HOUR)} AS hour_start",
    ]

    def update_counts(batch: MicroBatch) -> None:
        previous_counts = _read_previous_metrics(counts_log, batch.number)
        changes = {name: batch[name].distinct() for name in feeds}
        for name, max_seq in (
            aggregate_by_keys(
                previous_counts[0], ["feed"], reached="max(last_seq)"
            ).collect()
            if previous_counts
            else []
        ):
            if name in batch.spans and batch.spans[name].first <= max_seq:
                late_df = extend(
                    changes[name].filter(f"seq < {max_seq}"), reason="'out_of_order'"
                )
                set_aside(job.quarantine(f"late-{name}"), late_df, batch.number)
                changes[name] = changes[name].filter(f"seq > {max_seq}")
        op_flags = {name: f"BIGINT(op = '{op}')" for name, op in ops.items()}
        increments_df = extend(
            union_with_label("feed", changes), last_seq="seq", **op_flags
        )
        agg_exprs = {name: f"sum({name})" for name in ops} | {
            "last_seq": "max(last_seq)"
        }
        counts_log.append(
            aggregate_by_keys(
                union_by_name([increments_df, *previous_counts]),
                ["feed", "hour_start"],
                **agg_exprs,
            ),
            batch.number,
        )

    inputs = {
        name: feed.selectExpr(*columns).filter("hour_start IS NOT NULL")
        for name, feed in feeds.items()
    }
    job.add_parts("count", inputs, update_counts)


def track_late_parents(
    job: StreamJob, parents: DataFrame, children: DataFrame, folder: Folder
) -> KeyedTable:
    """Maintain a table of parents that a child referenced before their first upsert, including those still missing.

    Each stream must arrive in global `seq` order. The streams are aligned first, so it is known on arrival whether a
    child has to wait for its parent. The state holds one entry per parent and one per child that had to wait.
    """
    columns = ["seq", "changed_at", "op"]
    inputs = {
        "parents": parents.select("key", *columns),
        "children": children.selectExpr("parent_key AS key", "key AS child", *columns),
    }
    alignment = Alignment(job, "align", list(inputs))
    aligned_log = job.log("upserts", reader="wait")

    def align_upserts(batch: MicroBatch) -> None:
        upserts = (
            union_by_name(batch[name] for name in inputs)
            .filter("op = 'UPSERT'")
            .drop("op")
        )
        aligned_log.append(
            alignment.release(batch, _get_earliest_upserts(upserts)), batch.number
        )

    def to_parent_child_keys(df: DataFrame) -> DataFrame:
        return df.filter("child IS NOT NULL").selectExpr(
            "struct(key, child) AS key", "seq"
        )

    def update_late_parents(batch: MicroBatch) -> None:
        first_upserts_df = _get_earliest_upserts(batch["upserts"])
        state_df = batch["waits"]
        parent_arrivals_df = first_upserts_df.filter("child IS NULL").selectExpr(
            "key", "seq", "changed_at AS arrived_at"
        )
        parent_seq_df = aggregate_by_keys(
            union_by_name([parent_arrivals_df, state_df]),
            ["key"],
            parent_seq="min(seq)",
        )
        new_children_df = first_upserts_df.filter("child IS NOT NULL").join(
            batch["waited"].select("key.*"), ["key", "child"], "anti"
        )
        early_children_df = batch.cache(
            salted_lookup_join(new_children_df, parent_seq_df, "key", "left").filter(
                "(seq < parent_seq) IS NOT FALSE"
            )
        )
        next_state_df = batch.cache(
            _aggregate_wait_records(
                union_by_name(
                    [state_df, parent_arrivals_df, _to_wait_records(early_children_df)]
                )
            )
        )
        late_parents_df = next_state_df.withColumnsRenamed(
            {"key": "parent_key", "seq": "parent_seq"}
        ).filter("waiting_children > 0")
        batch.write(
            (parent_state.save, next_state_df),
            (child_state.save, to_parent_child_keys(early_children_df)),
            (table.merge, late_parents_df),
        )

    upserts = aligned_log.stream(inputs["children"].drop("op").schema)
    state_template_df = extend(
        _to_wait_records(upserts), seq="first_child_seq", arrived_at="waiting_since"
    )
    parent_state = Memory(job, "wait", "waits", state_template_df.schema)
    child_state = Memory(job, "wait", "waited", to_parent_child_keys(upserts).schema)
    table = KeyedTable(folder, ["parent_key"])
    job.add_parts("align", inputs | alignment.parts, align_upserts)
    state_inputs = {
        "waits": parent_state.recall(upserts),
        "waited": child_state.recall(to_parent_child_keys(upserts)),
    }
    job.add_parts("wait", {"upserts": upserts} | state_inputs, update_late_parents)
    return table


def emit_category_totals(
    job: StreamJob,
    parents: DataFrame,
    children: DataFrame,
    totals_log: BatchLog,
    *,
    category: str,
    units: str,
) -> None:
    """After each batch, append the document, child and unit totals per `category` to `totals_log`.

    `category` is a SQL expression over a parent's `row`, and `units` over a child's. Each aggregation level retracts
    its previous contribution, so the state is a few numbers per child and parent, with no list of children.
    """
    parents = parents.selectExpr("key", "seq", "op", f"{category} AS category")
    children = extend(children, row=child_contribution_sql(units)).select(
        "key", "seq", "changed_at", "op", "row"
    )
    totals_schema = extend(parents, named="true", child_count="0L", units="0L").schema
    delta_log = job.log("shifts", reader="total")
    child_state = Memory(job, "shift", "previous", children.schema)
    delta_stream = delta_log.stream(totals_schema)
    parent_state = Memory(job, "total", "sums", totals_schema)

    def emit_parent_deltas(batch: MicroBatch) -> None:
        in_order_df = filter_in_order_changes(
            batch,
            batch["children"],
            "children",
            "previous",
            job.quarantine("late-children"),
        )
        changes, timeline = union_with_state(batch, in_order_df, "previous")
        with_previous_df = with_previous_row(changes, timeline).filter("NOT recalled")
        signed_df = with_previous_df.selectExpr(
            "stack(2, 1L, row, -1L, previous_row) AS (sign, row)"
        ).filter("row IS NOT NULL")
        deltas_df = signed_df.selectExpr(
            "row.parent_key AS key",
            "true AS named",
            "sign AS child_count",
            "sign * row.units AS units",
        )
        batch.write(
            (child_state.save, compute_next_state(changes, "row")),
            (
                delta_log.append,
                _aggregate_parent_totals(union_by_name([batch["parents"], deltas_df])),
            ),
        )

    def update_category_totals(batch: MicroBatch) -> None:
        parent_changes = (
            batch["shifts"].filter("seq IS NOT NULL").select(*parents.columns)
        )
        parent_changes = filter_in_order_changes(
            batch, parent_changes, "shifts", "sums", job.quarantine("late-parents")
        )
        parent_totals_df = batch.cache(
            _aggregate_parent_totals(
                union_by_name(
                    [
                        batch["sums"],
                        parent_changes,
                        batch["shifts"].drop("seq", "op", "category"),
                    ]
                )
            )
        )
        contributions = [
            _compute_category_deltas(parent_totals_df, 1),
            _compute_category_deltas(batch["sums"], -1),
            *_read_previous_metrics(totals_log, batch.number),
        ]
        category_totals_df = aggregate_by_keys(
            union_by_name(contributions),
            ["category"],
            **{name: f"sum({name})" for name in MEASURES},
        )
        batch.write(
            (parent_state.save, parent_totals_df),
            (totals_log.append, category_totals_df.filter("document_count > 0")),
        )

    job.add_parts(
        "shift",
        {
            "parents": parents,
            "children": children,
            "previous": child_state.recall(children),
        },
        emit_parent_deltas,
    )
    job.add_parts(
        "total",
        {"shifts": delta_stream, "sums": parent_state.recall(delta_stream)},
        update_category_totals,
    )


def _read_previous_metrics(log: BatchLog, batch_id: int) -> list[DataFrame]:
    """Return the latest metrics written before `batch_id` as a one-element list, or an empty list if there are none."""
    return [
        log.read(batches=[previous_id])
        for previous_id in [
            logged_id for logged_id in log.batches() if logged_id < batch_id
        ][-1:]
    ]


def _get_earliest_upserts(upserts: DataFrame) -> DataFrame:
    return get_latest_records(upserts, ["key", "child"], "-seq")


def _to_wait_records(upserts: DataFrame) -> DataFrame:
    return upserts.selectExpr(
        "key",
        "seq AS first_child_seq",
        "changed_at AS waiting_since",
        "1L AS waiting_children",
    )


def _aggregate_wait_records(df: DataFrame) -> DataFrame:
    return aggregate_by_keys(
        df,
        ["key"],
        arrived_at="min_by(arrived_at, seq)",
        waiting_since="min_by(waiting_since, first_child_seq)",
        seq="min(seq)",
        first_child_seq="min(first_child_seq)",
        waiting_children="coalesce(sum(waiting_children), 0)",
    )


def _aggregate_parent_totals(df: DataFrame) -> DataFrame:
    """Return each parent's latest change and the sums of its children's contributions."""
    totals_df = aggregate_by_keys(
        df,
        ["key"],
        last="max_by(struct(seq, op, category), seq)",
        named="bool_or(named) IS TRUE",
        child_count="coalesce(sum(child_count), 0)",
        units="coalesce(sum(units), 0)",
    )
    return totals_df.select("key", "last.*", "named", "child_count", "units")


def _compute_category_deltas(parent_totals_df: DataFrame, sign: int) -> DataFrame:
    """Return each live document's contribution to its category, or its retraction if `sign` is negative."""
    measure_exprs = dict(zip(MEASURES, ["1L", "child_count", "units"]))
    delta_exprs = (f"{sign} * {expr} AS {name}" for name, expr in measure_exprs.items())
    return parent_totals_df.filter("named AND op = 'UPSERT'").selectExpr(
        "category", *delta_exprs
    )
