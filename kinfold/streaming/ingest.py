"""Stages that ingest, route, filter and mirror a single stream."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from kinfold.functions.sql import utc_date
from kinfold.operators.changes import effective, get_latest_records
from kinfold.operators.frames import extend
from kinfold.operators.routing import route
from kinfold.operators.skew import Timeline
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.storage import Folder
from kinfold.sources.topics import BatchWriter
from kinfold.streaming.feeds import ChangeFeed
from kinfold.streaming.job import StreamJob
from kinfold.streaming.memory import Memory
from kinfold.streaming.microbatch import MicroBatch
from kinfold.streaming.recall import (
    union_with_state,
    filter_in_order_changes,
    compute_next_state,
)

# Spark's placeholder for a null value in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ingest_partitioned_by_day(
    job: StreamJob,
    source: DataFrame | ChangeFeed,
    table_folder: Folder,
    columns: Sequence[str] = ("*",),
) -> None:
    """Append each change exactly once to a Parquet table partitioned by UTC `sent_date`.

    `columns` are SQL expressions over a change and must include `seq` and `changed_at`. Changes may arrive out of order
    and arbitrarily late. The job is stateless: duplicates share a date, so each batch is deduplicated against only its
    own date partitions, scanning only the files that overlap its `seq` range. This also makes batch replays idempotent.
    """
    feed = ChangeFeed.of(source)

    def ingest_batch(batch: MicroBatch) -> None:
        df = extend(
            feed.changes(batch, "changes").selectExpr(*columns),
            sent_date=utc_date("changed_at"),
        )
        partition_expr = (
            f"'sent_date=' || coalesce(CAST(sent_date AS STRING), '{NULL_PARTITION}')"
        )
        partitions, min_seq, max_seq = df.selectExpr(
            f"collect_set({partition_expr})", "min(seq)", "max(seq)"
        ).first()
        if existing_paths := [
            (table_folder / partition).path
            for partition in partitions
            if (table_folder / partition).exists()
        ]:
            reader = df.sparkSession.read.schema(df.select("seq").schema).option(
                "recursiveFileLookup", True
            )
            df = df.join(
                reader.parquet(*existing_paths).filter(
                    f"seq BETWEEN {min_seq} AND {max_seq}"
                ),
                "seq",
                "anti",
            )
        deduplicated_df = df.repartitionByRange("sent_date", "seq").dropDuplicates(
            ["sent_date", "seq"]
        )
        load_id = f"{batch.number}-{uuid.uuid4().hex}"
        staging_folder = table_folder / f"_pending-{load_id}"
        deduplicated_df.write.partitionBy("sent_date").parquet(staging_folder.path)
        for partition in partitions:
            if (staging_folder / partition).exists():
                (staging_folder / partition).rename(
                    (table_folder / partition).create() / f"load={load_id}"
                )
        staging_folder.delete()

    job.add_parts("land", {"changes": feed.rows}, ingest_batch)


def route_children(job: StreamJob, children_df: DataFrame, sink: BatchWriter) -> None:
    """Route each child change to its parents and write the result to `sink`."""
    _add_incremental_stage(
        job,
        "route",
        children_df,
        "parent_key",
        lambda df, timeline: route(df, timeline=timeline),
        sink,
    )


def emit_effective_changes(
    job: StreamJob, changes_df: DataFrame, sink: BatchWriter
) -> None:
    """Filter out no-op changes and write the rest to `sink`."""
    _add_incremental_stage(job, "filter", changes_df, "row", effective, sink)


def mirror(job: StreamJob, changes_df: DataFrame, folder: Folder) -> KeyedTable:
    """Maintain a replica of the source table. Tolerates out-of-order and duplicate changes."""
    table = KeyedTable(folder, ["key"], order="seq", live="op = 'UPSERT'")
    job.add(
        "mirror",
        changes_df,
        lambda batch_df, batch_id: table.merge(get_latest_records(batch_df), batch_id),
    )
    return table


def _add_incremental_stage(
    job: StreamJob,
    stage: str,
    changes_df: DataFrame,
    state_col: str,
    operator: Callable[[DataFrame, Timeline], DataFrame],
    sink: BatchWriter,
) -> None:
    """Add a stage that runs a batch operator with each key's previous change and last upserted `state_col` as state."""
    state = Memory(
        job,
        stage,
        "previous",
        changes_df.select("key", "seq", "changed_at", "op", state_col).schema,
    )

    def process_batch(batch: MicroBatch) -> None:
        in_order_df = filter_in_order_changes(
            batch,
            batch["changes"],
            "changes",
            "previous",
            job.quarantine(f"late-{stage}"),
        )
        combined_df, timeline = union_with_state(batch, in_order_df, "previous")
        result_df = (
            operator(combined_df, timeline).filter("NOT recalled").drop("recalled")
        )
        batch.write(
            (state.save, compute_next_state(combined_df, state_col)), (sink, result_df)
        )

    job.add_parts(
        stage,
        {"changes": changes_df, "previous": state.recall(changes_df)},
        process_batch,
    )
