"""Job that repairs documents built from an incomplete message history."""

from pyspark.sql import DataFrame

from kinfold.jobs.publish import publish
from kinfold.operators.changes import get_latest_records
from kinfold.operators.decode import (
    decode_images,
    decode_mixed,
    malformed,
    select_valid_changes,
    clear_decoded_text,
)
from kinfold.operators.diff import corrections
from kinfold.operators.documents import select_affected_history, build_documents
from kinfold.operators.frames import extend, union_by_name, union_with_label
from kinfold.records import DocumentType, RecordType
from kinfold.sources.batch_log import BatchLog
from kinfold.sources.storage import Folder
from kinfold.sources.tables import map_concurrently, materialize, replace_table
from kinfold.sources.topics import Topic, require_distinct_names


def repair_documents(
    parent_topic: Topic,
    child_topic: Topic,
    document_type: DocumentType,
    output_dir: Folder,
) -> DataFrame:
    """Recover malformed messages with usable before and after images and replay them at their original `seq`.

    Only potentially affected documents are rebuilt, with and without the recovered changes. The differences are returned
    and appended as keyed records to the `corrections` log under `output_dir`, skipping any that match the latest record
    for their key. The `quarantine` table is overwritten with the messages that could not be recovered.
    """
    require_distinct_names(parent_topic, child_topic)
    results = map_concurrently(
        _recover_changes,
        [parent_topic.read(), child_topic.read()],
        [document_type.parent, document_type.child],
    )
    histories, recovered_dfs, unrecoverable_dfs = zip(*results)
    replace_table(
        union_with_label(
            "topic", dict(zip([parent_topic.name, child_topic.name], unrecoverable_dfs))
        ),
        output_dir / "quarantine",
    )

    affected_histories = select_affected_history(*histories, *recovered_dfs)
    original_documents = build_documents(
        *(changes.filter("NOT recovered") for changes in affected_histories)
    )
    corrections_df = materialize(
        corrections(original_documents, build_documents(*affected_histories))
    )
    publish(
        corrections_df,
        document_type,
        lambda records: _append_new_records(
            records, BatchLog(output_dir / "corrections")
        ),
    )
    return corrections_df


def _recover_changes(
    messages: DataFrame, record: RecordType
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a topic's full history with a `recovered` flag, the recovered changes, and the unrecoverable messages."""
    decoded_df = materialize(clear_decoded_text(decode_mixed(messages, record)))
    malformed_df = malformed(decoded_df)
    recovered_df = materialize(
        select_valid_changes(decode_images(malformed_df, record))
    )
    history_df = union_by_name(
        [
            extend(select_valid_changes(decoded_df), recovered="false"),
            extend(recovered_df, recovered="true"),
        ]
    )
    return history_df, recovered_df, malformed_df.join(recovered_df, "seq", "anti")


def _append_new_records(records: DataFrame, log: BatchLog) -> None:
    last_batch_id = log.last_batch()
    if last_batch_id >= 0:
        published_df = get_latest_records(
            log.folder.spark.read.parquet(log.folder.path), ["msg_key"], "batch"
        )
        is_duplicate = (
            records.msg_key == published_df.msg_key
        ) & records.msg_value.eqNullSafe(published_df.msg_value)
        records = records.join(published_df, is_duplicate, "anti")
    log.append(records, last_batch_id + 1)
