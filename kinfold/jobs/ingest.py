"""Ingestion jobs that validate raw topics and persist their contents."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from kinfold.operators.changes import to_snapshot
from kinfold.operators.decode import (
    select_changes_by_type,
    decode_documents,
    decode_keys,
    decode_mixed,
    decode_mixed_compat,
    decode_tagged,
    fail_on_malformed,
    malformed,
    select_valid_changes,
    clear_decoded_text,
)
from kinfold.operators.frames import union_with_label
from kinfold.records import DocumentType, RecordType
from kinfold.sources.storage import Folder
from kinfold.sources.tables import (
    map_concurrently,
    materialize,
    replace_table,
    write_table,
    write_tables,
)
from kinfold.sources.topics import Topic, require_distinct_names

Decoder = Callable[[DataFrame, RecordType], DataFrame]


def decoder(*, compat: bool = False, strict: bool = False) -> Decoder:
    """Return a decoder for mixed logs. `compat` selects the legacy rules, and `strict` fails on malformed messages."""
    decode = decode_mixed_compat if compat else decode_mixed
    return (
        (lambda messages, record_type: fail_on_malformed(decode(messages, record_type)))
        if strict
        else decode
    )


def write_quarantine(
    decoded_by_topic: Mapping[str, DataFrame], quarantine_dir: Folder
) -> DataFrame:
    """Overwrite the quarantine table with each topic's malformed messages and return the written table."""
    return replace_table(
        union_with_label(
            "topic", {name: malformed(df) for name, df in decoded_by_topic.items()}
        ),
        quarantine_dir,
    )


def persist_and_quarantine(
    decoded_by_topic: Mapping[str, DataFrame], quarantine_dir: Folder
) -> list[DataFrame]:
    """Materialize decoded logs so that each message is parsed only once, and quarantine the malformed messages."""
    persisted_dfs = map_concurrently(
        materialize, [clear_decoded_text(df) for df in decoded_by_topic.values()]
    )
    write_quarantine(dict(zip(decoded_by_topic, persisted_dfs)), quarantine_dir)
    return persisted_dfs


def read_changes(
    parent_topic: Topic,
    child_topic: Topic,
    document_type: DocumentType,
    quarantine_dir: Folder,
    decode: Decoder = decode_mixed,
) -> list[DataFrame]:
    """Read valid changes from the parent and child topics, writing malformed messages to `quarantine_dir`."""
    require_distinct_names(parent_topic, child_topic)
    decoded_by_topic = {
        parent_topic.name: decode(parent_topic.read(), document_type.parent),
        child_topic.name: decode(child_topic.read(), document_type.child),
    }
    return [
        select_valid_changes(df)
        for df in persist_and_quarantine(decoded_by_topic, quarantine_dir)
    ]


def read_document_changes(
    topic: Topic, document_type: DocumentType, quarantine_dir: Folder
) -> DataFrame:
    """Read valid changes from a topic of full documents, writing malformed messages to `quarantine_dir`."""
    (decoded_df,) = persist_and_quarantine(
        {topic.name: decode_documents(topic.read(), document_type)}, quarantine_dir
    )
    return select_valid_changes(decoded_df)


def split_topic(
    topic: Topic, record_types: Mapping[str, RecordType], output_dir: Folder
) -> dict[str, DataFrame]:
    """Split a topic of tagged records into one change table per record type, plus a `rejected` table."""
    decoded_df = materialize(
        clear_decoded_text(decode_tagged(topic.read(), record_types)).dropDuplicates(
            ["seq"]
        )
    )
    tables = {
        name: select_changes_by_type(decoded_df, name, record_type)
        for name, record_type in record_types.items()
    }
    return write_tables(tables | {"rejected": malformed(decoded_df)}, output_dir)


def compact_topic(
    topic: Topic, record_type: RecordType, output_dir: Folder, quarantine_dir: Folder
) -> DataFrame:
    """Write each key's latest valid message unchanged, unless it is a tombstone. Return the rows with their `key`."""
    decoded_df = materialize(
        decode_mixed(topic.read(), record_type).drop("row", "parent_key")
    )
    write_quarantine({topic.name: decoded_df}, quarantine_dir)
    compacted_df = to_snapshot(decoded_df.filter("error IS NULL")).select(
        "seq", "sent_at", "msg_key", "msg_value"
    )
    return decode_keys(write_table(compacted_df, output_dir), record_type)
