"""Shared decoder steps for parsing a message and extracting its key and rows.

A *part* is "key" or "value". `parse_message_part` adds the intermediate columns `<part>_json` and `<part>_head`, and
the functions that return SQL strings build expressions over those columns.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinfold.functions.json_flat import UNESCAPED_CHARS_PATTERN, FlatObjectParser
from kinfold.functions.json_values import (
    conform_to_schema,
    matches_schema,
    is_missing_or_null,
    variant_struct_type,
)
from kinfold.functions.sql import all_of, literal, quoted, struct_of
from kinfold.operators.frames import extend
from kinfold.records import EVENT_TYPE_FIELD, PAYLOAD_FIELD, TAG_FIELD, RecordType

VARIANT_MAP_TYPE = "MAP<STRING, VARIANT>"
IS_TOMBSTONE = "(msg_value IS NULL OR (value_head IS NULL AND is_variant_null(variant_get(value_json, '$[0]'))))"


def parse_message_part(
    messages: DataFrame, part: str, unless: str = "false"
) -> DataFrame:
    """Parse the message key or value as JSON. `<part>_head` holds its tag and payload, or null for non-objects.

    Both intermediate columns are null for messages that match the SQL condition `unless`.
    """
    # Spark's parser ignores anything after the first JSON value. To reject trailing content, wrap the text in
    # an array followed by its checksum, then verify that the checksum is parsed as the second element.
    json_column = f"{part}_json"
    checksum = f"crc32(CAST(msg_{part} AS BINARY))"
    wrapped_json = f"IF({unless}, NULL, concat('[', msg_{part}, ',', {checksum}, ']'))"
    parsed_df = extend(messages, **{json_column: f"try_parse_json({wrapped_json})"})
    is_valid = f"try_variant_get({json_column}, '$[1]', 'BIGINT') = {checksum} AND is_valid_utf8(msg_{part})"
    parsed_df = extend(
        parsed_df, **{json_column: f"IF({is_valid}, {json_column}, NULL)"}
    )
    return extend(
        parsed_df,
        **{
            f"{part}_head": extract_member(
                part, variant_struct_type(TAG_FIELD, PAYLOAD_FIELD)
            )
        },
    )


def parse_with_fast_path(
    messages: DataFrame, part: str, flat_parser: FlatObjectParser
) -> DataFrame:
    """Add `<part>_flat` using `FlatObjectParser.read`, falling back to `parse_message_part` where it is null."""
    tokens_column, read_column, flat_column = (
        f"{part}_{suffix}" for suffix in ("tokens", "read", "flat")
    )
    if not flat_parser.is_possible:
        return parse_message_part(
            extend(messages, **{flat_column: flat_parser.absent()}), part
        )
    for column, expr in {
        tokens_column: flat_parser.tokens(f"msg_{part}"),
        read_column: flat_parser.read(tokens_column),
    }.items():
        messages = messages.selectExpr("*", _with_optimizer_barrier({column: expr}))
    messages = extend(
        messages,
        **{
            flat_column: f"IF({flat_parser.is_whole(tokens_column, read_column)}, {read_column}, NULL)"
        },
    )
    return parse_message_part(messages, part, unless=f"{flat_column} IS NOT NULL")


def read_key(messages: DataFrame, key_schema: StructType) -> DataFrame:
    """Drop messages with a null key, and add `_key_form` and `_key`, which is null if the key cannot be decoded."""
    parsed_df = parse_with_fast_path(
        messages.filter("msg_key IS NOT NULL"),
        "key",
        FlatObjectParser(key_schema, {TAG_FIELD: UNESCAPED_CHARS_PATTERN}),
    )
    parsed_df = extend(parsed_df, key_members=body("key", VARIANT_MAP_TYPE))
    parsed_df = extend(
        parsed_df,
        key_row=f"coalesce(key_flat.row, {conform_to_schema('key_members', key_schema)})",
    )
    is_valid = f"{all_not_null('key_row', key_schema.names)} AND (key_flat IS NOT NULL OR {_has_only_key_members(key_schema)})"
    form_expr = f"""CASE WHEN key_flat.enveloped THEN 'envelope'
        WHEN key_flat IS NOT NULL THEN IF(key_flat.{TAG_FIELD} IS NULL, 'bare', 'tagged')
        WHEN key_head IS NULL THEN 'other' WHEN key_head.{TAG_FIELD} IS NOT NULL THEN 'tagged'
        WHEN key_head.{PAYLOAD_FIELD} IS NOT NULL THEN 'envelope' ELSE 'bare' END"""
    return select_output_columns(
        parsed_df,
        messages,
        _key_form=form_expr,
        _key=f"IF({is_valid}, {_build_typed_key(key_schema)}, NULL)",
    )


def read_key_compat(messages: DataFrame, record_type: RecordType) -> DataFrame:
    """Drop messages with a null key, and add `_key` and `_key_fits` by the legacy rules, which can accept a null `_key`."""
    # A valid tagged key has no payload, so the payload alone determines which object to read.
    payload_missing = is_payload_missing("key")
    members_expr = f"IF({payload_missing}, {extract_member('key', VARIANT_MAP_TYPE)}, {extract_member('key', VARIANT_MAP_TYPE, PAYLOAD_FIELD)})"
    parsed_df = extend(
        parse_message_part(messages.filter("msg_key IS NOT NULL"), "key"),
        key_members=members_expr,
    )
    parsed_df = extend(
        parsed_df, key_row=conform_to_schema("key_members", record_type.key)
    )
    schema_matches = matches_schema("key_members", "key_row", record_type.key)
    parsed_df = extend(
        parsed_df,
        body_fits=f"{schema_matches} AND {_has_only_key_members(record_type.key)}",
    )
    is_usable = f"body_fits AND ({has_tag('key', record_type.key_tag)} OR NOT {payload_missing})"
    key_expr = f"IF({is_usable}, {_build_typed_key(record_type.key)}, NULL)"
    return select_output_columns(
        parsed_df, messages, _key=key_expr, _key_fits=f"body_fits OR {payload_missing}"
    )


def read_row(
    parsed_df: DataFrame, prefix: str, members_expr: str, schema: StructType
) -> DataFrame:
    """Convert the object `members_expr`, whose type comes from `row_members_type`, to a typed row.

    Adds `<prefix>_members`, `<prefix>_row` and `<prefix>_op`, which is null unless all members match the schema.
    """
    members_column = f"{prefix}_members"
    row_column = f"{prefix}_row"
    event_type = (
        f"coalesce(CAST({members_column}.{EVENT_TYPE_FIELD} AS STRING), 'UPSERT')"
    )
    op_expr = f"IF({matches_schema(members_column, row_column, schema)} AND {event_type} IN ('UPSERT', 'DELETE'), {event_type}, NULL)"
    for column, expr in {
        members_column: members_expr,
        row_column: conform_to_schema(members_column, schema),
        f"{prefix}_op": op_expr,
    }.items():
        parsed_df = parsed_df.selectExpr("*", _with_optimizer_barrier({column: expr}))
    return parsed_df


def select_output_columns(
    parsed_df: DataFrame, messages: DataFrame, /, **columns: str
) -> DataFrame:
    """Select the columns of `messages` plus the given columns, dropping the intermediate ones."""
    return parsed_df.selectExpr(
        *map(quoted, messages.columns), _with_optimizer_barrier(columns)
    )


def row_members_type(record_type: RecordType) -> str:
    """Return the SQL type used to extract a record's fields and event type from a JSON object."""
    return variant_struct_type(
        *dict.fromkeys([EVENT_TYPE_FIELD, *record_type.row.names])
    )


def extract_member(part: str, sql_type: str, *path: str) -> str:
    """Return SQL that extracts `path` from the part as `sql_type`, or null if it is missing or cannot be cast."""
    return f"try_variant_get({part}_json, {literal('.'.join(['$[0]', *path]))}, {literal(sql_type)})"


def body(part: str, sql_type: str) -> str:
    """Return SQL for the payload if the part is an envelope, or for the object itself otherwise."""
    return f"IF({is_envelope(part)}, {extract_member(part, sql_type, PAYLOAD_FIELD)}, {extract_member(part, sql_type)})"


def is_envelope(part: str) -> str:
    return (
        f"({part}_head.{PAYLOAD_FIELD} IS NOT NULL AND {part}_head.{TAG_FIELD} IS NULL)"
    )


def is_payload_missing(part: str) -> str:
    """Return a SQL predicate that checks whether the part is an object with a missing or null payload."""
    return f"({part}_head IS NOT NULL AND {is_missing_or_null(f'{part}_head.{PAYLOAD_FIELD}')})"


def has_tag(part: str, tag: str) -> str:
    return f"(CAST({part}_head.{TAG_FIELD} AS STRING) <=> {literal(tag)})"


def all_not_null(row_expr: str, field_names: Iterable[str]) -> str:
    return all_of(f"{row_expr}.{quoted(name)} IS NOT NULL" for name in field_names)


def build_key(row_expr: str, source_fields: Mapping[str, str]) -> str:
    """Return SQL that builds a key from row fields: the field itself for a simple key, a struct for a composite key."""
    key_exprs = {
        name: f"{row_expr}.{quoted(source)}" for name, source in source_fields.items()
    }
    return (
        struct_of(key_exprs) if len(key_exprs) > 1 else next(iter(key_exprs.values()))
    )


def _build_typed_key(key_schema: StructType) -> str:
    return build_key("key_row", {name: name for name in key_schema.names})


def _has_only_key_members(key_schema: StructType) -> str:
    known_member_count = " + ".join(
        f"IF(key_members.{quoted(name)} IS NULL, 0, 1)"
        for name in [TAG_FIELD, *key_schema.names]
    )
    return f"size(key_members) = {known_member_count}"


def _with_optimizer_barrier(columns: Mapping[str, str]) -> str:
    """Wrap column expressions in a single-row generator so the optimizer cannot inline them downstream.

    Otherwise predicate pushdown would copy the expressions into later filters, re-parsing each message for
    every field, and codegen would emit the whole decoder as one method, too large for the JVM to compile.
    """
    return f"inline(array({struct_of(columns)}))"
