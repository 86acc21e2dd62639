"""Decoders that convert keyed JSON logs to typed changes.

A key or value has one of three formats: an *envelope* holds its body in `payload` and has no tag, a
*tagged* object declares its type in `_class`, and any other object is *bare*. The decoders drop keyless
messages, keep all input columns of the rest, and add the change columns plus `error`. The error is null
for valid messages and otherwise holds the rejection reason, so malformed messages are not silently
dropped. Each JSON string is parsed once, in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from kinfold.functions.json_flat import UNESCAPED_CHARS_PATTERN, FlatObjectParser
from kinfold.functions.json_values import (
    conform_to_schema,
    matches_schema,
    variant_struct_type,
)
from kinfold.functions.sql import all_of, literal, quoted, struct_of
from kinfold.operators.frames import extend
from kinfold.operators.parsing import (
    VARIANT_MAP_TYPE,
    IS_TOMBSTONE,
    all_not_null,
    build_key,
    body,
    select_output_columns,
    has_tag,
    is_envelope,
    is_payload_missing,
    extract_member,
    parse_message_part,
    parse_with_fast_path,
    read_key,
    read_key_compat,
    read_row,
    row_members_type,
)
from kinfold.records import (
    EVENT_TYPE_FIELD,
    PAYLOAD_FIELD,
    TAG_FIELD,
    DocumentType,
    RecordType,
)


def decode_keys(messages: DataFrame, record: RecordType) -> DataFrame:
    """Add `key_form` and the typed `key`, which is null if the key is invalid.

    A key is valid if its body has all key fields, they cast to their types, and it has no other member except a tag.
    """
    return read_key(messages, record.key).withColumnsRenamed(
        {"_key_form": "key_form", "_key": "key"}
    )


def decode_mixed(
    messages: DataFrame, record: RecordType, *, keep_body: bool = False
) -> DataFrame:
    """Decode a log containing a mix of enveloped, tagged and bare messages.

    `keep_body` adds `body`, a map of the row's raw JSON members, including unknown ones.
    """
    flat_parser = FlatObjectParser(
        record.row,
        {TAG_FIELD: UNESCAPED_CHARS_PATTERN, EVENT_TYPE_FIELD: "UPSERT|DELETE"},
        spare=True,
    )
    if keep_body:
        parsed = extend(
            _parse_key_and_value(messages, record.key), value_flat=flat_parser.absent()
        )
    else:
        parsed = parse_with_fast_path(
            read_key(messages, record.key), "value", flat_parser
        )
    parsed = read_row(
        parsed, "sent", body("value", row_members_type(record)), record.row
    )
    parsed = extend(parsed, sent_row="coalesce(value_flat.row, sent_row)")
    op_sql = f"""CASE WHEN value_flat.emptied THEN 'DELETE'
        WHEN value_flat IS NOT NULL THEN coalesce(value_flat.{EVENT_TYPE_FIELD}, 'UPSERT')
        WHEN {IS_TOMBSTONE} THEN 'TOMBSTONE'
        WHEN {is_envelope("value")} AND is_variant_null(value_head.{PAYLOAD_FIELD}) THEN 'DELETE'
        ELSE sent_op END"""
    error_sql = f"""CASE WHEN _key IS NULL THEN 'bad_key'
        WHEN _op IS NULL AND sent_members IS NULL THEN 'bad_json'
        WHEN value_head.{TAG_FIELD} IS NOT NULL AND NOT {has_tag("value", record.tag)} THEN 'bad_tag'
        WHEN NOT value_flat.enveloped AND value_flat.{TAG_FIELD} <> {literal(record.tag)} THEN 'bad_tag'
        ELSE {_row_error_sql("_op", "sent_row", record)} END"""
    parsed = extend(extend(parsed, _op=op_sql), _error=error_sql)
    extra_columns = {"body": body("value", VARIANT_MAP_TYPE)} if keep_body else {}
    return select_output_columns(
        parsed, messages, **_build_change_columns(record, "sent_row"), **extra_columns
    )


def decode_mixed_compat(messages: DataFrame, record: RecordType) -> DataFrame:
    """Decode a mixed log using the legacy rules, for consumers that depend on them.

    An object is treated as a row only if it has the expected tag and all its fields cast successfully. Anything
    else is treated as an envelope, so bare and malformed rows become deletes and bare keys become null. Missing
    numeric fields default to 0.
    """
    parsed = parse_message_part(read_key_compat(messages, record), "value")
    parsed = extend(
        _read_payload(_read_if_tagged(parsed, "own", record), record),
        _op=f"""CASE WHEN {IS_TOMBSTONE} THEN 'TOMBSTONE' WHEN own_op IS NOT NULL THEN own_op
            WHEN {is_payload_missing("value")} THEN 'DELETE' ELSE inner_op END""",
        _sent="IF(own_op IS NULL, inner_row, own_row)",
    )
    parsed = extend(
        parsed,
        _row=_fill_numeric_nulls("_sent", record.row),
        _error="""CASE WHEN NOT _key_fits THEN 'bad_key'
            WHEN _op IS NULL THEN IF(inner_members IS NULL, 'bad_json', 'bad_field') END""",
    )
    return select_output_columns(
        parsed, messages, **_build_change_columns(record, "_row")
    )


def decode_plain(messages: DataFrame, record: RecordType) -> DataFrame:
    """Decode a log in which every value must be a tombstone or a row with the record's tag."""
    parsed = _read_if_tagged(_parse_key_and_value(messages, record.key), "own", record)
    error_sql = f"""CASE WHEN _key IS NULL THEN 'bad_key' WHEN _op = 'TOMBSTONE' THEN NULL
        WHEN value_head IS NULL THEN 'bad_json' WHEN own_members IS NULL THEN 'bad_tag'
        ELSE {_row_error_sql("_op", "own_row", record)} END"""
    parsed = extend(
        extend(parsed, _op=f"IF({IS_TOMBSTONE}, 'TOMBSTONE', own_op)"), _error=error_sql
    )
    return select_output_columns(
        parsed, messages, **_build_change_columns(record, "own_row")
    )


def decode_envelopes(messages: DataFrame, record: RecordType) -> DataFrame:
    """Decode the values of an envelope log using the legacy rules, ignoring keys.

    Only `payload` is read. A message without one is treated as a delete; use `has_payload` to distinguish
    it from an explicit delete. Missing numeric fields default to 0.
    """
    parsed = _read_payload(parse_message_part(messages, "value"), record)
    op_sql = f"CASE WHEN msg_value IS NULL THEN 'TOMBSTONE' WHEN {is_payload_missing('value')} THEN 'DELETE' ELSE inner_op END"
    return select_output_columns(
        extend(parsed, _op=op_sql),
        messages,
        op="_op",
        row=f"IF(_op = 'UPSERT', {_fill_numeric_nulls('inner_row', record.row)}, NULL)",
        has_payload=f"value_head.{PAYLOAD_FIELD} IS NOT NULL",
        error="IF(_op IS NULL, IF(inner_members IS NULL, 'bad_json', 'bad_field'), NULL)",
    )


def decode_tagged(
    messages: DataFrame, record_types: Mapping[str, RecordType]
) -> DataFrame:
    """Decode a log of plain rows of one or more types that share a key schema, dispatching on each value's tag.

    `record_type` holds the name of the message's type in `record_types`, and `<name>_row` holds its row.
    A message without a known tag, such as a tombstone, has no type and gets the error `untyped`.
    """
    key_schema = next(iter(record_types.values())).key
    if any(record.key != key_schema for record in record_types.values()):
        raise ValueError("the record types of one log must share a key schema")
    parsed = _parse_key_and_value(messages, key_schema)
    for name, record in record_types.items():
        parsed = _read_if_tagged(parsed, f"as_{name}", record)

    def build_tag_case(sql_for_type) -> str:
        cases = (
            f"WHEN {has_tag('value', record.tag)} THEN {sql_for_type(name)}"
            for name, record in record_types.items()
        )
        return f"CASE {' '.join(cases)} END"

    parsed = extend(
        parsed,
        _type=build_tag_case(literal),
        _op=build_tag_case(lambda name: f"as_{name}_op"),
    )
    row_error = build_tag_case(
        lambda name: _row_error_sql("_op", f"as_{name}_row", record_types[name])
    )
    parsed = extend(
        parsed,
        _error=f"CASE WHEN _key IS NULL THEN 'bad_key' WHEN _type IS NULL THEN 'untyped' ELSE {row_error} END",
    )
    row_columns = {
        f"{name}_row": f"IF(_error IS NULL AND as_{name}_op = 'UPSERT', as_{name}_row, NULL)"
        for name in record_types
    }
    return select_output_columns(
        parsed,
        messages,
        record_type="IF(_error IS NULL, _type, NULL)",
        key="_key",
        op="IF(_error IS NULL, _op, NULL)",
        **row_columns,
        error="_error",
    )


def select_changes_by_type(
    decoded: DataFrame, type_name: str, record: RecordType
) -> DataFrame:
    """Select the changes of one record type from the output of `decode_tagged`."""
    changes = decoded.filter(f"record_type = {literal(type_name)}").selectExpr(
        "seq", "sent_at AS changed_at", "key", "op", f"{type_name}_row AS row"
    )
    if not record.foreign_key:
        return changes
    return extend(
        changes,
        parent_key=f"IF(op = 'UPSERT', {build_key('row', record.foreign_key)}, NULL)",
    )


def decode_images(messages: DataFrame, record: RecordType) -> DataFrame:
    """Decode messages whose payload holds `before` and `after` images instead of a row.

    These come from a CDC connector running without its flattening transform. Other messages are dropped, as
    are those without a valid key. `previous_parent_key` is the foreign key of the `before` image, if any.
    """
    foreign_key_fields = list(record.foreign_key.values())
    parsed = extend(
        _parse_key_and_value(messages, record.key),
        images=extract_member(
            "value", variant_struct_type("before", "after", "op"), PAYLOAD_FIELD
        ),
        old=extract_member(
            "value", variant_struct_type(*record.row.names), PAYLOAD_FIELD, "before"
        ),
        new=extract_member(
            "value", variant_struct_type(*record.row.names), PAYLOAD_FIELD, "after"
        ),
    )
    parsed = extend(
        parsed,
        code="CAST(images.op AS STRING)",
        old_row=conform_to_schema("old", record.row),
        new_row=conform_to_schema("new", record.row),
    )
    # CDC operation codes: d = delete, c = create, r = snapshot read, u = update.
    op_sql = f"""CASE WHEN code = 'd' THEN 'DELETE'
        WHEN code IN ('c', 'r', 'u') AND {matches_schema("new", "new_row", record.row)}
            AND {all_not_null("new_row", foreign_key_fields)} THEN 'UPSERT' END"""
    decoded = select_output_columns(
        extend(extend(parsed, _op=op_sql), _error="IF(_op IS NULL, 'bad_image', NULL)"),
        messages,
        **_build_change_columns(record, "new_row"),
        previous_parent_key=(
            build_key("old_row", record.foreign_key) if foreign_key_fields else "NULL"
        ),
        has_images=f"{is_envelope('value')} AND (images.before IS NOT NULL OR images.after IS NOT NULL)",
    )
    return decoded.filter("has_images AND key IS NOT NULL").drop("has_images")


def decode_documents(messages: DataFrame, document_type: DocumentType) -> DataFrame:
    """Decode and validate a log of complete documents. Each change's `row` is a struct of parent and children."""
    parent = document_type.parent
    child = document_type.child
    parsed = extend(
        _parse_key_and_value(messages, parent.key),
        parent_members=extract_member(
            "value", variant_struct_type(*parent.row.names), "parent"
        ),
        child_members=extract_member(
            "value", f"ARRAY<{variant_struct_type(*child.row.names)}>", "children"
        ),
    )
    parsed = extend(
        parsed,
        parent=conform_to_schema("parent_members", parent.row),
        children=f"transform(child_members, sent -> {conform_to_schema('sent', child.row)})",
        _op=f"IF({IS_TOMBSTONE}, 'TOMBSTONE', 'UPSERT')",
    )
    children_valid_sql = f"zip_with(child_members, children, (sent, kept) -> {matches_schema('sent', 'kept', child.row)})"
    error_sql = f"""CASE WHEN _key IS NULL THEN 'bad_key' WHEN _op = 'TOMBSTONE' THEN NULL
        WHEN parent_members IS NULL OR child_members IS NULL THEN 'bad_json'
        WHEN NOT {matches_schema("parent_members", "parent", parent.row)} OR array_contains({children_valid_sql}, false)
            THEN 'bad_field' END"""
    return select_output_columns(
        extend(parsed, _error=error_sql),
        messages,
        **_build_change_columns(None, "struct(parent, children)"),
    )


def select_valid_changes(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the change columns of valid messages, followed by `extra_columns`."""
    parent_key = ["parent_key"] if "parent_key" in decoded.columns else []
    return decoded.filter("error IS NULL").selectExpr(
        "seq", "sent_at AS changed_at", "key", "op", "row", *parent_key, *extra_columns
    )


def malformed(decoded: DataFrame) -> DataFrame:
    """Return the distinct raw messages that failed to decode, with their rejection `reason`."""
    rejected = decoded.filter("error IS NOT NULL")
    return rejected.selectExpr(
        "seq", "sent_at", "error AS reason", "msg_key", "msg_value"
    ).distinct()


def fail_on_malformed(decoded: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a check that fails the query at the first malformed message."""
    raise_error_sql = (
        "raise_error(concat('malformed message at seq ', seq, ': ', error))"
    )
    return decoded.filter(f"IF(error IS NULL, true, {raise_error_sql})")


def clear_decoded_text(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid upserts, which make up most of a log and are redundant once decoded."""
    return extend(
        decoded,
        **{
            column: f"IF(op = 'UPSERT', NULL, {column})"
            for column in ("msg_key", "msg_value")
        },
    )


def _parse_key_and_value(messages: DataFrame, key_schema: StructType) -> DataFrame:
    return parse_message_part(read_key(messages, key_schema), "value")


def _read_payload(parsed: DataFrame, record: RecordType) -> DataFrame:
    return read_row(
        parsed,
        "inner",
        extract_member("value", row_members_type(record), PAYLOAD_FIELD),
        record.row,
    )


def _read_if_tagged(parsed: DataFrame, prefix: str, record: RecordType) -> DataFrame:
    members_sql = f"IF({has_tag('value', record.tag)}, {extract_member('value', row_members_type(record))}, NULL)"
    return read_row(parsed, prefix, members_sql, record.row)


def _row_error_sql(op: str, row: str, record: RecordType) -> str:
    all_fields_null = all_of(
        f"{row}.{quoted(name)} IS NULL" for name in record.row.names
    )
    null_foreign_key_cases = " ".join(
        f"WHEN {row}.{quoted(name)} IS NULL THEN {literal(f'no_{name}')}"
        for name in record.foreign_key.values()
    )
    return f"""CASE WHEN {op} IS NULL THEN 'bad_field' WHEN {op} <> 'UPSERT' THEN NULL
        WHEN {all_fields_null} THEN 'no_fields' {null_foreign_key_cases} END"""


def _fill_numeric_nulls(row: str, schema: StructType) -> str:
    values = {field.name: f"{row}.{quoted(field.name)}" for field in schema}
    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    return struct_of(
        values
        | {
            name: f"coalesce({values[name]}, CAST(0 AS {sql_type}))"
            for name, sql_type in numeric_types.items()
        }
    )


def _build_change_columns(record: RecordType | None, row: str) -> dict[str, str]:
    """Build a decoder's output column expressions from `row` and the intermediate columns `_key`, `_op` and `_error`."""
    is_upsert = "_error IS NULL AND _op = 'UPSERT'"
    columns = {
        "key": "_key",
        "op": "IF(_error IS NULL, _op, NULL)",
        "row": f"IF({is_upsert}, {row}, NULL)",
    }
    if record and record.foreign_key:
        columns["parent_key"] = (
            f"IF({is_upsert}, {build_key(row, record.foreign_key)}, NULL)"
        )
    return columns | {"error": "_error"}
