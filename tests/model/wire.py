"""Reference decoder for the JSON wire format, operating on one message at a time."""

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ORDER_FIELDS = {
    "id": "bigint",
    "ordernumber": "string",
    "orderdate": "timestamp",
    "orderstatus": "string",
}
LINE_FIELDS = {
    "id": "bigint",
    "order_id": "bigint",
    "product": "string",
    "price": "double",
    "quantity": "int",
}
TOPIC_TYPES = {
    "order_topic": ("shop.Order", ORDER_FIELDS),
    "line_topic": ("shop.OrderLine", LINE_FIELDS),
}
ORIGIN_FIELDS = {"id": "int", "tags": ["string"]}
COMPLEX_TOPIC_TYPES = {
    "order_topic": (
        "shop.Order",
        ORDER_FIELDS | {"orderdate": "date", "origin": ORIGIN_FIELDS},
    ),
    "line_topic": (
        "shop.OrderLine",
        LINE_FIELDS | {"price": "money", "discount": "float", "origin": ORIGIN_FIELDS},
    ),
}
INVALID_JSON = object()


def parse_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID_JSON


def is_object(value):
    return isinstance(value, dict)


def is_number(value):
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool)


def form(value):
    if not is_object(value):
        return "other"
    return (
        "tagged" if "_class" in value else "envelope" if "payload" in value else "bare"
    )


def body(value):
    return value["payload"] if form(value) == "envelope" else value


def cast_value(value, data_type):
    """Cast a JSON value to `data_type`, raising ValueError if the cast fails."""
    text = value if isinstance(value, str) else ""
    int_value = (
        int(value) if is_number(value) or re.fullmatch("-?[0-9]+", text) else None
    )
    if value is None:
        return None
    if data_type in ("int", "bigint") and int_value is not None:
        bound = 2 ** (31 if data_type == "int" else 63)
        if -bound <= int_value < bound:
            return int_value
    if data_type == "double" and (
        is_number(value) or (text == text.strip() and is_number(parse_json(text)))
    ):
        return float(value)
    if data_type == "string" and (isinstance(value, str) or type(value) is int):
        return str(value)
    if data_type == "money" and abs(cast_value(value, "double")) < 1e17:
        if (
            abs(rounded := Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
            < 10**16
        ):
            return rounded
    if data_type == "float" and abs(number := cast_value(value, "double")) <= float(
        np.finfo(np.float32).max
    ):
        return float(np.float32(number))
    if data_type == "date":
        return cast_value(value, "timestamp").date()
    if isinstance(data_type, list) and isinstance(value, list):
        return [cast_value(element, *data_type) for element in value]
    if isinstance(data_type, dict) and is_object(value):
        return {
            name: cast_value(value.get(name), field_type)
            for name, field_type in data_type.items()
        }
    if data_type == "timestamp":
        try:
            if int_value is not None:
                return EPOCH + timedelta(milliseconds=int_value)
            if re.fullmatch(
                r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)?)?",
                text,
                re.ASCII,
            ):
                timestamp = datetime.fromisoformat(text)
                return timestamp.replace(
                    tzinfo=timestamp.tzinfo or timezone.utc
                ).astimezone(timezone.utc)
        except OverflowError:
            pass
    raise ValueError(f"{value!r} is no {data_type}")


def cast_row(obj, fields):
    """Cast `obj` to a typed row, or return None if it is not a JSON object or any field fails to cast."""
    try:
        return (
            {
                name: cast_value(obj.get(name), data_type)
                for name, data_type in fields.items()
            }
            if is_object(obj)
            else None
        )
    except ValueError:
        return None


def decode_row(obj, fields):
    """Return (op, row), or None if `obj` does not match the schema or has an unknown `eventType`."""
    row = cast_row(obj, fields)
    if row is None or obj.get("eventType") not in (None, "UPSERT", "DELETE"):
        return None
    return ("DELETE", None) if obj.get("eventType") == "DELETE" else ("UPSERT", row)


def key_row(obj):
    return (
        cast_row(obj, {"id": "bigint"})
        if is_object(obj) and set(obj) <= {"id", "_class"}
        else None
    )


def decode_key(text):
    return (key_row(body(parse_json(text))) or {}).get("id")


def decode(key_text, text, tag, fields):
    """Decode a message into (key, op, row, error) using the corrected (non-legacy) rules."""
    key = decode_key(key_text)
    value = None if text is None else parse_json(text)
    if key is None:
        return None, None, None, "bad_key"
    if value is None:
        return key, "TOMBSTONE", None, None
    if body(value) is None:
        return key, "DELETE", None, None
    if not is_object(body(value)):
        return key, None, None, "bad_json"
    if form(value) == "tagged" and value["_class"] != tag:
        return key, None, None, "bad_tag"
    op, row = decode_row(body(value), fields) or (None, None)
    if op is None:
        return key, None, None, "bad_field"
    if row and all(field is None for field in row.values()):
        return key, None, None, "no_fields"
    if row and row.get("order_id", 0) is None:
        return key, None, None, "no_order_id"
    return key, op, row, None


def decode_or_recover(key_text, text, tag, fields):
    """Like `decode`, but recover the change from a malformed envelope that has usable before/after images."""
    key, op, row, error = decode(key_text, text, tag, fields)
    payload = (
        parse_json(text)["payload"]
        if error and key is not None and form(parse_json(text)) == "envelope"
        else None
    )
    if is_object(payload) and {"before", "after"} & set(payload):
        after = cast_row(payload.get("after"), fields)
        if payload.get("op") == "d":
            return key, "DELETE", None, None
        if (
            payload.get("op") in ("c", "r", "u")
            and after
            and after.get("order_id", 0) is not None
        ):
            return key, "UPSERT", after, None
    return key, op, row, error


def fill_numeric_nulls(row, fields):
    numeric_fields = [
        name
        for name, data_type in fields.items()
        if data_type in ("int", "bigint", "double")
    ]
    return row and row | {name: row[name] or 0 for name in numeric_fields}


def decode_legacy_payload(value, fields):
    """Decode an envelope into (op, row) using the legacy rules, or return None if it is invalid."""
    if not is_object(value):
        return None
    return (
        ("DELETE", None)
        if value.get("payload") is None
        else decode_row(value["payload"], fields)
    )


def decode_compat(key_text, text, tag, fields):
    """Decode a message into (key, op, row, error) using the legacy rules."""
    parsed_key, key = parse_json(key_text), None
    if is_object(parsed_key):
        key = key_row(parsed_key) if parsed_key.get("_class") == "shop.Id" else None
        key = key or (
            {"id": None}
            if parsed_key.get("payload") is None
            else key_row(parsed_key["payload"])
        )
    value = None if text is None else parse_json(text)
    change = ("TOMBSTONE", None) if value is None else None
    if is_object(value):
        change = (
            value.get("_class") == tag and decode_row(value, fields)
        ) or decode_legacy_payload(value, fields)
    if not key or not change:
        return None, None, None, "error"
    return key["id"], change[0], fill_numeric_nulls(change[1], fields), None


def decode_document(key_text, text, *_):
    """Decode a message containing a full nested document into (key, op, row, error)."""
    key = decode_key(key_text)
    value = None if text is None else parse_json(text)
    if key is not None and value is None:
        return key, "TOMBSTONE", None, None
    if key is not None and is_object(value) and isinstance(value.get("children"), list):
        parent = cast_row(value.get("parent"), ORDER_FIELDS)
        children = [cast_row(child, LINE_FIELDS) for child in value["children"]]
        if parent and all(children):
            return key, "UPSERT", {"parent": parent, "children": children}, None
    return key, None, None, "error"
