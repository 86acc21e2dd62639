"""JSON serialization and deserialization of typed values, for JSON that this library writes itself."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from kinfold.functions.sql import literal, quoted, struct_of

LOSSLESS_JSON_OPTIONS = """map(
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timeZone', 'UTC')"""


def to_json_text(value: str) -> str:
    """Serialize `value` as compact JSON, keeping null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def to_wire_fields(row: str, schema: StructType) -> dict[str, str]:
    """Return a row's fields in wire format: timestamps at any depth become epoch milliseconds, rounded down."""
    return _transform_timestamp_fields(row, schema, "unix_millis", 0)


def to_wire_schema(data_type: DataType) -> DataType:
    """Return the wire-format equivalent of `data_type`, as produced by `to_wire_fields`."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_wire_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_wire_schema(data_type.elementType))
    return LongType() if data_type == TimestampType() else data_type


def from_wire(value: str, data_type: DataType) -> str:
    """Convert a value of type `to_wire_schema(data_type)` back to `data_type`."""
    return _transform_timestamps(value, data_type, "timestamp_millis", 0)


def serialize_value(value: str) -> str:
    """Serialize any value, including null, to a string that `deserialize_value` can restore.

    Python code can store and forward the string without pandas coercing integers to floats or nulls
    to NaN.
    """
    return f"to_json(array({value}), {LOSSLESS_JSON_OPTIONS})"


def deserialize_value(serialized: str, data_type: DataType) -> str:
    """Deserialize a value written by `serialize_value`."""
    return f"get({deserialize_array(serialized, data_type)}, 0)"


def deserialize_array(serialized: str, data_type: DataType) -> str:
    """Deserialize the output of `concat_serialized` into an array of values."""
    array_type = (
        f'{{"type": "array", "elementType": {data_type.json()}, "containsNull": true}}'
    )
    return f"from_json({serialized}, {literal(array_type)}, {LOSSLESS_JSON_OPTIONS})"


def concat_serialized(serialized_values) -> str:
    """Concatenate `serialize_value` results into one JSON array, in order. Operates on Python strings, not SQL."""
    return "[" + ",".join(value[1:-1] for value in serialized_values) + "]"


def _transform_timestamps(
    value: str, data_type: DataType, sql_function: str, depth: int
) -> str:
    """Recursively apply `sql_function` to `value` wherever `data_type` has a timestamp."""
    if to_wire_schema(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        return f"IF({value} IS NULL, NULL, {struct_of(_transform_timestamp_fields(value, data_type, sql_function, depth))})"
    if isinstance(data_type, ArrayType):
        element = f"_part{depth}"
        return f"transform({value}, {element} -> {_transform_timestamps(element, data_type.elementType, sql_function, depth + 1)})"
    return f"{sql_function}({value})"


def _transform_timestamp_fields(
    row: str, schema: StructType, sql_function: str, depth: int
) -> dict[str, str]:
    return {
        f.name: _transform_timestamps(
            f"{row}.{quoted(f.name)}", f.dataType, sql_function, depth
        )
        for f in schema
    }
