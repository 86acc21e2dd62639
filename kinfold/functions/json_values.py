"""Strict casting of parsed JSON (variant values) to typed fields.

`from_json` returns null for missing fields, type mismatches and malformed JSON alike, so corrupt records
would look valid. These expressions distinguish those cases: a field is cast only from the formats that
producers are known to use, and `matches_schema` checks that every provided value was cast successfully.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from kinfold.functions.sql import all_of, let, quoted, struct_of, utc_date

# Accepted formats for numbers and timestamps encoded as JSON strings.
INTEGER_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"T\d\d:\d\d:\d\d(\.\d{1,3})?"
TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# The start of year 1 and the end of year 9999, in epoch milliseconds.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# The type that Spark reports for a JSON integer wider than 64 bits.
WIDE_INTEGER_TYPE_PATTERN = r"^DECIMAL\((19|[23][0-9]),0\)"


def variant_struct_type(*names: str) -> str:
    """Return the DDL struct type that extracts the named fields of a JSON object as raw variants."""
    return "STRUCT<" + ", ".join(f"{quoted(name)}: VARIANT" for name in names) + ">"


def is_missing_or_null(value: str) -> str:
    """Return a predicate that is true if a field is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def json_type(value: str) -> str:
    """Return the JSON type of a value: null, boolean, number, string, array or object."""
    return f"""coalesce(try_element_at(
        map('VOID', 'null', 'BOOL', 'boolean', 'STRI', 'string', 'ARRA', 'array', 'OBJE', 'object'),
        left(schema_of_variant({value}), 4)), 'number')"""


def cast_variant(value: str, data_type: DataType, depth: int = 0) -> str:
    """Cast a JSON value to `data_type`, returning null if it is missing, JSON null or cannot be cast.

    An array or object is cast only if all its values can be. `depth` keeps nested lambda variable names unique.
    """
    match data_type:
        case IntegralType():
            return _cast_integer(value, data_type.simpleString())
        case DoubleType() | DecimalType():
            return _cast_number(value, data_type.simpleString())
        case FloatType():
            return let(
                "_float",
                f"FLOAT({_cast_number(value, 'DOUBLE')})",
                "IF(abs(_float) < FLOAT('inf'), _float, NULL)",
            )
        case StringType():
            return _cast_string(value)
        case TimestampType():
            return _cast_timestamp(value)
        case DateType():
            return let("_instant", _cast_timestamp(value), utc_date("_instant"))
        case BooleanType():
            return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"
        case ArrayType() | StructType():
            return f"IF({is_missing_or_null(value)}, NULL, {_cast_nested(value, data_type, depth + 1)})"
    raise TypeError(f"JSON fields cannot be converted to {data_type.simpleString()}")


def conform_to_schema(raw_fields: str, schema: StructType, depth: int = 0) -> str:
    """Cast the fields of a JSON object to a struct with the given `schema`."""
    return struct_of(
        {
            f.name: cast_variant(f"{raw_fields}.{quoted(f.name)}", f.dataType, depth)
            for f in schema
        }
    )


def matches_schema(raw_fields: str, row: str, schema: StructType) -> str:
    """Return a predicate that is true if `raw_fields` is an object and `conform_to_schema` lost no values in `row`."""
    cast_checks = (
        f"{row}.{name} IS NOT NULL OR {is_missing_or_null(f'{raw_fields}.{name}')}"
        for name in map(quoted, schema.names)
    )
    return all_of([f"{raw_fields} IS NOT NULL", *cast_checks])


def parse_timestamp(millis: str, iso_string: str) -> str:
    """Parse epoch milliseconds, falling back to an ISO string. Null if neither is a timestamp in years 1 to 9999."""
    zoned_timestamp = f"try_cast({iso_string} AS TIMESTAMP_LTZ)"
    return rf"""CASE
        WHEN {_is_in_timestamp_range(millis)} THEN timestamp_millis({millis})
        WHEN {iso_string} RLIKE r'{DATE_PATTERN}{TIME_PATTERN}{TIMEZONE_PATTERN}\z'
            THEN IF({_is_in_timestamp_range(f"unix_millis({zoned_timestamp})")}, {zoned_timestamp}, NULL)
        WHEN {iso_string} RLIKE r'{DATE_PATTERN}{TIME_PATTERN}\z' THEN try_cast({iso_string} || 'Z' AS TIMESTAMP_LTZ)
        WHEN {iso_string} RLIKE r'{DATE_PATTERN}\z' THEN try_cast({iso_string} || 'T00:00:00Z' AS TIMESTAMP_LTZ) END"""


def _cast_nested(value: str, data_type: ArrayType | StructType, depth: int) -> str:
    raw_var, typed_var, element_var = (
        f"_{name}{depth}" for name in ("sent", "kept", "part")
    )
    if isinstance(data_type, StructType):
        raw_type = variant_struct_type(*data_type.names)
        converted = conform_to_schema(raw_var, data_type, depth)
        is_lossless = matches_schema(raw_var, typed_var, data_type)
    else:
        raw_type = "ARRAY<VARIANT>"
        converted = f"transform({raw_var}, {element_var} -> {cast_variant(element_var, data_type.elementType, depth)})"
        is_lossless = f"size(array_compact({typed_var})) = size(filter({raw_var}, {element_var} -> NOT {is_missing_or_null(element_var)}))"
    return let(
        raw_var,
        f"try_cast({value} AS {raw_type})",
        let(typed_var, converted, f"IF({is_lossless}, {typed_var}, NULL)"),
    )


def _cast_integer(value: str, sql_type: str) -> str:
    # Cast doubles via decimal because a direct cast saturates at the bounds of the 64-bit range.
    variant_type = f"schema_of_variant({value})"
    string_value = f"CAST({value} AS STRING)"
    return f"""CASE
        WHEN left({variant_type}, 3) IN ('BIG', 'DEC') THEN try_cast({value} AS {sql_type})
        WHEN {variant_type} = 'DOUBLE' THEN try_cast(try_cast({value} AS DECIMAL(38, 18)) AS {sql_type})
        WHEN {string_value} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({string_value} AS {sql_type}) END"""


def _cast_number(value: str, sql_type: str) -> str:
    return f"""IF(
        left(schema_of_variant({value}), 3) IN ('BIG', 'DEC', 'DOU')
            OR CAST({value} AS STRING) RLIKE r'{NUMBER_PATTERN}',
        try_cast({value} AS {sql_type}), NULL)"""


def _cast_string(value: str) -> str:
    variant_type = f"schema_of_variant({value})"
    return f"""IF(
        {variant_type} IN ('STRING', 'BIGINT') OR {variant_type} RLIKE r'{WIDE_INTEGER_TYPE_PATTERN}', CAST({value} AS STRING), NULL)"""


def _cast_timestamp(value: str) -> str:
    return parse_timestamp(_cast_integer(value, "BIGINT"), f"CAST({value} AS STRING)")


def _is_in_timestamp_range(millis: str) -> str:
    return f"({millis}) BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS}"
