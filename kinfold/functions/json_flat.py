"""Fast path that parses flat JSON objects with a single regex match, several times faster than variant parsing.

An object is *flat* if it is on a single line, has no duplicate keys, and holds only nulls, short numbers or strings, in
any order. It may be the payload of a Kafka Connect envelope, in which case it may also be null. The regex accepts only
valid JSON and yields the same field values as `json_values`. Any other input requires the full parser.
"""

import re
from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from kinfold.functions.json_values import parse_timestamp
from kinfold.functions.sql import all_of, literal, quoted, struct_of
from kinfold.records import EVENT_TYPE_FIELD, PAYLOAD_FIELD, TAG_FIELD

# Larger inputs fall back to the full parser, which enforces its own limits.
MAX_BYTES = 32_768

COLON, COMMA = ": ?+", ", ?+"
UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
# Surrogate escapes are excluded from the fast path because they may be unpaired.
ESCAPED_CHARS_PATTERN = rf'{UNESCAPED_CHARS_PATTERN}(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}}){UNESCAPED_CHARS_PATTERN})*+'
STRING = f'"{ESCAPED_CHARS_PATTERN}"'
# Negative zero is excluded from the fast path because it keeps its sign only when quoted.
INTEGER_PATTERN = r"(?:-(?=[0.]*+[1-9]))?+(?:0|[1-9][0-9]{0,17}+)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]{1,18}+)?+"
SCALAR_PATTERN = f"(?:{STRING}|false|true|null|{NUMBER_PATTERN})"

# Shape markers for a bare object, an envelope, and an envelope with a null payload.
# Each consists of the colon after `payload`, if any, followed by the end of the input.
ALONE, ENVELOPE, EMPTIED = map(literal, ("}", ":}}", ":null}"))


class FlatObjectParser:
    """Builds SQL expressions that parse flat JSON objects with the fields of `schema`.

    `label_patterns` maps each allowed reserved field to a regex for its value. `spare` also allows one unknown field.
    """

    def __init__(
        self, schema: StructType, label_patterns: Mapping[str, str], spare: bool = False
    ):
        self._schema = schema
        self._labels = label_patterns
        self._spare = spare
        self._spellings = {
            name: [f'("(?:{pattern}))"'] for name, pattern in label_patterns.items()
        }
        self._spellings |= {field.name: _spellings(field.dataType) for field in schema}

    @property
    def is_possible(self) -> bool:
        """Whether every field has a supported flat type and a name that needs no escaping and is not reserved."""
        reserved = (TAG_FIELD, PAYLOAD_FIELD, EVENT_TYPE_FIELD, "schema")
        has_simple_names = all(
            re.fullmatch(r"\w+", name, re.ASCII) and name not in reserved
            for name in self._schema.names
        )
        return has_simple_names and all(self._spellings.values())

    def tokens(self, text: str) -> str:
        """Tokenize `text` into an array of the shape marker and each field's raw value (empty if missing or null)."""
        field_patterns, group_refs, group = [], [], 2
        for name, value_patterns in self._spellings.items():
            alternatives = "|".join(
                value_patterns if name in self._labels else [*value_patterns, "null"]
            )
            field_patterns.append(
                f'{name}"{COLON}{_match_once_pattern(group)}(?:{alternatives})'
            )
            group_refs.append(
                "".join(
                    f"${group + 1 + offset}" for offset in range(len(value_patterns))
                )
            )
            group += 1 + len(value_patterns)
        if self._spare:
            known_names = "|".join(
                [*self._spellings, TAG_FIELD, PAYLOAD_FIELD, EVENT_TYPE_FIELD]
            )
            field_patterns.append(
                f'(?!(?:{known_names})"){UNESCAPED_CHARS_PATTERN}"{COLON}{_match_once_pattern(group)}{SCALAR_PATTERN}'
            )
            group += 1
        envelope_prefix = rf'(?:\{{(?:"schema"{COLON}(?:{_connect_schema_pattern()}|null){COMMA})?+"{PAYLOAD_FIELD}"(:) ?+)?+'
        body = rf'\{{(?:"(?:{"|".join(field_patterns)})(?:{COMMA}(?=")|(?=\}})))++'
        pattern = rf"\A(?:{envelope_prefix}(?:{body}(\}}\}}?+\z)|(null\}}\z))|(?s:.*+))"
        replacement = "\n".join([f"$1${group}${group + 1}", *group_refs])
        tokens = f"split(regexp_replace({text}, {literal(pattern)}, {literal(replacement)}), '\\n')"
        return f"IF(octet_length({text}) <= {MAX_BYTES} AND is_valid_utf8({text}), {tokens}, NULL)"

    def read(self, tokens: str) -> str:
        """Return a struct of `enveloped`, `emptied` (null payload), the labels and `row`. Valid only if `is_whole`."""
        field_tokens = self._by_name(tokens)
        row = struct_of(
            {
                field.name: _cast_token(field_tokens[field.name], field.dataType)
                for field in self._schema
            }
        )
        labels = {name: _extract_string(field_tokens[name]) for name in self._labels}
        envelope_flags = {
            "enveloped": f"{tokens}[0] IN ({ENVELOPE}, {EMPTIED})",
            "emptied": f"{tokens}[0] = {EMPTIED}",
        }
        return struct_of({**envelope_flags, **labels, "row": row})

    def absent(self) -> str:
        """Return a null struct with the same fields as the result of `read`."""
        labels = dict.fromkeys(self._labels, "''")
        return f"IF(true, NULL, {struct_of({'enveloped': 'false', 'emptied': 'false', **labels, 'row': 'NULL'})})"

    def is_whole(self, tokens: str, parsed: str) -> str:
        """Return a predicate that is true if the input was a flat object and every field was cast successfully."""
        field_tokens = self._by_name(tokens)
        cast_checks = (
            f"{parsed}.row.{quoted(name)} IS NOT NULL OR {field_tokens[name]} = ''"
            for name in self._schema.names
        )
        return all_of([f"{parsed}.enveloped OR {tokens}[0] = {ALONE}", *cast_checks])

    def _by_name(self, tokens: str) -> dict[str, str]:
        return {
            name: f"{tokens}[{index}]" for index, name in enumerate(self._spellings, 1)
        }


def _match_once_pattern(group: int) -> str:
    """Return an empty capture group, numbered `group`, that fails if it has already matched."""
    return rf"((?!\{group}))"


def _connect_schema_pattern() -> str:
    optional_keys = ("optional", "name", "version", "doc", "default", "field")
    type_pattern = f'"type"{COLON}{STRING}'
    optional_pattern = "".join(
        f'(?:{COMMA}"{key}"{COLON}{SCALAR_PATTERN})?+' for key in optional_keys
    )
    fields_pattern = (
        rf"\[(?:\{{{type_pattern}{optional_pattern}\}}(?:{COMMA}(?=\{{)|(?=\])))*+\]"
    )
    return rf'\{{{type_pattern}(?:{COMMA}"fields"{COLON}{fields_pattern})?+{optional_pattern}\}}'


def _spellings(data_type: DataType) -> list[str]:
    """Return a single-group regex for each flat encoding of the type. String captures include the opening quote."""
    match data_type:
        case IntegralType():
            return [f"({INTEGER_PATTERN})", f'"({INTEGER_PATTERN})"']
        case DoubleType():
            return [f"({NUMBER_PATTERN})", f'"({NUMBER_PATTERN})"']
        case StringType():
            return [f'("{ESCAPED_CHARS_PATTERN})"']
        case TimestampType():
            return [
                f"({INTEGER_PATTERN})",
                f'"({INTEGER_PATTERN})"',
                f'("{UNESCAPED_CHARS_PATTERN})"',
            ]
    return []


def _cast_token(token: str, data_type: DataType) -> str:
    match data_type:
        case StringType():
            return rf"""IF(contains({token}, '\\'), get_json_object({token} || '"', '$'), {_extract_string(token)})"""
        case TimestampType():
            millis = f"IF({token} = '' OR {_is_string_token(token)}, NULL, try_cast({token} AS BIGINT))"
            return parse_timestamp(millis, _extract_string(token))
    return f"IF({token} = '', NULL, try_cast({token} AS {data_type.simpleString()}))"


def _is_string_token(token: str) -> str:
    return f"""startswith({token}, '"')"""


def _extract_string(token: str) -> str:
    return f"IF({_is_string_token(token)}, substring({token}, 2), NULL)"
