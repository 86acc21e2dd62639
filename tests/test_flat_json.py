"""Test that flat JSON objects take the fast path and decode the same as with the full parser.

All messages, including the malformed ones, are synthetic test data.
"""

import random
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from kinfold.functions.json_flat import FlatObjectParser
from kinfold.operators.decode import decode_keys, decode_mixed
from kinfold.operators.parsing import parse_with_fast_path
from kinfold.plans.shop import LINE, ORDER
from kinfold.sources.topics import MESSAGE_SCHEMA
from tests.rows import assert_same_rows, collect_rows

RECORD_TYPE = replace(
    ORDER, tag="T", row=StructType([*LINE.row, ORDER.row["orderdate"]])
)
KEY_SCHEMA_JSON = '{"type":"struct","fields":[{"type":"int64","optional":false,"field":"id"}],"optional":false,"name":"k"}'
FIELD_NAMES = [
    *RECORD_TYPE.row.names,
    "_class",
    "eventType",
    "payload",
    "schema",
    "note",
    "ID",
    r"\u0069d",
]
VALUES = r"""
    null true 0 -0 -0.0 "-0.0" "-0" 7 -7 07 "07" "7" 7. .7 7.5 "7.5" -0.05 1e3 0.1234567890123456789 9007199254740993
    123456789012345678.123456789012345678 2147483648 999999999999999999 9223372036854775808 253402300800000 [] {}
    "" "T" "t" "UPSERT" "DELETE" "grün😀" "a\"b" "a\\" "\\n" "\/\b\f\n\r\t" "ü\u0000😀" "😀" "\ud83d" "\x"
    "null" "\u006eull" "\ud83d\ude00" "\u00fc" "$1" "}"
    "2024-02-29" "2023-02-29" "2024-03-01T10:20:30.4+02:00" "2024-03-01T10:20:30"
""".split() + ['"a\nb"', '"a b"', '" 7"']
ENVELOPE_TEMPLATES = [
    "%s",
    '{"payload":%s}',
    '{"schema":null, "payload": %s}',
    '{"schema":' + KEY_SCHEMA_JSON + ',"payload":%s}',
]


def generate_json_texts() -> list[str]:
    rng = random.Random(0)
    fields = [f'"{name}":{value}' for name in FIELD_NAMES for value in VALUES]
    valid_fields = [
        '"id":1',
        '"id":null',
        '"quantity":2',
        '"product":"x"',
        '"_class":"T"',
        '"note":1',
        '"other":2',
    ]
    field_lists = [[field] for field in fields] + [
        ['"id":1', field] for field in fields
    ]
    field_lists += [rng.choices(valid_fields, k=rng.randrange(5)) for _ in range(300)]
    texts = [
        template % body
        for template in ENVELOPE_TEMPLATES
        for body in [
            "null",
            *("{" + ",".join(field_list) + "}" for field_list in field_lists),
        ]
    ]
    for text in (
        template % body
        for template in ENVELOPE_TEMPLATES
        for body in ("null", '{"_class":"T","id":1}')
    ):
        for pos in range(len(text) + 1):
            texts += [
                text[:pos],
                text[:pos] + text[pos + 1 :],
                *(text[:pos] + char + text[pos:] for char in '{},"\\ \n'),
            ]
    return [*texts, ENVELOPE_TEMPLATES[-1].replace('"name"', '"optional"') % '{"id":1}']


@pytest.mark.parametrize("decoder", [decode_keys, decode_mixed])
def test_fast_path_matches_full_parser(spark, monkeypatch, decoder):
    texts = generate_json_texts()
    keys = texts if decoder is decode_keys else ['{"id":1}'] * len(texts)
    messages_df = spark.createDataFrame(
        [(seq, None, *pair) for seq, pair in enumerate(zip(keys, texts))],
        MESSAGE_SCHEMA,
    )
    fast_path_rows = collect_rows(
        decoder(messages_df, RECORD_TYPE).selectExpr("to_json(struct(*))")
    )
    monkeypatch.setattr(FlatObjectParser, "is_possible", False)
    assert_same_rows(
        fast_path_rows,
        decoder(messages_df, RECORD_TYPE).selectExpr("to_json(struct(*))"),
    )


def test_only_non_flat_objects_fall_back_to_full_parser(spark):
    flat_texts = [
        template % r'{"price": 1.5, "product": "3/4\"", "id": "7"}'
        for template in ENVELOPE_TEMPLATES
    ]
    fallback_texts = [template % '{"id":1e3}' for template in ENVELOPE_TEMPLATES]
    messages_df = spark.createDataFrame(
        [(text,) for text in flat_texts + fallback_texts], "msg_value STRING"
    )
    parsed_df = parse_with_fast_path(
        messages_df, "value", FlatObjectParser(LINE.row, {})
    )
    expected = [((7, None, '3/4"', 1.5, None), False)] * len(flat_texts) + [
        (None, True)
    ] * len(fallback_texts)
    assert_same_rows(
        parsed_df.selectExpr("value_flat.row", "value_json IS NOT NULL"), expected
    )
