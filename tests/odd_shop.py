"""Generate a small shop dataset with a high rate of edge cases and malformed records.

All values, including the malformed messages, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INSTANT = pa.timestamp("us", "UTC")
NAIVE = pa.timestamp("us")
BIG = pa.int64()
TEXT = pa.string()
REAL = pa.float64()
ORDER = {"id": BIG, "ordernumber": TEXT, "orderdate": INSTANT, "orderstatus": TEXT}
LINE_FIELDS = {
    "id": BIG,
    "order_id": BIG,
    "product": TEXT,
    "price": REAL,
    "quantity": pa.int32(),
}
MESSAGE_FIELDS = {"seq": BIG, "sent_at": INSTANT, "msg_key": TEXT, "msg_value": TEXT}
CHANGE_FIELDS = {"seq": BIG, "changed_at": INSTANT}
RECORD_FIELDS = {"msg_offset": BIG, "msg_partition": pa.int32(), "appended_at": INSTANT}
SCHEMAS = {
    **dict.fromkeys(
        ["order_records", "line_records"],
        RECORD_FIELDS | {"msg_key": pa.binary(), "msg_value": pa.binary()},
    ),
    **dict.fromkeys(
        ["order_topic", "line_topic", "tagged_topic", "document_topic"], MESSAGE_FIELDS
    ),
    "order_changes": CHANGE_FIELDS
    | {"order_id": BIG, "op": TEXT}
    | {name: ORDER[name] for name in list(ORDER)[1:]},
    "line_changes": CHANGE_FIELDS
    | {"line_id": BIG, "op": TEXT}
    | {name: LINE_FIELDS[name] for name in list(LINE_FIELDS)[1:]},
    "stored_documents": {
        "order_id": BIG,
        "parent": pa.struct(ORDER),
        "children": pa.list_(pa.struct(LINE_FIELDS)),
    },
    "customer": {
        "c_custkey": BIG,
        "c_name": TEXT,
        "c_nationkey": pa.int32(),
        "c_acctbal": REAL,
        "c_mktsegment": TEXT,
    },
    "orders": {
        "o_orderkey": BIG,
        "o_custkey": BIG,
        "o_orderstatus": TEXT,
        "o_totalprice": REAL,
    }
    | {"o_orderdate": NAIVE, "o_orderpriority": TEXT},
    "lineitem": {
        "l_orderkey": BIG,
        "l_partkey": BIG,
        "l_linenumber": pa.int32(),
        "l_quantity": REAL,
    }
    | {"l_extendedprice": REAL, "l_shipdate": NAIVE},
    "events": {
        "event_id": BIG,
        "ts": NAIVE,
        "user_id": BIG,
        "event_type": TEXT,
        "value": REAL,
    },
}

START_TIME = datetime(2024, 2, 25, tzinfo=timezone.utc)
ORDER_IDS = [*range(-2, 40), 2**53 + 1, 2**63 - 1, -(2**63)]
LINE_IDS = [*range(-3, 150), 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
TEXTS = [
    None,
    "",
    "NEW",
    "new",
    "NEW ",
    "caf\u00e9",
    "cafe\u0301",
    'a"b\\c/\n\t\x01\x1f\x7f',
    "\U0001f600",
    "\uffee",
    "null",
]
PRICES = [None, 0.0, 2.5, 2.5, -7.25, 0.1 + 0.2, 1e7, 12345678.91]
QUANTITIES = [None, 0, 1, 1, -3, 2**31 - 1]
DATES = [
    None,
    START_TIME,
    START_TIME + timedelta(microseconds=123_456),
    datetime(1969, 12, 31, 23, 59, 59, 999_500, timezone.utc),
    datetime(1, 1, 2, tzinfo=timezone.utc),
    datetime(1582, 10, 10, tzinfo=timezone.utc),
    datetime(9999, 12, 30, 23, 59, 59, 999_000, timezone.utc),
]
EDGE_CASE_FIELDS = r"""null true [] [1] {} {"id":1} "" "7" "-7" "007" "+7" "7\n" "7.5" "1e2" "NaN" "12,50" "\u0037" 7 1.9 -1.9
    1.0 1e2 2.5E-1 2147483648 -2147483648.5 9223372036854775807 9223372036854775808 "9223372036854775808" 1e30
    9.223372036854775808e18 253402300800000 -62135510400000 "2024-02-29" "2023-02-29" "0000-01-01" "2024-1-5"
    "2024-03-10T02:30:00" "2024-01-05T10:11:12.345Z" "2024-01-05T10:11:12-03:30" "2024-01-05T10:11"
    "2024-01-05T25:00:00Z" "9999-12-31T23:00:00-05:00" "2024-01-05Z" "DELETE" "delete" """.split()
EDGE_CASE_VALUES = [
    *'17 [] {} {bad true null,null nul {} {}} {}] {\'id\':1} {"id":NaN} "text"'.split(),
    *[
        "",
        " null ",
        '{"id":1} trailing',
        '{"id":1,"id":1,"order_id":1}',
        '{"id":1,"order_id":1,"x":{"a":1,"a":2}}',
    ],
    *[
        '{"payload":5}',
        '{"payload":[]}',
        '{"payload":{}}',
        '{"payload":"{}"}',
        '{"Payload":null}',
        '{"schema":{}}',
    ],
    *[
        '{"_class":null,"id":1,"order_id":1}',
        '{"_class":"other","payload":{"id":1,"order_id":1}}',
        '{"payload":{"id":3}}',
    ],
]
EDGE_CASE_KEYS = [
    *[
        None,
        None,
        "",
        "7",
        "null",
        "{}",
        "{",
        '{"id":null}',
        '{"id":"x"}',
        '{"id":true}',
        '{"ID":1}',
        '{"id":1} 2',
    ],
    *[
        '{"id":1,"tenant":2}',
        '{"payload":null}',
        '{"payload":7}',
        '{"payload":{}}',
        '{"payload":{"id":1,"more":null}}',
    ],
    *[
        '{"_class":"shop.Id","id":"x"}',
        '{"_class":"shop.Id","id":1,"payload":{"id":2}}',
        '{"_class":null,"id":1}',
    ],
    *[
        '{"payload":{"id":"x"}}',
        '{"payload":{"_class":5,"id":2.7},"id":9}',
        '{"\\u0069d":"3"}',
        '{"_class":"shop.Id"}',
    ],
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def as_record(message: dict) -> dict:
    """Convert a message to a record of a partitioned topic.

    Timestamps tie, higher partitions have lower offsets, and some values contain invalid UTF-8.
    """
    seq = message["seq"]
    key = message["msg_key"]
    value = message["msg_value"]
    product_bytes = b"b\xf6lt" if seq % 7 == 0 else b"bolt"
    return {
        "msg_partition": seq % 3,
        "msg_offset": (2 - seq % 3) * 2**61 + 200 + seq,
        "appended_at": START_TIME + timedelta(milliseconds=seq // 8),
        "msg_key": None if key is None else key.encode(),
        "msg_value": (
            None if value is None else value.encode().replace(b"bolt", product_bytes)
        ),
    }


class EdgeCaseShop:
    """Seeded generator of skewed test data.

    One hot order key and one hot line key each receive a third of their log's changes. Sequence
    numbers tie across logs, repeat within a log and range from negative to positive.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        logs = {
            "order_changes": self.log(
                160, lambda: self.change("order_id", self.order())
            ),
            "line_changes": self.log(
                600,
                lambda: self.change("line_id", self.line(float("nan"), float("inf"))),
            ),
            "order_topic": self.log(
                400, lambda: self.message("shop.Order", self.order())
            ),
            "line_topic": self.log(
                900, lambda: self.message("shop.OrderLine", self.line())
            ),
            "tagged_topic": self.log(900, self.message_of_either_type),
            "document_topic": self.log(250, self.document_message),
        }
        return logs | {
            "stored_documents": [
                self.stored_document(key) for key in [*ORDER_IDS[::2], *range(100, 110)]
            ],
            "customer": [self.warehouse_row("customer", key) for key in range(12)],
            "orders": [self.warehouse_row("orders", key) for key in range(30)],
            "lineitem": self.with_copies(
                [
                    self.warehouse_row("lineitem", self.skewed(range(40)))
                    for _ in range(200)
                ]
            ),
            "events": self.with_copies(
                [
                    self.warehouse_row("events", self.skewed(range(40)))
                    for _ in range(200)
                ]
            ),
            "order_records": list(map(as_record, logs["order_topic"])),
            "line_records": list(map(as_record, logs["line_topic"])),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *choices):
        return self.random.choice(choices)

    def skewed(self, ids):
        return 1 if self.chance(1 / 3) else self.pick(*ids)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 20)
        return self.random.sample(rows, len(rows))

    def log(self, num_records: int, make_record) -> list[dict]:
        rows = []
        for seq in self.random.sample(range(-200, 1200), num_records):
            timestamp = START_TIME + timedelta(
                hours=seq // 20 * 3, milliseconds=seq % 20 * 90
            )
            timestamp = (
                None
                if self.chance(0.05)
                else timestamp - timedelta(days=self.pick(0, 0, 0, 0, 0, 0, 1, 4))
            )
            rows.append(
                {"seq": seq, "sent_at": timestamp, "changed_at": timestamp}
                | make_record()
            )
        return self.with_copies(rows)

    def order(self) -> dict:
        if self.chance(0.3):
            return dict(zip(ORDER, [self.skewed(ORDER_IDS), "O-1", START_TIME, "NEW"]))
        return dict(
            zip(
                ORDER,
                [
                    self.skewed(ORDER_IDS),
                    self.pick(*TEXTS),
                    self.pick(*DATES),
                    self.pick(*TEXTS),
                ],
            )
        )

    def line(self, *extra_prices) -> dict:
        line_id = self.skewed(LINE_IDS)
        order_id = (
            self.skewed([*ORDER_IDS, 77])
            if self.chance(0.3)
            else 1 if line_id % 3 == 1 else line_id % 36
        )
        if self.chance(0.3):
            return dict(
                zip(
                    LINE_FIELDS,
                    [line_id, order_id, "bolt", self.pick(2.5, *extra_prices), 1],
                )
            )
        return dict(
            zip(
                LINE_FIELDS,
                [
                    line_id,
                    order_id,
                    self.pick(*TEXTS),
                    self.pick(*PRICES),
                    self.pick(*QUANTITIES),
                ],
            )
        )

    def change(self, key_column: str, row: dict) -> dict:
        op = self.pick(
            *["UPSERT"] * 16,
            None,
            None,
            *["DELETE"] * 3,
            *["TOMBSTONE"] * 2,
            self.pick("", "delete"),
        )
        change = row | {key_column: row["id"], "op": op}
        return (
            change | {self.pick(key_column, "order_id"): None}
            if self.chance(0.05)
            else change
        )

    def members(self, row: dict, corruption_rate: float) -> dict[str, str]:
        fields = {
            name: json.dumps(
                value, default=self.spell_date, ensure_ascii=self.chance(0.5)
            )
            for name, value in row.items()
        }
        if self.chance(corruption_rate):
            fields[
                self.pick(*row, *row, "eventType", "discount", "Quantity", "payload")
            ] = self.pick(*EDGE_CASE_FIELDS)
        return {name: value for name, value in fields.items() if self.chance(0.97)}

    def spell_date(self, timestamp: datetime):
        millis = (timestamp - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
            milliseconds=1
        )
        return self.pick(
            millis,
            str(millis),
            timestamp.isoformat(timespec="milliseconds"),
            timestamp.date().isoformat(),
        )

    def spell(self, fields: dict[str, str]) -> str:
        pairs = [
            f'"{name}"{self.pick(":", " : ")}{value}' for name, value in fields.items()
        ]
        return "{" + ",".join(self.random.sample(pairs, len(pairs))) + "}"

    def keyed(self, key: int, value: str | None) -> dict:
        templates = ['{"_class":"shop.Id","id":%d}'] * 3 + [
            '{"schema":{},"payload":{"id":%d}}',
            '{"payload":{"id":"%d"}}',
        ]
        return {
            "msg_key": (
                self.pick(*EDGE_CASE_KEYS)
                if self.chance(0.08)
                else self.pick(*templates, '{ "id" : %d }') % key
            ),
            "msg_value": (
                self.pick(*EDGE_CASE_VALUES)
                if self.chance(0.08)
                else self.pick(*[value] * 30, None, "null")
            ),
        }

    def message(self, tag: str, row: dict, tagged_share: float = 0.4) -> dict:
        fields = self.members(row, 0.3) | self.pick(
            {}, {}, {}, {}, {"eventType": '"UPSERT"'}, {"eventType": '"DELETE"'}
        )
        if self.chance(tagged_share):
            return self.keyed(
                row["id"],
                self.spell(
                    fields | {"_class": f'"{self.pick(*[tag] * 20, tag.lower())}"'}
                ),
            )
        body = self.spell(fields)
        cdc_fields = {
            "before": self.pick("null", body),
            "after": self.pick("null", body, body),
            "op": f'"{self.pick(*"crudU")}"',
        }
        payload = self.pick(*[body] * 8, "null", self.spell(cdc_fields))
        return self.keyed(
            row["id"],
            self.pick(body, *[self.spell({"schema": "{}", "payload": payload})] * 4),
        )

    def message_of_either_type(self) -> dict:
        return self.message(
            *self.pick(("shop.Order", self.order()), ("shop.OrderLine", self.line())),
            tagged_share=0.9,
        )

    def document_message(self) -> dict:
        order = self.order()
        lines = [
            self.line() | {"id": self.pick(None, 1, 2, 3, 4)}
            for _ in range(self.pick(0, 1, 3, 5))
        ]
        children = (
            "[" + ",".join(self.spell(self.members(line, 0.03)) for line in lines) + "]"
        )
        fields = {"parent": self.spell(self.members(order, 0.05)), "children": children}
        if self.chance(0.1):
            fields[self.pick(*fields)] = self.pick(
                "null", "{}", "[]", "[null]", "[5]", "[{}]", '"text"'
            )
        return self.keyed(order["id"], self.spell(fields))

    def stored_document(self, key: int) -> dict:
        def make_child():
            line = self.line(float("nan"), float("-inf")) | {
                "order_id": self.pick(key, key, key, 5, None)
            }
            order_line_ids = [key + 36 * i for i in range(4)] if 0 <= key < 36 else []
            return self.pick(
                None,
                *[line | {"id": self.pick(None, line["id"], 900, *order_line_ids)}] * 9,
            )

        children = self.pick(
            None, [], *[[make_child() for _ in range(self.pick(1, 4, 7))]] * 8
        )
        parent = self.pick(
            None, *[self.order() | {"id": self.pick(key, key, key, 0, None)}] * 6
        )
        return {"order_id": key, "parent": parent, "children": children}

    def warehouse_row(self, table: str, key: int) -> dict:
        values_by_type = {
            BIG: [None, *range(14)],
            pa.int32(): [None, 1, 2, 3],
            TEXT: TEXTS,
            REAL: [*PRICES, float("nan")],
            NAIVE: [None, datetime(2024, 3, 10, 2, 30), datetime(1995, 1, 1)],
        }
        key_column, *value_columns = SCHEMAS[table]
        return {key_column: key} | {
            name: self.pick(*values_by_type[SCHEMAS[table][name]])
            for name in value_columns
        }
