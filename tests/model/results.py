"""Expected rows for each built-in job, computed from the input tables by a brute-force reference model."""

import math
from collections import Counter
from dataclasses import replace
from datetime import datetime, timezone
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.model import wire
from tests.model.replay import (
    Change,
    ReplayResult,
    group_by_key,
    group_by,
    get_latest_by_key,
    with_previous,
)
from tests.rows import plain

DEFAULT_AS_OF_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
ORDER_VALUE_COLUMNS = ["ordernumber", "orderdate", "orderstatus"]
LINE_VALUE_COLUMNS = ["product", "price", "quantity"]
LINE_IMAGE_COLUMNS = ["order_id", *LINE_VALUE_COLUMNS]
CUSTOMER_VALUE_COLUMNS = ["c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def values(row, columns):
    return tuple(row[name] if row else None for name in columns)


def ascending(*columns):
    """Return an ascending sort key function that orders nulls first and NaN last."""

    def sort_key(value):
        return (0,) if value is None else (2,) if value != value else (1, value)

    return lambda row: tuple(sort_key(row[name]) for name in columns)


def day(timestamp):
    return timestamp and timestamp.date()


def compute_status_totals(replay):
    groups = group_by(replay.documents(), lambda document: document[1]["orderstatus"])
    for status, documents in groups.items():
        lines = [line for _, _, children in documents for line in children]
        yield status, len(documents), len(lines), sum(
            line["quantity"] or 0 for line in lines
        )


class InputTables:
    """Loads the Parquet tables in a data directory as lists of row dicts or `Change` records."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def log(self, name):
        return [
            row
            for _, row in sorted({row["seq"]: row for row in self.table(name)}.items())
        ]

    def cut(self, *names):
        seqs = [row["seq"] for name in names for row in self.table(name)] or [0]
        return (min(seqs) + max(seqs)) // 2

    def decode(self, messages, tag, fields, decoder=wire.decode):
        changes = []
        for message in messages:
            if message["msg_key"] is not None:
                key, op, row, error = decoder(
                    message["msg_key"], message["msg_value"], tag, fields
                )
                parent_key = row and row.get("order_id")
                changes.append(
                    Change(
                        message["seq"],
                        key,
                        op,
                        row,
                        parent_key,
                        message["sent_at"],
                        error,
                        message,
                    )
                )
        return changes

    @cache
    def decoded(self, name, decoder=wire.decode):
        return self.decode(
            self.log(name), *wire.TOPIC_TYPES.get(name, (None, None)), decoder
        )

    def valid(self, name, decoder=wire.decode):
        return [change for change in self.decoded(name, decoder) if not change.error]

    def tagged(self, name):
        tag, fields = wire.TOPIC_TYPES[name]
        parsed = [
            (message, wire.parse_json(message["msg_value"] or ""))
            for message in self.log("tagged_topic")
        ]
        matching = [
            message
            for message, value in parsed
            if wire.is_object(value) and value.get("_class") == tag
        ]
        return [
            change for change in self.decode(matching, tag, fields) if not change.error
        ]

    def feed(self, name, key_column, fields):
        changes = []
        for source in self.log(name):
            op = "UPSERT" if source["op"] is None else source["op"]
            row = (
                {"id": source[key_column]} | {field: source[field] for field in fields}
                if op == "UPSERT"
                else None
            )
            missing_parent_key = row and row.get("order_id", 0) is None
            if (
                source[key_column] is not None
                and op in ("UPSERT", "DELETE", "TOMBSTONE")
                and not missing_parent_key
            ):
                parent_key = row and row.get("order_id")
                changes.append(
                    Change(
                        source["seq"],
                        source[key_column],
                        op,
                        row,
                        parent_key,
                        source["changed_at"],
                        None,
                        source,
                    )
                )
        return changes

    @cached_property
    def orders(self):
        return self.feed("order_changes", "order_id", ORDER_VALUE_COLUMNS)

    @cached_property
    def lines(self):
        return self.feed("line_changes", "line_id", LINE_IMAGE_COLUMNS)

    @cached_property
    def feeds(self):
        return ReplayResult(self.orders, self.lines)

    @cached_property
    def topics(self):
        return ReplayResult(*map(self.valid, wire.TOPIC_TYPES))

    def feeds_where(self, predicate):
        return ReplayResult(
            filter(predicate, self.orders), filter(predicate, self.lines)
        )


class ExpectedResults(InputTables):
    """Computes the expected rows for each job in a method of the same name."""

    def normalize_keys(self):
        for name in wire.TOPIC_TYPES:
            yield from (
                (name, c.seq, wire.form(wire.parse_json(c.source["msg_key"])), c.key)
                for c in self.decoded(name)
            )

    def decode_order_topic(self):
        return [
            (c.seq, c.key, c.op, *values(c.row, wire.ORDER_FIELDS))
            for c in self.valid("order_topic")
        ]

    def decode_line_topic(self):
        return [
            (c.seq, c.key, c.op, *values(c.row, wire.LINE_FIELDS))
            for c in self.valid("line_topic")
        ]

    def decode_plain_log(self):
        for c in self.decoded("order_topic"):
            if c.error != "bad_key" and c.op != "TOMBSTONE":
                value_format = wire.form(wire.parse_json(c.source["msg_value"]))
                if value_format != "tagged":
                    c = replace(
                        c,
                        op=None,
                        row=None,
                        error="bad_json" if value_format == "other" else "bad_tag",
                    )
            yield c.seq, c.key, c.op or "ERROR", c.error, *values(
                c.row, wire.ORDER_FIELDS
            )

    def decode_envelope_log(self):
        for message in self.log("order_topic"):
            value = wire.parse_json(message["msg_value"] or "")
            op, row = wire.decode_legacy_payload(value, wire.ORDER_FIELDS) or (
                "ERROR",
                None,
            )
            op = "TOMBSTONE" if message["msg_value"] is None else op
            row = wire.fill_numeric_nulls(row, wire.ORDER_FIELDS)
            yield message["seq"], op, wire.is_object(
                value
            ) and "payload" in value, *values(row, wire.ORDER_FIELDS)

    def decode_lines_compat(self):
        changes = self.decoded("line_topic", wire.decode_compat)
        return [
            (c.seq, c.key, c.op or "ERROR", *values(c.row, wire.LINE_FIELDS))
            for c in changes
        ]

    def split_by_tag(self):
        decoded_by_seq = {
            c.seq: ("order", c.key, c.op, c.row, None)
            for c in self.tagged("order_topic")
        }
        decoded_by_seq |= {
            c.seq: ("line", c.key, c.op, None, c.row) for c in self.tagged("line_topic")
        }
        keyed_seqs = [
            message["seq"]
            for message in self.log("tagged_topic")
            if message["msg_key"] is not None
        ]
        return [
            (seq, *decoded_by_seq.get(seq, ("rejected", None, None, None, None)))
            for seq in keyed_seqs
        ]

    def quarantine_malformed(self):
        for name in wire.TOPIC_TYPES:
            for c in self.decoded(name):
                if c.error:
                    yield name, c.seq, c.error, *values(
                        c.source, ["msg_key", "msg_value"]
                    )

    def recover_unflattened_changes(self):
        for c in self.decoded("line_topic"):
            value = wire.parse_json(c.source["msg_value"] or "")
            payload = value["payload"] if wire.form(value) == "envelope" else None
            if (
                c.key is not None
                and wire.is_object(payload)
                and {"before", "after"} & set(payload)
            ):
                before = wire.cast_row(payload.get("before"), {"order_id": "bigint"})
                after = wire.cast_row(payload.get("after"), wire.LINE_FIELDS)
                if not (
                    payload.get("op") in ("c", "r", "u")
                    and after
                    and after["order_id"] is not None
                ):
                    after = None
                op = (
                    "DELETE"
                    if payload.get("op") == "d"
                    else "UPSERT" if after else "ERROR"
                )
                yield c.seq, c.key, op, *values(before, ["order_id"]), *values(
                    after, LINE_IMAGE_COLUMNS
                )

    def read_order_table(self):
        latest = get_latest_by_key(self.valid("order_topic")).values()
        return [
            (c.key, c.seq, c.op, *values(c.row, wire.ORDER_FIELDS))
            for c in latest
            if c.op != "TOMBSTONE"
        ]

    def compact_line_topic(self):
        latest = get_latest_by_key(self.valid("line_topic")).values()
        return [(c.key, *c.source.values()) for c in latest if c.op != "TOMBSTONE"]

    def latest_lines(self):
        latest = get_latest_by_key(self.lines)
        for key, order_id in self.feeds.homes.items():
            yield key, order_id, latest[key].seq, latest[key].op == "UPSERT", *values(
                latest[key].row, LINE_VALUE_COLUMNS
            )

    def route_line_changes(self):
        for order_id, c, row in self.feeds.routed:
            yield c.seq, order_id, c.key, "PUT" if row else "REMOVE", *values(
                row, LINE_VALUE_COLUMNS
            )

    def line_collections(self):
        return [
            (key, list(lines.values())) for key, lines in self.feeds.collections.items()
        ]

    def nested_documents(self):
        return self.feeds.documents()

    def deleted_documents(self):
        lines = self.feeds.collections
        return [
            (key, c.op, c.seq, len(lines[key]))
            for key, c in self.feeds.parents.items()
            if not c.row and key in lines
        ]

    def documents_with_childless_orders(self):
        lines = self.feeds.collections
        return [
            (key, c.row, list(lines.get(key, {}).values()), key in lines)
            for key, c in self.feeds.parents.items()
            if c.row
        ]

    def paged_documents(self, page_size=100):
        for key, parent, children in self.feeds.documents():
            pages = [
                children[start : start + page_size]
                for start in range(0, len(children), page_size)
            ] or [[]]
            yield from (
                (key, page_number, len(pages), parent, page)
                for page_number, page in enumerate(pages, 1)
            )

    def documents_as_of(self, as_of_time=DEFAULT_AS_OF_TIME):
        return self.feeds_where(lambda c: c.time and c.time < as_of_time).documents()

    def document_diff(self):
        old, new = (
            {key: rest for key, *rest in docs}
            for docs in (self.documents_as_of(), self.nested_documents())
        )
        for key in old | new:
            if plain(old.get(key)) != plain(new.get(key)):
                (old_parent, old_lines), (new_parent, new_lines) = (
                    docs.get(key, (None, [])) for docs in (old, new)
                )
                old_by_id, new_by_id = (
                    {line["id"]: plain(line) for line in lines}
                    for lines in (old_lines, new_lines)
                )
                common_ids = [line_id for line_id in old_by_id if line_id in new_by_id]
                yield (
                    key,
                    (
                        "added"
                        if key not in old
                        else "removed" if key not in new else "changed"
                    ),
                    old_parent != new_parent,
                    len(new_by_id) - len(common_ids),
                    len(old_by_id) - len(common_ids),
                    sum(
                        old_by_id[line_id] != new_by_id[line_id]
                        for line_id in common_ids
                    ),
                    common_ids
                    != [line_id for line_id in new_by_id if line_id in old_by_id],
                )

    def event_time_documents(self):
        sort_key = ascending("changed_at", "seq")
        return ReplayResult(
            *(
                [replace(c, seq=sort_key(c.source)) for c in log]
                for log in (self.orders, self.lines)
            )
        ).documents()

    def order_totals(self):
        for key, parent, lines in self.feeds.documents():
            priced_lines = [
                line for line in lines if None not in (line["price"], line["quantity"])
            ]
            amount = sum(line["price"] * line["quantity"] for line in priced_lines)
            yield key, parent["orderstatus"], len(lines), sum(
                line["quantity"] or 0 for line in lines
            ), float(amount)

    def backfill_order_documents(self):
        return [
            (key, self.topics.touched[key], *rest)
            for key, *rest in self.topics.documents()
        ]

    def documents_with_added_field(self):
        lines = self.decode(
            self.log("line_topic"),
            "shop.OrderLine",
            wire.LINE_FIELDS | {"discount": "double"},
        )
        return ReplayResult(
            self.valid("order_topic"), [c for c in lines if not c.error]
        ).documents()

    def rich_schema_documents(self):
        logs = (
            self.decode(self.log(name), *record_type)
            for name, record_type in wire.COMPLEX_TOPIC_TYPES.items()
        )
        return ReplayResult(
            *([c for c in log if not c.error] for log in logs)
        ).documents()

    def repair_from_quarantine(self):
        repaired = ReplayResult(
            *(self.valid(name, wire.decode_or_recover) for name in wire.TOPIC_TYPES)
        )
        old, new = (
            {key: rest for key, *rest in replay.documents()}
            for replay in (self.topics, repaired)
        )
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change_type = (
                    "added"
                    if key not in old
                    else "changed" if key in new else "removed"
                )
                yield key, change_type, *new.get(key, (None, None))

    def partitioned_topic_documents(self):
        logs = []
        for name, record_type in zip(
            ["order_records", "line_records"], wire.TOPIC_TYPES.values()
        ):
            records = {
                (r["appended_at"], r["msg_partition"], r["msg_offset"]): r
                for r in self.table(name)
            }
            logs.append(
                self.decode(
                    [r | {"seq": seq, "sent_at": seq[0]} for seq, r in records.items()],
                    *record_type,
                )
            )
        return ReplayResult(
            *([c for c in log if not c.error] for log in logs)
        ).documents()

    def tagged_topic_documents(self):
        return ReplayResult(*map(self.tagged, wire.TOPIC_TYPES)).documents()

    def materialize_state_tables(self):
        for key, order_id in self.topics.homes.items():
            lines = self.topics.collections[order_id]
            yield key, order_id, lines.get(key), (
                list(lines).index(key) + 1 if key in lines else None
            ), len(lines)

    def publish_document_changelog(self):
        return [
            (v.key, v.source, v.cause.seq, v.parent, v.children)
            for v in self.topics.versions
        ]

    def coalesced_changelog(self):
        groups = group_by(
            self.topics.versions,
            lambda v: (v.key, v.cause.time and v.cause.time.replace(microsecond=0)),
        )
        return [
            (*group, vs[-1].cause.seq, len(vs), vs[-1].parent, vs[-1].children)
            for group, vs in groups.items()
        ]

    def document_version_index(self):
        for key, versions in group_by_key(self.feeds.versions).items():
            for version_number, v in enumerate(versions, 1):
                yield key, version_number, v.source, v.cause.seq, not v.parent, (
                    len(v.children) if v.parent else None
                )

    def tap_published_documents(self):
        arrays = [children for _, children in self.feeds.records().values()]
        return [
            (
                len(arrays),
                arrays.count(None),
                arrays.count([]),
                sum(len(children or []) for children in arrays),
            )
        ]

    def publish_document_delta(self, since=None):
        since, last_seqs = (
            self.cut("order_changes", "line_changes") if since is None else since
        ), self.feeds.touched
        return [
            (key, last_seqs[key], *record)
            for key, record in self.feeds.records().items()
            if last_seqs[key] > since
        ]

    def read_document_topic(self):
        latest = get_latest_by_key(
            self.valid("document_topic", wire.decode_document)
        ).values()
        return [
            (c.key, c.seq, c.row["parent"], c.row["children"]) for c in latest if c.row
        ]

    def document_topic_line_changes(self):
        def get_lines_by_id(c):
            children = c.row["children"] if c and c.row else []
            return {
                line["id"]: values(line, LINE_VALUE_COLUMNS)
                for line in children
                if line["id"] is not None
            }

        for c, previous, _ in with_previous(
            self.valid("document_topic", wire.decode_document)
        ):
            old = get_lines_by_id(previous)
            new = get_lines_by_id(c)
            for line_id, line_values in (old | new).items():
                if old.get(line_id) != new.get(line_id):
                    change_type = (
                        "added"
                        if line_id not in old
                        else "removed" if line_id not in new else "updated"
                    )
                    yield c.seq, line_id, c.key, change_type, *line_values

    def merge_into_document_store(self):
        stored = {row["order_id"]: row for row in self.table("stored_documents")}
        histories = dict(group_by_key(self.lines))
        for key in stored | self.feeds.collections:
            existing = stored.get(key, {})
            parent = (
                self.feeds.parents[key].row
                if key in self.feeds.parents
                else existing.get("parent")
            )
            retained = []
            for child in existing.get("children") or []:
                history = histories.get(child and child["id"], [])
                if all(c.parent_key == key for c in history):
                    retained.append(history[-1].row if history else child)
            retained_ids = {child["id"] for child in retained if child}
            appended = [
                row
                for line_id, row in self.feeds.collections.get(key, {}).items()
                if line_id not in retained_ids
            ]
            if parent:
                yield key, parent, retained + appended

    def live_store(self):
        return [
            (d["order_id"], d["parent"], d["children"] or [])
            for d in self.table("stored_documents")
            if d["parent"]
        ]

    def flatten_stored_documents(self):
        for key, parent, children in self.live_store():
            for pos, child in list(enumerate(children, 1)) or [(0, None)]:
                yield key, pos, *values(parent, ORDER_VALUE_COLUMNS), *values(
                    child, ["id", *LINE_VALUE_COLUMNS]
                )

    def audit_stored_documents(self):
        doc_counts = Counter(
            line_id
            for _, _, children in self.live_store()
            for line_id in {c["id"] for c in children if c}
        )
        for key, parent, children in self.live_store():
            if parent["id"] != key:
                yield key, 0, "parent_id"
            seen_ids = set()
            for pos, child in enumerate(children, 1):
                line_id, order_id = values(child, ["id", "order_id"])
                checks = {
                    "no_id": line_id is None,
                    "foreign_order": order_id != key,
                    "repeated_id": line_id is not None and line_id in seen_ids,
                    "shared_line": line_id is not None and doc_counts[line_id] > 1,
                }
                seen_ids.add(line_id)
                yield from (
                    (key, pos, problem)
                    for problem, detected in checks.items()
                    if detected
                )

    def order_history(self):
        for key, changes in group_by_key(self.orders).items():
            transitions = [
                c
                for c, previous, _ in with_previous(changes)
                if not previous or previous.row != c.row
            ]
            for start, end in zip(transitions, [*transitions[1:], None]):
                if start.row:
                    yield key, start.seq, end and end.seq, start.time, end and end.time, *values(
                        start.row, ORDER_VALUE_COLUMNS
                    )

    def line_membership_history(self):
        intervals, open_intervals = [], {}
        for c in self.lines:
            if c.key in open_intervals and open_intervals[c.key][2] != c.parent_key:
                open_intervals.pop(c.key)[3:5] = c.seq, "MOVE" if c.row else c.op
            if c.row and c.key not in open_intervals:
                intervals.append(
                    open_intervals.setdefault(
                        c.key, [c.key, c.seq, c.parent_key, None, None, 0]
                    )
                )
            if c.row:
                open_intervals[c.key][5] += 1
        return intervals

    def line_audit_trail(self):
        for c, previous, _ in with_previous(self.lines):
            before, after = previous and previous.row, c.row
            changed = [
                name
                for name in LINE_IMAGE_COLUMNS
                if plain(values(before, [name])) != plain(values(after, [name]))
            ]
            yield c.seq, c.key, c.op, before and values(
                before, LINE_IMAGE_COLUMNS
            ), after and values(after, LINE_IMAGE_COLUMNS), changed

    def lines_with_order_state(self):
        orders = group_by_key(self.orders)
        for c, _, prev_order_id in with_previous(self.lines):
            key = c.parent_key if c.row else prev_order_id
            order = next(
                (order for order in reversed(orders[key]) if order.seq <= c.seq), None
            )
            state = "absent" if not order else "live" if order.row else "deleted"
            yield c.seq, c.key, key, order and order.seq, state, *values(
                order and order.row, ["orderstatus"]
            )

    def daily_order_book(self):
        for date in {day(c.time) for c in self.orders + self.lines if c.time}:
            yield from (
                (date, *totals)
                for totals in compute_status_totals(
                    self.feeds_where(lambda c: c.time and day(c.time) <= date)
                )
            )

    def linked_order_groups(self):
        groups = {key: {key} for key in self.feeds.collections}
        for c, _, prev_order_id in with_previous(self.lines):
            if (
                c.row
                and prev_order_id is not None
                and groups[prev_order_id] is not groups[c.parent_key]
            ):
                merged = groups[prev_order_id] | groups[c.parent_key]
                groups.update(dict.fromkeys(merged, merged))
        return [(key, min(group), len(group)) for key, group in groups.items()]

    def classify_changes_by_day(self):
        for name in wire.TOPIC_TYPES:
            outcomes = {c.seq: c.op or "malformed" for c in self.decoded(name)}
            groups = group_by(
                self.log(name),
                lambda m: (day(m["sent_at"]), outcomes.get(m["seq"], "keyless")),
            )
            for group, messages in groups.items():
                yield name, *group, len(messages), sum(
                    len((m["msg_value"] or "").encode()) for m in messages
                )

    def schema_drift(self):
        json_types = {
            type(None): "null",
            bool: "boolean",
            str: "string",
            list: "array",
            dict: "object",
        }
        for name, (_, fields) in wire.TOPIC_TYPES.items():
            bodies = [
                (c.seq, wire.body(wire.parse_json(c.source["msg_value"])))
                for c in self.valid(name)
                if c.row
            ]
            observed_fields = [
                (field, json_types.get(type(value), "number"), seq)
                for seq, body in bodies
                for field, value in body.items()
            ]
            for (field, json_type), occurrences in group_by(
                observed_fields, lambda occurrence: occurrence[:2]
            ).items():
                if field not in ("_class", "eventType"):
                    yield name, field, json_type, field in fields, len(
                        occurrences
                    ), occurrences[0][2], occurrences[-1][2]

    def key_row_mismatches(self):
        for name in wire.TOPIC_TYPES:
            live = [c for c in get_latest_by_key(self.valid(name)).values() if c.row]
            id_counts = Counter(c.row["id"] for c in live if c.row["id"] is not None)
            yield from (
                (name, c.key, c.seq, c.row["id"], id_counts[c.row["id"]] > 1)
                for c in live
                if c.row["id"] != c.key
            )

    def stale_after_quarantine(self):
        for name in wire.TOPIC_TYPES:
            for key, changes in group_by_key(self.decoded(name)).items():
                if key is not None and changes[-1].error:
                    last_valid_seq = max(
                        (c.seq for c in changes if not c.error), default=None
                    )
                    missed_count = sum(
                        last_valid_seq is None or c.seq > last_valid_seq
                        for c in changes
                    )
                    last_order_id = next(
                        (c.parent_key for c in reversed(changes) if c.row), None
                    )
                    yield name, key, last_valid_seq, missed_count, (
                        key if name == "order_topic" else last_order_id
                    )

    def orphan_lines(self):
        reasons = {None: "never_seen", "DELETE": "deleted", "TOMBSTONE": "tombstoned"}
        parent_ops = {key: c.op for key, c in self.feeds.parents.items()}
        live = [c for c in get_latest_by_key(self.lines).values() if c.row]
        return [
            (c.key, c.parent_key, c.seq, reasons[parent_ops.get(c.parent_key)])
            for c in live
            if parent_ops.get(c.parent_key) != "UPSERT"
        ]

    def compat_drift(self):
        upsert_seqs = {(c.parent_key, c.key): c.seq for c in self.lines if c.row}
        for order_id, compat_lines in ReplayResult(
            [], self.lines, compat=True
        ).collections.items():
            for line_id in (
                compat_lines.keys() - self.feeds.collections[order_id].keys()
            ):
                cause = (
                    "tombstoned" if self.feeds.homes[line_id] == order_id else "moved"
                )
                yield order_id, line_id, cause, upsert_seqs[order_id, line_id], *values(
                    compat_lines[line_id], LINE_VALUE_COLUMNS
                )

    def change_anomalies(self):
        latest_times = {}
        for c, previous, prev_order_id in with_previous(self.lines):
            was_deleted = previous and not previous.row
            latest_time = latest_times.get(c.key)
            checks = {
                "unseen_delete": not c.row and prev_order_id is None,
                "repeated_delete": c.op == "DELETE" and was_deleted,
                "wrong_order": c.op == "DELETE"
                and c.source["order_id"] not in (None, prev_order_id),
                "revived": c.row and was_deleted,
                "late": c.time and latest_time and c.time < latest_time,
            }
            latest_times[c.key] = max(filter(None, [c.time, latest_time]), default=None)
            if any(checks.values()):
                yield c.seq, c.key, next(
                    name for name, detected in checks.items() if detected
                ), prev_order_id

    def purge_deleted_orders(self):
        purged_ids = {key for key, c in self.feeds.parents.items() if not c.row}
        yield from (
            ("order_changes", c.seq, c.key, c.op)
            for c in self.orders
            if c.key not in purged_ids
        )
        yield from (
            ("line_changes", c.seq, c.key, c.op)
            for c in self.lines
            if self.feeds.homes.get(c.key) not in purged_ids
        )

    def costliest_documents(self, top=100):
        sizes = {
            key: [len(v.children or []) for v in versions]
            for key, versions in group_by_key(self.feeds.versions).items()
        }
        ranked = sorted(sizes, key=lambda key: (-sum(sizes[key]), key))[:top]
        return [
            (key, rank, len(sizes[key]), sum(sizes[key]), max(sizes[key]))
            for rank, key in enumerate(ranked, 1)
        ]

    def customer_documents(self, collections):
        matched = [
            customer
            for customer in self.table("customer")
            if customer["c_custkey"] in collections
        ]
        return [
            (
                c["c_custkey"],
                values(c, CUSTOMER_VALUE_COLUMNS),
                collections[c["c_custkey"]],
            )
            for c in matched
        ]

    def orders_by_customer(self):
        return group_by(
            sorted(self.table("orders"), key=ascending("o_orderkey")),
            lambda order: order["o_custkey"],
        )

    def lines_by_order(self, *sort_columns):
        collections = {}
        for line in sorted(self.table("lineitem"), key=ascending(*sort_columns)):
            if line["l_linenumber"] is not None:
                collections.setdefault(line["l_orderkey"], {})[
                    line["l_linenumber"]
                ] = line
        return collections

    def customer_order_documents(self):
        fields = [
            "o_orderkey",
            "o_orderstatus",
            "o_totalprice",
            "o_orderdate",
            "o_orderpriority",
        ]
        orders = self.orders_by_customer()
        return self.customer_documents(
            {key: [values(order, fields) for order in orders[key]] for key in orders}
        )

    def customer_event_documents(self):
        events = sorted(
            self.table("events"),
            key=ascending("ts", "event_id", "user_id", "event_type", "value"),
        )
        fields = ["event_id", "ts", "event_type", "value"]
        upserts = [
            Change(seq, e["event_id"], "UPSERT", values(e, fields), e["user_id"])
            for seq, e in enumerate(events)
        ]
        collections = ReplayResult(
            [], [c for c in upserts if c.parent_key is not None]
        ).collections
        return self.customer_documents(
            {key: list(rows.values()) for key, rows in collections.items()}
        )

    def composite_key_documents(self):
        fields = ["l_linenumber", "l_partkey", "l_extendedprice", "l_quantity"]
        lines = self.lines_by_order("l_shipdate", *fields)
        for order in self.table("orders"):
            if order["o_orderkey"] in lines:
                children = [
                    values(line, fields) for line in lines[order["o_orderkey"]].values()
                ]
                yield f"O-{order['o_orderkey']}", values(
                    order, ["o_orderdate", "o_orderstatus"]
                ), children

    def two_collection_documents(self):
        deduped = {
            e["event_id"]: e
            for e in sorted(
                self.table("events"), key=ascending("ts", "user_id", "event_type")
            )
        }
        orders = self.orders_by_customer()
        events = group_by(map(deduped.get, sorted(deduped)), lambda e: e["user_id"])
        for key, name in (
            values(customer, ["c_custkey", "c_name"])
            for customer in self.table("customer")
        ):
            if orders[key] or events[key]:
                order_list = [
                    values(order, ["o_orderkey", "o_orderstatus", "o_totalprice"])
                    for order in orders[key]
                ]
                yield key, name, order_list, [
                    values(event, ["event_id", "ts", "event_type"])
                    for event in events[key]
                ]

    def three_level_documents(self):
        orders = self.orders_by_customer()
        lines = self.lines_by_order("l_shipdate", "l_partkey", "l_quantity")
        fields = ["l_linenumber", "l_partkey", "l_quantity"]
        line_lists = {
            key: [values(rows[number], fields) for number in sorted(rows)]
            for key, rows in lines.items()
        }
        for key, name in (
            values(customer, ["c_custkey", "c_name"])
            for customer in self.table("customer")
        ):
            customer_orders = [
                values(order, ["o_orderkey", "o_orderstatus"])
                for order in orders[key]
                if order["o_orderkey"] in lines
            ]
            if customer_orders:
                yield key, name, [
                    (order_id, status, line_lists[order_id])
                    for order_id, status in customer_orders
                ]

    def maintain_order_documents(self):
        return self.topics.documents()

    def maintain_order_documents_compat(self):
        return ReplayResult(
            *(self.valid(name, wire.decode_compat) for name in wire.TOPIC_TYPES),
            compat=True,
        ).documents()

    def rebuild_by_replay(self):
        return [
            (run, *document) for run in (1, 2) for document in self.topics.documents()
        ]

    def stream_land_lines(self):
        return [
            (c.seq, day(c.time), c.key, c.op, *values(c.row, LINE_IMAGE_COLUMNS))
            for c in self.valid("line_topic")
        ]

    def stream_order_mirror(self):
        return [
            (key, c.seq, *values(c.row, ORDER_VALUE_COLUMNS))
            for key, c in self.feeds.parents.items()
            if c.row
        ]

    def stream_distinct_changes(self):
        for c, previous, _ in with_previous(self.lines):
            if plain(c.row) != plain(previous and previous.row):
                yield c.seq, c.key, c.op, *values(c.row, LINE_IMAGE_COLUMNS)

    def stream_status_totals(self):
        return compute_status_totals(self.feeds)

    def stream_hourly_change_rates(self):
        for name, changes in {
            "order_changes": self.orders,
            "line_changes": self.lines,
        }.items():
            by_hour = group_by(
                (c for c in changes if c.time),
                lambda c: c.time.replace(minute=0, second=0, microsecond=0),
            )
            for hour, group in by_hour.items():
                yield name, hour, *(
                    sum(c.op == op for c in group)
                    for op in ("UPSERT", "DELETE", "TOMBSTONE")
                )

    def stream_waiting_lines(self):
        first_order_upserts = get_latest_by_key(
            c for c in reversed(self.orders) if c.row
        )
        for key, upserts in group_by(
            (c for c in self.lines if c.row), lambda c: c.parent_key
        ).items():
            order = first_order_upserts.get(key)
            early = [c for c in upserts if c.seq < (order.seq if order else math.inf)]
            if early:
                yield key, early[0].seq, order and order.seq, len(
                    group_by_key(early)
                ), early[0].time, order and order.time

    backfill_then_stream = stream_document_table = nested_documents
    backfill_order_documents_compat = maintain_order_documents_compat
    stream_document_changelog = publish_document_changelog
    stream_route_lines = route_line_changes
    stream_line_collections = line_collections
