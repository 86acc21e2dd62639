"""Replay change events sequentially against in-memory dictionaries."""

from collections import defaultdict
from dataclasses import dataclass, field
from typing import Any, NamedTuple


@dataclass
class Change:
    seq: Any
    key: Any
    op: str | None
    row: dict | None = None
    parent_key: Any = None
    time: Any = None
    error: str | None = None
    source: dict = field(default_factory=dict)


class Version(NamedTuple):
    key: Any
    source: str
    cause: Change
    parent: dict | None
    children: list | None


class ReplayResult:
    """Final state and full version history after applying all changes."""

    def __init__(self, parents, children, compat=False):
        self.parents = {}
        self.homes = {}
        self.collections = {}
        self.touched = {}
        self.routed, self.versions = [], []
        events = [(change, "order") for change in parents] + [
            (change, "line") for change in children
        ]
        for change, source in sorted(
            events, key=lambda event: (event[0].seq, event[1] == "line")
        ):
            if source == "order":
                self.parents[change.key] = change
                self._touch(change.key, source, change)
            elif not (compat and change.op == "TOMBSTONE"):
                self._place(change, compat)

    def _place(self, change, compat):
        previous_parent_key = self.homes.get(change.key)
        if (
            previous_parent_key is not None
            and previous_parent_key != change.parent_key
            and not (compat and change.op == "UPSERT")
        ):
            self.collections[previous_parent_key].pop(change.key, None)
            self.routed.append((previous_parent_key, change, None))
            self._touch(previous_parent_key, "line", change)
        if change.op == "UPSERT":
            self.homes[change.key] = change.parent_key
            self.collections.setdefault(change.parent_key, {})[change.key] = change.row
            self.routed.append((change.parent_key, change, change.row))
            self._touch(change.parent_key, "line", change)

    def _touch(self, key, source, change):
        self.touched[key] = change.seq
        parent_change = self.parents.get(key)
        if (
            key in self.collections
            and parent_change
            and (source == "order" or parent_change.op != "TOMBSTONE")
        ):
            self.versions.append(Version(key, source, change, *self.record(key)))

    def record(self, key):
        parent_row = self.parents[key].row
        return (
            (parent_row, list(self.collections[key].values()))
            if parent_row
            else (None, None)
        )

    def records(self):
        """Return the final (parent, children) for each key, including deleted documents."""
        return {
            key: self.record(key) for key in self.parents if key in self.collections
        }

    def documents(self):
        return [
            (key, parent, children)
            for key, (parent, children) in self.records().items()
            if parent
        ]


def group_by(items, key_fn):
    groups = defaultdict(list)
    for item in items:
        groups[key_fn(item)].append(item)
    return groups


def group_by_key(changes):
    return group_by(changes, lambda change: change.key)


def get_latest_by_key(changes):
    return {change.key: change for change in changes}


def with_previous(changes):
    """Yield (change, previous change for the same key, parent key of that key's previous upsert)."""
    last_changes, last_parent_keys = {}, {}
    for change in changes:
        yield change, last_changes.get(change.key), last_parent_keys.get(change.key)
        last_changes[change.key] = change
        if change.op == "UPSERT":
            last_parent_keys[change.key] = change.parent_key
