"""Batch DataFrame-to-DataFrame operators that work with any parent and child schema.

The operators exchange data in a few fixed schemas:

messages   seq, sent_at, msg_key, msg_value: a raw keyed JSON log.
changes    seq, changed_at, key, op, row, and parent_key for children. `op` is UPSERT, DELETE or
           TOMBSTONE; `row` and `parent_key` are null unless it is UPSERT.
routed     parent_key, key, seq, changed_at, row, step, pos: a child change routed to one parent. A null
           `row` removes the child. `step` is the delta to the parent's child count, and `pos` is set
           when the child is added to the parent and so gets a new position.
members    parent_key, key, seq, pos, row: a child's position in a parent. `row` is null for a removed child.
documents  key, seq, op, parent, children. `op` comes from the parent's latest change; `parent` and
           `children` are null unless it is UPSERT.

`key` can be any groupable Spark type and `seq` any orderable type, including structs. Changes are
applied in `seq` order, and rows with the same key and `seq` are duplicates that are applied only once.
"""
