SELECT key AS order_id, seq, op, image.* FROM last_orders WHERE history = 'topics' AND op <> 'TOMBSTONE'
