SELECT key AS line_id, seq, sent_at, msg_key, msg_value
FROM decoded
WHERE topic = 'line_topic' AND reason IS NULL
QUALIFY seq = max(seq) OVER (PARTITION BY key) AND op <> 'TOMBSTONE'
