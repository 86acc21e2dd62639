SELECT topic, seq, reason, msg_key, msg_value
FROM decoded
WHERE topic IN ('order_topic', 'line_topic') AND reason IS NOT NULL
