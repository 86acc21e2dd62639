SELECT topic, seq, coalesce(key_root.form, 'other') AS key_form, key AS id
FROM decoded
WHERE topic IN ('order_topic', 'line_topic')
