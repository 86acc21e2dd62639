SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY seq, source DESC) AS version, source, seq,
    parent IS NULL AS deleted, line_count
FROM versions
WHERE history = 'feeds'
